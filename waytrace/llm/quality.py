"""Threshold-based quality rules, compiled into a single column expression.

All text signals are computed with built-in Spark functions in a single projection, so evaluating
or filtering a corpus takes one scan, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.llm.frames import doc_id, let, text_or_empty
from waytrace.llm.lexicon import stop_words

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"

# Maps each ratio to its (numerator, denominator) counts. A rule may reference a ratio or a count.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if ``signal`` is within the inclusive bounds. 0/0 is treated as 0."""

    signal: str
    at_least: float = 0.0
    at_most: float = float("inf")

    def passes(self, counts: Column) -> Column:
        if self.signal in RATIOS:
            numerator, denominator = RATIOS[self.signal]
            value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        else:
            value = counts[self.signal]
        return value.between(self.at_least, self.at_most)


# Always applied: reject texts that are too short or mostly repetitive, regardless of other rules.
BASE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_ratio", at_most=0.5),
)

PROSE_RULES = (
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("capital_ratio", at_most=0.5),
    QualityRule("stop_word_ratio", at_least=0.03),
    QualityRule("words_per_line", at_least=3),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``failed_rules`` and ``kept`` for every row.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. Null or
    empty texts have zero counts and fail. There is no length limit. Each row is evaluated
    independently, even if its id is null or duplicated. Other columns are ignored.
    """
    evaluated = docs.select(doc_id(), verdict(text_or_empty(), rules).alias("verdict"))
    return evaluated.select(
        "doc_id",
        "verdict.counts.*",
        "verdict.base_failed",
        "verdict.failed_rules",
        "verdict.kept",
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return docs.where(verdict(text_or_empty(), rules)["kept"])


def verdict(text: Column, rules: Sequence[QualityRule]) -> Column:
    """Compile the rules into a struct of ``counts, base_failed, failed_rules, kept``."""

    def get_failed_rules(counts: Column, rule_set: Sequence[QualityRule]) -> Column:
        names = F.array(
            *[F.when(~rule.passes(counts), rule.signal) for rule in rule_set]
        )
        return F.filter(names, lambda name: name.isNotNull())

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = get_failed_rules(counts, [*BASE_RULES, *rules])
        return F.struct(
            counts.alias("counts"),
            (F.size(get_failed_rules(counts, BASE_RULES)) > 0).alias("base_failed"),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR}+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))
    counts = let(
        words, lambda words: let(lines, lambda lines: _text_counts(text, words, lines))
    )
    return let(counts, evaluate_rules)


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    stop_word_forms = [
        form for word in stop_words() for form in (word, word.capitalize())
    ]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
        ),
    }
    return F.struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    def find_repeated_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            previous = F.get(trigrams, idx - 1)
            following = F.get(trigrams, idx + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        return F.sort_array(F.filter(trigrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda start, idx: F.least(start - F.get(starts, idx - 1), F.lit(3))
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return let(let(trigrams, find_repeated_starts), count_covered_words)
