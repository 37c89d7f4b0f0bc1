"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ké li mo nü pa re si to ul ver wa xen yo zu".split()
_STOP_WORDS = "the of and to in is that it".split()

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = """
    _keys _found salt text_key key count node start end offset pool row verdict spans kept owner
    fingerprint class_id
""".split() + ["with.dot"]


def generate_words(seed, n):
    """Generate ``n`` words with sentence-like casing and punctuation, including stop words."""
    rng, words = random.Random(seed), []
    for position in range(n):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if position % 4 == 1 else pseudoword
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return words


def generate_prose(seed, n):
    words = generate_words(seed, n)
    return "\n".join(" ".join(words[start : start + 36]) for start in range(0, n, 36))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "  Two    wide　\n\nspaces\x0b\x0c\x1c and it's  İstanbul ΟΔΟΣ é ́ \x00 ",
    "漢字だけの文 😀😀 <|endoftext|> 12,5% $3\r\n",
    "la " * 400,
    "x" * 20_000,
    generate_prose("long", 30_000),
]

# All edge-case texts, a duplicate row, a duplicate ID with different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 900),
    (950, generate_prose("twice", 80)),
    (950, generate_prose("twice", 80)),
    (951, generate_prose("first", 80)),
    (951, generate_prose("second", 80)),
    (None, generate_prose("nameless", 80)),
    (None, None),
]


def documents(spark, rows, clashing=True):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    If ``clashing`` is true, add ``CONFLICTING_COLUMNS`` to test for column name collisions.
    """
    full_rows = [
        (row[0], row[1], None, (*row, None)[2], len(row[1] or "")) for row in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = table(spark, full_rows, schema)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS if clashing]
    )


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
