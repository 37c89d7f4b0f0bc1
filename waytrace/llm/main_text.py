"""Extract the main text of web pages as the maximum-scoring subsequence of word and tag tokens.

Words score positive and tags negative, so the best contiguous region is where text is dense. The
weights are the log-odds of each token kind inside versus outside the main text of labelled pages.

Semantic markup adjusts the scores before the scan. Detected boilerplate, such as a menu or an
advert, scores zero and is dropped even in the middle of the region. If a page marks up its article,
words outside both that element and the headline's content count as a separate token kind.
Otherwise, words outside the headline's container are down-weighted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.llm.frames import text_or_empty
from waytrace.llm.markup import ARTICLE, HEADINGS, MAIN, Block, Element, Page
from waytrace.llm.tasks import Columns, map_texts

Weights = Mapping[str, float]

# Relative to one word of prose. Also the fallback for token kinds absent from the labelled pages.
DEFAULT_WEIGHTS: Weights = {
    "word": 1.0,
    "stray_word": 0.03,
    "link_word": 0.1,
    "inline_tag": -0.1,
    "paragraph_tag": -0.2,
    "link_tag": -1.0,
    "container_tag": -4.0,
}
_LEAST, _MOST = 0.01, 6.0
# Pages with semantic markup are unusually clean, so every token kind separates perfectly on them.
# Limit their effect to this fraction of the log-scale distance from the default weight.
_MARKUP_LABEL_CONFIDENCE = 0.25
_MIN_MENU_LINKS = 3
_OUTSIDE_HEADLINE_FACTOR = 0.2


def fit_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = 2000
) -> Weights:
    """Fit token weights on a random sample of about ``max_pages`` rows with an ``html`` column.

    ``label`` names a column with the ground-truth main text. Without it, labels are derived from
    semantic markup. Such labels cannot measure how reliable that markup is, so ``stray_word`` keeps
    its default and the other weights are shrunk toward theirs. Pages without a label or without
    text do not affect the fit.
    """

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        counts = Counter()
        for markup, label_text in zip(
            batch["text"].to_pylist(), batch["label"].to_pylist()
        ):
            page = Page.read(markup)
            main_positions = (
                _labelled_positions(page, label_text)
                if label
                else _semantic_markup_positions(page)
            )
            token_counts = _count_tokens_by_kind(
                page, _article_positions(page) if label else set(), with_furniture=True
            )
            for position, kinds in enumerate(token_counts if main_positions else ()):
                counts.update(
                    {(kind, position in main_positions): n for kind, n in kinds.items()}
                )
        kinds, inside = zip(*counts) if counts else ((), ())
        return {"kind": kinds, "inside": inside, "n": list(counts.values())}

    sample_df = pages.sample(min(1.0, max_pages / max(pages.count(), 1)), seed=1)
    sample_df = sample_df.select(
        text_or_empty("html"),
        (text_or_empty(label) if label else F.lit("")).alias("label"),
    )
    counts_df = map_texts(
        sample_df, count_tokens, "kind string, inside boolean, n bigint"
    )
    totals = counts_df.groupBy("kind", "inside").sum("n").collect()
    fitted = _log_odds(Counter({(kind, inside): n for kind, inside, n in totals}))
    confidence = 1 if label else _MARKUP_LABEL_CONFIDENCE
    return {
        kind: default * (fitted[kind] / default) ** confidence
        for kind, default in DEFAULT_WEIGHTS.items()
    }


def extract_main_text(
    pages: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each input row of ``page_id, url, html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines. A null, empty or wordless page yields an empty string. Long pages are not
    truncated, and malformed markup is parsed on a best-effort basis. Ties go to the first region.
    Rows are processed independently, even with null or duplicate ids. Other columns are ignored.
    """
    weights = dict(weights)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [main_text(markup, weights) for markup in batch["text"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    key_cols = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    input_df = pages.select(*key_cols, text_or_empty("html"))
    extracted_df = map_texts(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(markup: str, weights: Weights) -> str:
    page = Page.read(markup)
    article_positions = _article_positions(page)
    headline_positions = range(0) if article_positions else _headline_positions(page)
    factor = _OUTSIDE_HEADLINE_FACTOR if headline_positions else 1
    outside_weights = {
        kind: w if kind == "container_tag" else factor * w
        for kind, w in weights.items()
    }
    scores = [
        sum(
            n * (weights if position in headline_positions else outside_weights)[kind]
            for kind, n in kinds.items()
        )
        for position, kinds in enumerate(
            _count_tokens_by_kind(page, article_positions, with_furniture=False)
        )
    ]
    start, stop = max_sum_subarray(scores)
    region = page.blocks[start // 2 : stop // 2]
    return "\n".join(block.text for block in _drop_boilerplate(region))


def max_sum_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum slice, or an empty slice if no sum is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_range = (start, position + 1)
    return best_range


def _count_tokens_by_kind(
    page: Page, article_positions: set[int], with_furniture: bool
) -> Iterator[dict[str, int]]:
    """Yield token counts by kind for each position.

    Position ``2 * n`` is the gap before block ``n``, and ``2 * n + 1`` is the block itself. If
    ``article_positions`` is not empty, prose words outside it count as ``stray_word``.
    """
    prev_is_links, prev_tag = False, None
    for n, block in enumerate(page.blocks):
        is_counted = with_furniture or not block.element.in_furniture
        is_links, in_article = (
            is_counted and block.mostly_links,
            2 * n in article_positions,
        )
        gap = [
            element
            for element in block.gap
            if with_furniture or not element.in_furniture
        ]
        paragraph_flags = [
            element.is_paragraph or (in_article and element.tag == "section")
            for element in gap
        ]
        follows_heading = (
            prev_tag in HEADINGS
            if in_article
            else (prev_tag, block.element.tag) == ("h1", "p")
        )
        if follows_heading and not is_links:
            # Keep a heading with its first paragraph, regardless of the wrappers between them.
            paragraph_flags = [True, True] if is_counted else []
        paragraph_kind = "link_tag" if prev_is_links or is_links else "paragraph_tag"
        yield {
            paragraph_kind: paragraph_flags.count(True),
            "container_tag": paragraph_flags.count(False),
        }
        prose_kind = (
            "stray_word"
            if article_positions and 2 * n + 1 not in article_positions
            else "word"
        )
        word_kind, tag_kind = (
            ("link_word", "link_tag") if is_links else (prose_kind, "inline_tag")
        )
        yield (
            {word_kind: block.n_words, tag_kind: block.n_inline_tags}
            if is_counted
            else {}
        )
        prev_is_links = is_links
        # Within an article, a byline or an advert does not separate a heading from its paragraph.
        if not in_article or (is_counted and block.element.tag in ("p", *HEADINGS)):
            prev_tag = block.element.tag if is_counted else None


def _article_positions(page: Page) -> set[int]:
    """Return the positions covered by the semantic markup and the headline's container.

    The result is empty if the page has no semantic markup. If the marked-up element ends inside
    the headline's container, the range extends only to that container's last direct paragraph.
    """
    markup_positions = _semantic_markup_positions(page)
    container = _headline_container(page, "h1") if markup_positions else None
    if not container:
        return set(markup_positions)
    headline_positions = _positions_within(page, container)
    if markup_positions[-1] in headline_positions:
        child_positions = [
            pos
            for pos in headline_positions
            if page.blocks[pos // 2].element.parent is container
        ]
        headline_positions = range(
            headline_positions.start, max([markup_positions[-1], *child_positions]) + 1
        )
    return {*markup_positions, *headline_positions}


def _semantic_markup_positions(page: Page) -> range:
    """Return the positions of the largest article, falling back to the main element, if any.

    An article may be just a teaser, so it must contain the headline or a third of the prose. A
    headline directly before it also counts, unless some paragraph is longer than the whole article.
    """
    prose_blocks = list(filter(_is_prose, page.blocks))
    word_counts = page.words_within(prose_blocks)
    h1_word_counts = page.words_within(
        block for block in prose_blocks if block.element.tag == "h1"
    )
    for role in ARTICLE, MAIN:
        candidates = [
            element
            for element in page.elements
            if element.role == role and word_counts[element]
        ]
        candidates = list(filter(h1_word_counts.get, candidates)) or candidates
        largest = max(candidates, key=word_counts.get, default=None)
        if not largest:
            continue
        positions = _positions_within(page, largest)
        is_long_enough = all(
            block.n_words <= word_counts[largest] for block in prose_blocks
        )
        starts_with_h1 = (
            is_long_enough and page.blocks[positions[0] // 2].element.tag == "h1"
        )
        is_unambiguous = len(candidates) == 1 and (
            role == MAIN or largest in h1_word_counts or starts_with_h1
        )
        if is_unambiguous or 3 * word_counts[largest] >= word_counts[None]:
            return positions
    return range(0)


def _headline_positions(page: Page) -> range:
    """Return the positions of the innermost element with a top heading and other prose, if any."""
    container = _headline_container(page, "h1") or _headline_container(page, "h2")
    return _positions_within(page, container) if container else range(0)


def _headline_container(page: Page, tag: str) -> Element | None:
    prose_blocks = list(filter(_is_prose, page.blocks))
    word_counts = page.words_within(prose_blocks)

    def find_container(heading: Element) -> Element:
        element = heading
        while element.parent and word_counts[element] == word_counts[heading]:
            element = element.parent
        return element

    headings = [block.element for block in prose_blocks if block.element.tag == tag]
    return max(map(find_container, headings), key=word_counts.get, default=None)


def _positions_within(page: Page, container: Element) -> range:
    """Return the span of prose in ``container``, plus a directly preceding h1 if it has none."""
    subtree = {container}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    prose_elements = {
        n: block.element for n, block in enumerate(page.blocks) if _is_prose(block)
    }
    indices = [n for n, element in prose_elements.items() if element in subtree]
    prev_index = max((n for n in prose_elements if n < indices[0]), default=indices[0])
    has_h1 = any(prose_elements[n].tag == "h1" for n in indices)
    return _block_positions(
        [prev_index, *indices]
        if prose_elements[prev_index].tag == "h1" and not has_h1
        else indices
    )


def _labelled_positions(page: Page, label_text: str) -> range:
    lines = set(label_text.split("\n"))
    blocks = enumerate(page.blocks)
    return _block_positions(
        [n for n, block in blocks if block.text in lines and not block.mostly_links]
    )


def _block_positions(block_indices: list[int]) -> range:
    return (
        range(2 * block_indices[0] + 1, 2 * block_indices[-1] + 2)
        if block_indices
        else range(0)
    )


def _is_prose(block: Block) -> bool:
    return not (block.element.in_furniture or block.mostly_links)


def _drop_boilerplate(region: list[Block]) -> Iterator[Block]:
    """Drop boilerplate blocks, treating a run of several links as a menu even if it is unmarked."""
    content = (block for block in region if not block.element.in_furniture)
    for mostly_links, run in groupby(content, lambda block: block.mostly_links):
        run = list(run)
        if not mostly_links or sum(block.n_links for block in run) < _MIN_MENU_LINKS:
            yield from run


def _log_odds(counts: Counter) -> Weights:
    """Compute Naive Bayes weights relative to one word, clamped to keep each default's sign."""
    totals = Counter()
    for (_, inside), n in counts.items():
        totals[inside] += n

    def log_ratio(kind: str) -> float:
        p_inside, p_outside = (
            (counts[kind, is_inside] + 1) / (totals[is_inside] + 1)
            for is_inside in (True, False)
        )
        return math.log(p_inside / p_outside)

    if log_ratio("word") <= 0:
        return DEFAULT_WEIGHTS
    weights = dict(DEFAULT_WEIGHTS)
    for kind, default in DEFAULT_WEIGHTS.items():
        if counts[kind, True] + counts[kind, False]:
            sign = math.copysign(1, default)
            weights[kind] = sign * min(
                max(sign * log_ratio(kind) / log_ratio("word"), _LEAST), _MOST
            )
    return weights
