"""Fill-in-the-middle (FIM) examples: split each text in three and move the middle to the end.

Training on these examples teaches a left-to-right model to generate the text between a prefix and a
suffix (Bavarian et al., 2022). All random choices derive from a hash of the seed and the document
id, so reruns and task retries produce the same examples. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray
from waytrace.llm.frames import doc_id, text_or_empty
from waytrace.llm.tasks import Columns, map_texts
from waytrace.llm.texts import utf8_bytes
from waytrace.llm.units import UNITS, UnitEnds

_FORMATS = ["plain", "psm", "spm"]
# The order of prefix (0), middle (1) and suffix (2) in each format.
_PART_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
_EXAMPLE_SCHEMA = """
    doc_id bigint, text string, form string, n_units bigint, prefix_chars bigint,
    middle_chars bigint
"""


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede each part. They must not overlap, so examples are reversible."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        tokens = astuple(self)
        suffixes = [token[n:] for token in tokens for n in range(1, len(token))]
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if is_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError("sentinels must not contain or overlap one another")


def fill_in_middle(
    docs: DataFrame,
    unit: str = "word",
    percent: int = 50,
    suffix_first_percent: int = 50,
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Return one example per row: ``doc_id, text, form, n_units, prefix_chars, middle_chars``.

    About ``percent`` of the texts are split at two unit boundaries, sampled uniformly over the full
    text; a ``unit`` is a character, a word or a line. Their ``form`` is ``spm`` (suffix, prefix,
    middle) for ``suffix_first_percent`` of them and ``psm`` otherwise. Equal split points give an
    empty middle. The remaining texts stay ``plain``, with null prefix and middle lengths, as do
    empty texts and texts that contain a sentinel.

    Null text is treated as empty. Rows with the same id, including null, use the same random draws
    but each produce an example. Other columns are ignored, and empty input gives an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")

    def transform(batch: pa.RecordBatch) -> Columns:
        texts = utf8_bytes(batch["text"])
        format_ids = batch["form"].to_numpy()
        units = UnitEnds(texts, unit)
        splits = np.sort(
            [batch[name].to_numpy() % (units.counts + 1) for name in "ab"], axis=0
        )
        starts = np.stack([texts.offsets[:-1], *map(units.after, splits)])
        n_chars = np.diff(UnitEnds(texts, "character").before(starts), axis=0)
        parts = RaggedArray(texts.values, np.append(starts.T, texts.offsets[-1]))
        return {
            "doc_id": batch["doc_id"],
            "text": _assemble_examples(
                parts.to_binary(pa.string()), format_ids, sentinels
            ),
            "form": pa.array(_FORMATS).take(format_ids),
            "n_units": units.counts,
            "prefix_chars": pa.array(n_chars[0], mask=format_ids == 0),
            "middle_chars": pa.array(n_chars[1], mask=format_ids == 0),
        }

    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id().cast("string")), 256)
    a, b, c, d = (
        F.conv(digest.substr(8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)
    )
    is_plain = (c % 100 >= percent) | (text_or_empty() == "")
    for sentinel in astuple(sentinels):
        is_plain |= text_or_empty().contains(sentinel)
    format_id = F.when(is_plain, 0).when(d % 100 < suffix_first_percent, 2).otherwise(1)
    inputs = docs.select(
        doc_id(), text_or_empty(), a.alias("a"), b.alias("b"), format_id.alias("form")
    )
    return map_texts(inputs, transform, _EXAMPLE_SCHEMA)


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text of a ``fill_in_middle`` example."""
    context = F.substring_index(text, sentinels.middle, 1)

    def extract_part(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(context, start_token, -1), end_token, 1
        )

    original = F.concat(
        extract_part(sentinels.prefix, sentinels.suffix),
        F.substring_index(text, sentinels.middle, -1),
        extract_part(sentinels.suffix, sentinels.prefix),
    )
    return F.when(form == "plain", text).otherwise(original)


def _assemble_examples(
    parts: pa.Array, format_ids: np.ndarray, sentinels: Sentinels
) -> pa.Array:
    """Concatenate each text's three ``parts`` in its format's order, each after its sentinel."""
    tokens = [*astuple(sentinels), ""]
    orders = _PART_ORDERS[format_ids]
    sentinel_idx = np.where(format_ids[:, None] == 0, tokens.index(""), orders)
    part_idx = len(tokens) + 3 * np.arange(len(format_ids))[:, None] + orders
    segments = pa.concat_arrays([pa.array(tokens), parts])
    interleaved = utf8_bytes(
        segments.take(np.stack([sentinel_idx, part_idx], axis=2).ravel())
    )
    return RaggedArray(interleaved.values, interleaved.offsets[::6]).to_binary(
        pa.string()
    )
