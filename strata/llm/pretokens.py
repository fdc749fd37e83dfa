"""The pre-tokens of byte-level BPE vocabularies, split by Spark.

Pieces never cross pre-tokens, so a distinct pre-token has to be tokenized only
once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_TOKENS = 100_000

# White space as the tokenizer libraries have it (Unicode's White_Space).
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# Contractions, then runs of letters, digits or other marks with a space before
# them, then white space, whose last character goes to a word that follows.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def pre_tokens(text: Column) -> Column:
    """The pre-tokens of a text in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def list_pieces(batch: pa.RecordBatch, column: str = "pre_tokens") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``PIECE_TOKENS`` pre-tokens each, at least one
    row, so that memory follows the slice and not the number of rows in a batch."""
    ends = batch.column(column).offsets.to_numpy().astype(np.int64)[1:]
    before = ends[0] - len(batch.column(column)[0]) if batch.num_rows else 0
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_TOKENS, "right")))
        yield batch.slice(start, stop - start)
        before, start = ends[stop - 1], stop


def coded(lists: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pre-tokens of a batch of lists, the code of each occurrence,
    and the bounds of each list's occurrences."""
    codes = lists.flatten().dictionary_encode()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return codes.dictionary.to_pylist(), codes.indices.to_numpy(), bounds - bounds[0]
