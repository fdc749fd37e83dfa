"""Benchmark items, collected in blocks small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes of a block; what tasks derive from it takes about ten times as much.
BLOCK_BYTES = 16_000_000


def item_blocks(items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Tables of ``item_id`` and ``text`` with about ``block_bytes`` of text each.

    All rows of one id are in the same block; rows without text are left out.
    There is always at least one block. Only one is held at a time, and the
    longest item has to fit.
    """
    rows = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")) \
        .where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
