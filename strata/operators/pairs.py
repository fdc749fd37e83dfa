"""Counting items that occur together in groups, exactly.

A pair can only be reported if it occurs in at least two groups, so items found
in fewer groups are dropped first, then groups left with a single item. Most
groups go that way; only the rest are listed pair by pair. The join is on the
group, so an item found in very many groups is no hot key, and on a pair of item
blocks, so the pairs of a very large group are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of a group that make a block, about.
BLOCK_ITEMS = 1_000


def co_occurring_pairs(membership: DataFrame, group_col: str, item_col: str,
                       min_groups: int = 2) -> DataFrame:
    """Unordered pairs of distinct items found together in at least ``min_groups``
    groups: ``item_a`` < ``item_b`` (code point order) and ``n_groups``."""
    sets = (membership.select(F.col(group_col).alias("g"), F.col(item_col).alias("i"))
            .where(F.col("g").isNotNull() & F.col("i").isNotNull()).distinct())
    frequent = sets.groupBy("i").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= min_groups)
    left = sets.join(frequent.select("i"), "i", "left_semi")
    paired = left.groupBy("g").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    blocks = F.ceil(F.col("k") / BLOCK_ITEMS).cast("int")
    left = (left.join(paired.select("g", blocks.alias("blocks")), "g")
            .withColumn("own", F.pmod(F.xxhash64("i"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # Each pair meets once: where the first item's block and the second's are.
    first = left.select("g", "i", F.col("own").alias("a"), F.col("other").alias("b"))
    second = left.select("g", "i", F.col("other").alias("a"), F.col("own").alias("b"))
    pairs = (first.alias("x").join(second.alias("y"), ["g", "a", "b"])
             .where(F.col("x.i") < F.col("y.i")))
    return (pairs.groupBy(F.col("x.i").alias("item_a"), F.col("y.i").alias("item_b"))
            .agg(F.count(F.lit(1)).alias("n_groups")).where(F.col("n_groups") >= min_groups))
