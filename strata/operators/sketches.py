"""Approximate aggregates with stated error bounds, mergeable across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_config_k: int = 14) -> Column:
    """HyperLogLog distinct count (relative standard error about 1.04/sqrt(2^k),
    0.8% at the default). Small sets are counted exactly: the sketch keeps
    the exact list of hashed values until it grows past a few hundred."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("bigint")


def approx_quantiles(col: Column | str, quantiles: list[float],
                     accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles; each returned value occurs in the data and
    its rank is within n/accuracy of the requested one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, quantiles, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float,
                  count_col: str = "approx_items") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counts are exact (a grouped count, combined map-side, so a hot key costs
    one row per map partition); the total is a scalar subquery evaluated once.
    Exact counts meet any heavy-hitter error bound.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(count_col) >= total * F.lit(min_share))
