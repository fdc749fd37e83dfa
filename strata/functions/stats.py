"""Means that do not depend on row order.

A mean of doubles summed in partition order can change in its last digits
when the data is partitioned differently. These means sum exact integers
(whole microseconds, or values scaled to a fixed number of decimals) and
divide once, so every run and every partitioning gives the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_mean(col: Column, unit: float = 1.0) -> Column:
    """Mean of an integer-valued column, divided by ``unit``; NULL when empty."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col)) / F.lit(unit)


def fixed_point_mean(col: Column, decimals: int) -> Column:
    """Mean of a double column at ``decimals`` fixed decimals (values are
    rounded to that many decimals first); NULL when empty."""
    scaled = F.round(col * (10 ** decimals)).cast("bigint")
    return integer_mean(scaled, float(10 ** decimals))
