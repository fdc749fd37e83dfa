"""Exact money arithmetic.

Amounts arrive as doubles with at most two decimals. Summing doubles gives a
result that depends on row order; summing whole cents as 64-bit integers is
exact, as cheap, and deterministic across partitionings. The scale is a
parameter for currencies with other minor units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minor_units(col: Column | str, scale: int = 2) -> Column:
    """The amount in whole minor units (cents); NULL for NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), F.round(c * (10 ** scale)).cast("bigint"))


def money_sum(col: Column | str, scale: int = 2) -> Column:
    """Exact sum of an amount column as a double; NULL when every value is missing."""
    return (F.sum(minor_units(col, scale)) / F.lit(10 ** scale)).cast("double")


def money_sum_or_zero(col: Column | str, scale: int = 2) -> Column:
    """Exact sum as a double, 0 when every value is missing."""
    return F.coalesce(money_sum(col, scale), F.lit(0.0))


def money_avg(col: Column | str, scale: int = 2) -> Column:
    """Mean of the non-missing amounts, from their exact sum."""
    units = minor_units(col, scale)
    return (F.try_divide(F.sum(units), F.count(units)) / F.lit(10 ** scale)).cast("double")
