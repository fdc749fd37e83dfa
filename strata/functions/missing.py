"""Missing values: text tokens and NaN that raw exports use for "no value"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text cells that the ingestion read treats as missing: the default NA tokens
# of the pandas CSV reader (exact, case- and space-sensitive matches).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_missing_text(col: Column | str) -> Column:
    """True when a text cell is NULL or exactly a missing token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_blank_or_missing(col: Column | str) -> Column:
    """True when a text cell is NULL, a missing token, or only spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return is_missing_text(c) | (F.trim(c) == "")


def text_or_null(col: Column | str) -> Column:
    """The text unchanged, or NULL when it is a missing token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_TOKENS), c)


def number_or_null(col: Column | str) -> Column:
    """The number unchanged, or NULL when it is NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def normalize_column(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return text_or_null(F.col(name)).alias(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return number_or_null(F.col(name)).cast(dtype).alias(name)
    return F.col(name)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn missing tokens and NaN into NULL in every column, keeping rows.

    A projection only, so it stays in the scan's codegen stage and Catalyst
    still prunes the columns a later step does not use.
    """
    return df.select(*[normalize_column(df, name) for name in df.columns])
