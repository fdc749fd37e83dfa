"""Table profiles: shapes and per-column missing counts, computed on the cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, full row count (repeats included), column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _missing_cell(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, name, type, nullability and NULL/NaN count.

    Each table is scanned once; the per-column counts come from one aggregate
    and are turned into rows with ``inline``.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count_if(_missing_cell(f)).alias(f"c{i}")
                          for i, f in enumerate(fields)])
        rows = F.array(*[
            F.struct(F.lit(i + 1).cast("int").alias("ordinal"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(f.nullable).alias("nullable"),
                     F.col(f"c{i}").cast("bigint").alias("n_null"))
            for i, f in enumerate(fields)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)
