"""Source tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strata.functions.missing import normalize_missing
from strata.session import run_independent


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table as exported (tokens and NaN left as they are)."""
    return spark.read.parquet(table_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str,
                 names: Iterable[str]) -> dict[str, DataFrame]:
    """Resolve every named source before any work starts.

    ``spark.read.parquet`` checks that the path exists, so a missing table
    fails here, before a job writes anything. The tables are resolved
    together (listing and footer reads overlap).
    """
    return run_independent({name: (lambda name=name: read_source(spark, source_dir, name))
                            for name in names})


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Several source tables, resolved together, in the order named."""
    tables = read_sources(spark, source_dir, names)
    return [tables[name] for name in names]


def read_bronze(spark: SparkSession, source_dir: str, name: str,
                columns: list[str] | None = None) -> DataFrame:
    """A source table as bronze holds it: missing tokens and NaN are NULL.

    With ``columns``, only those are read and mapped.
    """
    df = read_source(spark, source_dir, name)
    return normalize_missing(df.select(*columns) if columns else df)


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for a single file.

    The streaming file source lists folders; a one-character glob class on the
    last character makes it match exactly the given file instead.
    """
    if path.endswith("/") or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
