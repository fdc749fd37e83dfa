"""The raw zone: headed CSV text, one folder per table.

Cells are written so that every value survives a round trip: quotes are
doubled (RFC 4180), outer spaces are kept, NULL is an empty unquoted cell and
an empty string is ``""``. Values containing line breaks are quoted. Tables that
arrive as text without such values are split among tasks; with them, a file can
only be read from its start. Files written here are compressed and therefore read
by one task each, as they were written by one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import run_independent

CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# The CSV reader turns a quoted empty cell into ``emptyValue`` and then any
# cell equal to ``nullValue`` into NULL, so with both set to "" an empty
# string would come back as NULL. Quoted empty cells are read as this marker
# instead and mapped back to "".
EMPTY_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def raw_table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}"


def write_raw(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV text, replacing the folder's contents.

    Every column is written as text, so doubles keep NaN and nothing is
    parsed, trimmed or dropped.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    as_text.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def land_raw(sources: dict[str, DataFrame], raw_dir: str) -> dict[str, str]:
    """Copy source tables into the raw zone, one folder per table.

    The caller resolves every source first (see ``read_sources``), so a
    missing table stops the job before any write. Returns the written paths.
    """
    written = {name: raw_table_path(raw_dir, name) for name in sources}
    run_independent({name: (lambda df=df, path=written[name]: write_raw(df, path))
                     for name, df in sources.items()})
    return written


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from a raw table's header row (reads only the first line)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).columns


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether any cell holds a line break. Such a cell is quoted, so the line it
    starts in has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def read_raw_text(spark: SparkSession, path: str, columns: list[str] | None = None,
                  multi_line: bool | None = None) -> DataFrame:
    """Read a headed text table with every column as text, bound by header name.

    A CSV schema binds by position, so the header is read first and the
    requested columns are selected by name afterwards. All files of the table
    have the same header. ``multi_line`` says whether cells may hold line breaks;
    by default the text is searched for them first, so that large files without
    any are read by several tasks.
    """
    if multi_line is None:
        multi_line = has_broken_lines(spark, path)
    header = header_columns(spark, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    df = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false") \
        .option("multiLine", multi_line).schema(schema).csv(path)
    return df.select(*[_restore_empty(F.col(c)).alias(c) for c in (columns or header)])


def read_exports(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Source tables that arrive as headed CSV text, ``<name>.csv`` under a folder, with
    every column as text. Fails if one is missing, before any is read in full."""
    return run_independent({
        name: (lambda name=name: read_raw_text(spark, f"{source_dir.rstrip('/')}/{name}.csv"))
        for name in names})


def _restore_empty(col: F.Column) -> F.Column:
    return F.when(col == EMPTY_MARKER, F.lit("")).otherwise(col)


def scan_csv(spark: SparkSession, path: str, sampling_ratio: float = 1.0,
             multi_line: bool | None = None) -> DataFrame:
    """Read a headed raw table and infer column types from its values.

    Integers become bigint and decimals double; empty cells and ``NaN`` in a
    number column are NULL. Dates and times stay text (timestamp inference
    is off), and columns are bound by header name. Inference reads the data
    once before the scan; ``sampling_ratio`` below 1 infers from a sample,
    at the risk of typing a column from values that do not cover all rows.
    ``multi_line`` is as for :func:`read_raw_text`.
    """
    if multi_line is None:
        multi_line = has_broken_lines(spark, path)
    df = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
          .option("inferSchema", "true")
          .option("samplingRatio", str(sampling_ratio))
          .option("preferDate", "false")
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX'__never__'")
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'__never__'")
          .option("dateFormat", "yyyy-MM-dd'__never__'")
          .csv(path))
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = _restore_empty(c)
        if isinstance(field.dataType, T.IntegerType):
            c = c.cast("bigint")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        out.append(c.alias(field.name))
    return df.select(*out)
