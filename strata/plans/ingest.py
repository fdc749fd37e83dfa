"""Raw and bronze layers: land source tables as CSV text, load them as documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.quality import require_schema
from strata.plans import duckdb_sql as _sql
from strata.schemas import (ORDER_TABLES, SILVER_INPUT_COLUMNS, SOURCE_SCHEMAS, projected_schema,
                            source_schema)
from strata.session import run_folder, run_independent
from strata.sources import bronze, raw
from strata.sources.tables import read_source, read_sources


def raw_report(spark: SparkSession, raw_dir: str, tables) -> DataFrame:
    """Per raw table: rows read back from the written text and its column count."""
    parts = []
    for name in tables:
        written = raw.read_raw_text(spark, raw.raw_table_path(raw_dir, name), multi_line=True)
        parts.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
            F.lit(len(written.columns)).cast("int").alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)


def land_raw(spark: SparkSession, sources: dict[str, DataFrame], raw_dir: str) -> DataFrame:
    """Copy every source into the raw zone and report what was written.

    Returns one row per table: rows read back from the written text (equal to
    the source count) and the number of columns written.
    """
    raw.land_raw(sources, raw_dir)
    return raw_report(spark, raw_dir, list(sources))


def write_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str, tables=ORDER_TABLES,
                 fmt: str = "json",
                 options: dict[str, str] | None = None) -> dict[str, StructType]:
    """Load raw tables into bronze collections, one document per row.

    All raw tables are resolved (header read) before any collection is
    replaced. Missing tokens and NaN become NULL and the declared columns are
    typed by name; each collection is replaced as a whole. Returns the schema
    of each collection, with the columns that are not declared.
    """
    # Files of the raw zone are as large as the tasks that wrote them, so none needs splitting.
    raw_tables = run_independent(
        {name: (lambda name=name: raw.read_raw_text(spark, raw.raw_table_path(raw_dir, name),
                                                    multi_line=True))
         for name in tables})
    typed = {name: bronze.typed_bronze(text, source_schema(name))
             for name, text in raw_tables.items()}
    run_independent(
        {name: (lambda name=name, df=df: bronze.write_documents(
            df, bronze.bronze_path(bronze_dir, name), fmt, options))
         for name, df in typed.items()})
    return {name: df.schema for name, df in typed.items()}


def bronze_report(spark: SparkSession, bronze_dir: str, schemas: dict[str, StructType],
                  fmt: str = "json",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Per collection: documents stored and NULL cells among them, read back."""
    parts = []
    for name, schema in schemas.items():
        stored = bronze.scan_documents(spark, bronze.bronze_path(bronze_dir, name), schema,
                                       fmt, options)
        nulls = sum((F.col(c).isNull().cast("bigint") for c in stored.columns), F.lit(0))
        parts.append(stored.agg(F.count(F.lit(1)).alias("n_documents"),
                                F.sum(nulls).alias("n_null_cells")).select(
            F.lit(name).alias("table_name"), F.col("n_documents").cast("bigint"),
            F.coalesce(F.col("n_null_cells"), F.lit(0)).cast("bigint").alias("n_null_cells")))
    return reduce(DataFrame.unionByName, parts)


def load_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str,
                tables=ORDER_TABLES, fmt: str = "json",
                options: dict[str, str] | None = None) -> DataFrame:
    """Write bronze from the raw zone, then report documents and NULL cells."""
    schemas = write_bronze(spark, raw_dir, bronze_dir, tables, fmt, options)
    return bronze_report(spark, bronze_dir, schemas, fmt, options)


def read_bronze_orders(spark: SparkSession, bronze_dir: str) -> dict[str, DataFrame]:
    """The five bronze collections under the silver build's narrow column lists."""
    return {name: bronze.scan_documents(spark, bronze.bronze_path(bronze_dir, name),
                                        projected_schema(name, SILVER_INPUT_COLUMNS[name]))
            for name in ORDER_TABLES}


def read_checked_sources(spark: SparkSession, source_dir: str, tables=ORDER_TABLES,
                         source_format: str = "parquet") -> dict[str, DataFrame]:
    """Source tables as Parquet or headed CSV (``source_format``); fails before any
    write if one is missing or departs from its schema. CSV columns are all text, so
    only their names are checked; bronze gives them their types."""
    if source_format == "csv":
        sources = raw.read_exports(spark, source_dir, tables)
        declared = {name: [(column, "string") for column, _ in SOURCE_SCHEMAS[name]]
                    for name in tables}
    else:
        sources, declared = read_sources(spark, source_dir, tables), SOURCE_SCHEMAS
    for name, df in sources.items():
        require_schema(name, declared[name], df)
    return sources


def land_raw_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = read_checked_sources(spark, source_dir)
    return land_raw(spark, sources, f"{run_folder(spark, 'land_raw')}/raw")


def load_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = run_folder(spark, "load_bronze")
    raw.land_raw(read_checked_sources(spark, source_dir), f"{folder}/raw")
    return load_bronze(spark, f"{folder}/raw", f"{folder}/bronze")


def scan_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_items landed as headed text, read back with inferred column types."""
    folder = run_folder(spark, "scan_csv")
    path = raw.raw_table_path(f"{folder}/raw", "order_items")
    raw.write_raw(read_source(spark, source_dir, "order_items"), path)
    return raw.scan_csv(spark, path)


def rows_to_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.rows_to_documents(read_source(spark, source_dir, "customers"))


def scan_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_payments loaded to bronze, read back under a two-column schema."""
    folder = run_folder(spark, "scan_documents")
    raw.land_raw(read_checked_sources(spark, source_dir, ["order_payments"]), f"{folder}/raw")
    write_bronze(spark, f"{folder}/raw", f"{folder}/bronze", tables=["order_payments"])
    return bronze.scan_documents(spark, bronze.bronze_path(f"{folder}/bronze", "order_payments"),
                                 projected_schema("order_payments", ["order_id", "payment_value"]))


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

LAND_RAW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST({len(SOURCE_SCHEMAS[t])} AS INTEGER) AS n_columns FROM {t}" for t in ORDER_TABLES)


def _null_cells(table: str) -> str:
    return " + ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
                      for c, _ in SOURCE_SCHEMAS[table])


LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_documents, "
    f"CAST({_null_cells(t)} AS BIGINT) AS n_null_cells FROM ({_sql.bronze_select(t)})"
    for t in ORDER_TABLES)

SCAN_CSV_SQL = f"""
SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
       shipping_limit_date, {_sql.nan_null('price')} AS price,
       {_sql.nan_null('freight_value')} AS freight_value
FROM order_items"""

SCAN_DOCUMENTS_SQL = f"""
SELECT CASE WHEN order_id IN ({_sql.TOKENS}) THEN NULL ELSE order_id END AS order_id,
       {_sql.nan_null('payment_value')} AS payment_value
FROM order_payments"""
