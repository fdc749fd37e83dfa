"""The layered refresh: raw, bronze, silver and gold, in order.

Every layer is a full snapshot its stage replaces, so rerunning a stage (or
the whole run, or the run from a failed stage onward) gives the same layers
as an uninterrupted run. All sources are resolved and their schemas checked
before the first write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans.gold import revenue_by_state
from strata.plans.ingest import read_bronze_orders, read_checked_sources, write_bronze
from strata.plans.silver import (fact_orders_frame, fact_orders_from_tables, read_silver,
                                 write_silver)
from strata.schemas import REVENUE_BY_STATE_DDL
from strata.session import run_folder
from strata.sources.raw import land_raw as land_raw_files
from strata.sources.warehouse import ensure_database, publish_table, read_table_preview

log = logging.getLogger(__name__)

STAGES = ("raw", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Layers:
    """Where each layer lives; given once by the caller."""
    source_dir: str
    raw_dir: str
    bronze_dir: str
    silver_path: str
    gold_table: str
    gold_snapshots: str
    source_format: str = "parquet"


def publish_revenue_by_state(silver: DataFrame, table: str, snapshot_root: str) -> DataFrame:
    """Gold job: total payment value per state from silver, replacing the
    warehouse table's rows in one operation. Returns the table's rows."""
    return publish_table(revenue_by_state(silver), table, REVENUE_BY_STATE_DDL, snapshot_root)


def run_stage(name: str, work: Callable[[], object], retries: int = 1) -> None:
    """Run one stage, retrying it up to ``retries`` times before giving up.

    Stages replace whole layers, so a retry after a partial failure leaves
    the same layer as a first-time success.
    """
    for attempt in range(retries + 1):
        try:
            work()
            return
        except Exception:
            if attempt == retries:
                raise
            log.warning("stage %s failed, retrying", name, exc_info=True)


def medallion_refresh(spark: SparkSession, layers: Layers, start_from: str = "raw",
                      retries: int = 1) -> DataFrame:
    """Rebuild every layer from ``start_from`` on and return the gold rows.

    Each stage starts only after the previous one succeeded, and a failed
    stage is retried ``retries`` times.
    """
    sources = read_checked_sources(spark, layers.source_dir, source_format=layers.source_format)
    stages = STAGES[STAGES.index(start_from):]

    def raw_stage():
        land_raw_files(sources, layers.raw_dir)

    def bronze_stage():
        write_bronze(spark, layers.raw_dir, layers.bronze_dir)

    def silver_stage():
        tables = read_bronze_orders(spark, layers.bronze_dir)
        write_silver(fact_orders_from_tables(tables), layers.silver_path)

    def gold_stage():
        publish_revenue_by_state(read_silver(spark, layers.silver_path), layers.gold_table,
                                 layers.gold_snapshots)

    work = {"raw": raw_stage, "bronze": bronze_stage, "silver": silver_stage, "gold": gold_stage}
    for stage in stages:
        run_stage(stage, work[stage], retries)
    return spark.table(layers.gold_table)


def run_layers(spark: SparkSession, source_dir: str, job: str,
               source_format: str = "parquet") -> Layers:
    """Fresh layer locations for one run, with the warehouse as a database there."""
    folder = run_folder(spark, job)
    database = f"gold_{folder.rsplit('/', 1)[-1]}"
    ensure_database(spark, database, f"{folder}/warehouse")
    return Layers(source_dir=source_dir, raw_dir=f"{folder}/raw", bronze_dir=f"{folder}/bronze",
                  silver_path=f"{folder}/silver/fact_orders",
                  gold_table=f"{database}.revenue_by_state",
                  gold_snapshots=f"{folder}/warehouse/revenue_by_state",
                  source_format=source_format)


def medallion_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return medallion_refresh(spark, run_layers(spark, source_dir, "medallion_refresh"))


def publish_from_sources(spark: SparkSession, source_dir: str, job: str) -> Layers:
    """Build and store silver from the sources, then publish gold from the stored silver."""
    layers = run_layers(spark, source_dir, job)
    write_silver(fact_orders_frame(spark, source_dir), layers.silver_path)
    publish_revenue_by_state(read_silver(spark, layers.silver_path), layers.gold_table,
                             layers.gold_snapshots)
    return layers


def publish_revenue_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = publish_from_sources(spark, source_dir, "publish_revenue_by_state")
    return spark.table(layers.gold_table)


def scan_sql_table_job(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Publish gold, then read the warehouse table back, limited to ``n`` rows."""
    layers = publish_from_sources(spark, source_dir, "scan_sql_table")
    return read_table_preview(spark, layers.gold_table, n)
