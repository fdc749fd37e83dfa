"""Daily refresh: take a batch of all source tables through every layer.

Raw and bronze keep each load in a folder of its own. A row that arrives late
can change orders loaded long ago: a payment changes the order's total on every
fact row, an item, product or customer adds fact rows. So the silver stage asks
which orders the new rows touch and rebuilds those. Which loads silver holds is
noted in the same step that changes it. A load that is already there is left
alone, and one that stopped on the way is done again from the start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import ORDER_COLUMNS
from strata.operators.quality import require_schema
from strata.plans.refresh import publish_revenue_by_state
from strata.plans.upsert import (Dimensions, SilverTables, has_facts, merge_orders,
                                 read_merged_silver, silver_tables)
from strata.schemas import (ORDER_TABLES, SILVER_INPUT_COLUMNS, SOURCE_SCHEMAS, source_schema)
from strata.session import run_folder, run_independent
from strata.sources import bronze, raw
from strata.sources.versioned import COMPRESSION, merged_loads

LOAD = "load"


@dataclass(frozen=True)
class IncrementalLayers:
    """Where each layer lives. Silver and gold are tables of the database ``gold_table`` names."""

    raw_dir: str
    bronze_dir: str
    silver: SilverTables
    gold_table: str
    gold_snapshots: str


def incremental_layers(spark: SparkSession, folder: str, database: str) -> IncrementalLayers:
    """All layers under one folder, with their tables in ``database``."""
    return IncrementalLayers(f"{folder}/raw", f"{folder}/bronze",
                             silver_tables(spark, database, f"{folder}/silver"),
                             f"{database}.revenue_by_state", f"{folder}/gold")


def _load_folder(layers: IncrementalLayers, name: str, load: str) -> str:
    return f"{raw.raw_table_path(layers.raw_dir, name)}/{LOAD}={load}"


def add_load(spark: SparkSession, batch: dict[str, DataFrame], layers: IncrementalLayers,
             load: str) -> None:
    """Write a batch of each table to raw and from there to bronze, replacing what an
    earlier attempt at the same load left. Bronze is Parquet, so that later loads can
    look up the few columns and orders they need."""
    for name, df in batch.items():
        require_schema(name, SOURCE_SCHEMAS[name], df)

    def land(name: str) -> None:
        folder = _load_folder(layers, name, load)
        raw.write_raw(batch[name], folder)
        bronze.write_documents(
            bronze.typed_bronze(raw.read_raw_text(spark, folder, multi_line=True),
                                source_schema(name)),
            f"{bronze.bronze_path(layers.bronze_dir, name)}/{LOAD}={load}", "parquet",
            {"compression": COMPRESSION})
    run_independent({name: (lambda name=name: land(name)) for name in batch})


def _bronze(spark: SparkSession, layers: IncrementalLayers, name: str) -> DataFrame:
    """All loads of a collection, with the load each row came in."""
    schema = source_schema(name).add(LOAD, "string")
    return bronze.scan_documents(spark, bronze.bronze_path(layers.bronze_dir, name), schema, "parquet") \
        .select(*SILVER_INPUT_COLUMNS[name], LOAD)


def touched_orders(new: dict[str, DataFrame], items: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids of the orders whose fact rows may change by the ``new`` rows of each table."""
    by_product = items.join(new["products"].select("product_id").distinct(), "product_id", "left_semi")
    by_customer = orders.join(new["customers"].select("customer_id").distinct(), "customer_id",
                              "left_semi")
    return reduce(DataFrame.union, [df.select("order_id") for df in (
        new["shop_orders"], new["order_items"], new["order_payments"], by_product, by_customer)]) \
        .distinct()


def merge_into_silver(spark: SparkSession, layers: IncrementalLayers, load: str) -> None:
    """Rebuild the fact rows of all orders that the rows of ``load`` touch."""
    tables = {name: _bronze(spark, layers, name) for name in ORDER_TABLES}
    new = {name: df.where(F.col(LOAD) == load) for name, df in tables.items()}
    # Before anything is merged, only the load's own orders can have fact rows.
    affected = touched_orders(new, tables["order_items"], tables["shop_orders"]) \
        if has_facts(spark, layers.silver) else None
    # An order's current record is chosen among its rows as they were exported.
    exported = raw.read_raw_text(spark, _load_folder(layers, "shop_orders", load), ORDER_COLUMNS,
                                 multi_line=True)
    dims = Dimensions(tables["order_items"], tables["products"], tables["customers"],
                      tables["order_payments"])
    merge_orders(spark, layers.silver, exported, dims, affected, load)


def incremental_refresh(spark: SparkSession, batch: dict[str, DataFrame], layers: IncrementalLayers,
                        load: str) -> DataFrame:
    """Take one batch of the five order tables through all layers and return the
    published revenue per state.

    ``load`` names the batch, such as by its date. A load that silver already holds
    changes nothing, whatever the batch. After a stop at any point, run the same load
    again. Loads may come in any order, one at a time.
    """
    if load not in merged_loads(spark, layers.silver.facts):
        add_load(spark, batch, layers, load)
        merge_into_silver(spark, layers, load)
    return publish_revenue_by_state(read_merged_silver(spark, layers.silver), layers.gold_table,
                                    layers.gold_snapshots)


def new_layers(spark: SparkSession, job: str) -> IncrementalLayers:
    """Empty layers in a new folder and database."""
    folder = run_folder(spark, job)
    return incremental_layers(spark, folder, f"{job}_{folder.rsplit('/', 1)[-1]}")
