"""Streaming ingestion and maintenance of order data.

Every job reads its stream with the file source (new files in a folder, or
one file given by path), writes through an exactly-once sink (the file sink,
or ``foreachBatch`` with an idempotent write keyed by the batch id) and keeps
its progress in a checkpoint folder. ``run_to_end`` drives a job over what
has arrived so far and stops; a later call with the same checkpoint resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strata.functions.missing import normalize_missing
from strata.functions.money import minor_units
from strata.functions.text import state_code
from strata.functions.timestamps import parse_timestamp, utc_hour
from strata.operators.dedup import ORDER_COLUMNS, customers_dedup, latest_order_records
from strata.plans.silver import build_fact_orders
from strata.plans.upsert import merge_records
from strata.schemas import FACT_ORDERS_COLUMNS, source_schema
from strata.sources.tables import stream_path
from strata.sources.versioned import VersionedTable, read_versioned


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a source table's rows under its declared schema."""
    reader = spark.readStream.schema(source_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- bronze ingestion with exact dedup ----------------------------------------

def orders_to_bronze(orders: DataFrame, bronze_path: str) -> DataStreamWriter:
    """Append each distinct mapped order row to bronze once.

    The dedup state (one entry per distinct row, in the state store) is
    saved with the checkpoint, so repeats across batches and restarts are
    dropped; rows of an order that differ in any column are all kept.
    """
    mapped = normalize_missing(orders.select(*ORDER_COLUMNS)).dropDuplicates()
    return mapped.writeStream.format("parquet").option("path", bronze_path).outputMode("append")


# ---- current status per order ----------------------------------------------------

def upsert_current_orders(table: VersionedTable):
    """A ``foreachBatch`` function keeping one current record per order.

    Each batch is merged with the stored records of its orders by the
    current-record rule. The rule is a max, so replaying a batch after a failure
    changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_records(batch.sparkSession, table, batch, batch.select("order_id").distinct())
    return merge


def current_order_status(spark: SparkSession, table: VersionedTable) -> DataFrame:
    return read_versioned(spark, table).select("order_id", "order_status",
                                               "order_delivered_customer_date")


# ---- silver from arriving items --------------------------------------------------

def items_to_silver(items: DataFrame, orders: DataFrame, products: DataFrame,
                    customers: DataFrame, payments: DataFrame, silver_path: str) -> DataStreamWriter:
    """Join each arriving item with the current orders, products, customers and
    payment totals and add the fact rows to silver.

    Each micro-batch reads the static tables as they are when it runs, but
    only for its own orders: orders and payments are semi-joined to the
    batch's order ids first, so the payment totals are summed for those
    orders alone instead of the whole table. A batch is written to its own
    folder keyed by the batch id, so a replayed batch replaces its earlier
    attempt and no item is joined twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = normalize_missing(batch)
        ids = arrived.select("order_id").distinct()
        fact = build_fact_orders(orders.join(ids, "order_id", "left_semi"), arrived, products,
                                 customers, payments.join(ids, "order_id", "left_semi"))
        fact.select(*FACT_ORDERS_COLUMNS).write.mode("overwrite") \
            .parquet(f"{silver_path}/batch={batch_id}")
    return items.writeStream.foreachBatch(write)


def read_streamed_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The fact rows appended by ``items_to_silver``, all batches together."""
    return spark.read.parquet(silver_path).select(*FACT_ORDERS_COLUMNS)


# ---- running revenue per state --------------------------------------------------

def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, state) of every current order with a known customer: the
    current-record rule for orders, one stored version per customer key, and
    the state trimmed and upper-cased. One row per order."""
    order_customer = latest_order_records(orders).select("order_id", "customer_id")
    state = customers_dedup(customers).select(
        "customer_id", state_code("customer_state").alias("state"))
    return order_customer.join(state, "customer_id").select("order_id", "state")


def revenue_by_state_stream(payments: DataFrame, order_state: DataFrame) -> DataFrame:
    """Running paid revenue and payment count per state from arriving payments.

    ``order_state`` is a static (order_id, state) table; write it once before
    the stream starts so each micro-batch joins a stored table instead of
    recomputing it. The aggregate state (one row per state) lives in the
    checkpoint, so a restart does not count a payment twice.
    """
    matched = normalize_missing(payments.select("order_id", "payment_value")) \
        .join(order_state, "order_id")
    return matched.groupBy("state").agg(
        F.sum(minor_units("payment_value")).alias("_cents"),
        F.count(F.lit(1)).alias("n_payments"))


def overwrite_snapshot(path: str):
    """A ``foreachBatch`` function writing a complete (small) result table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("state", (F.col("_cents") / 100).cast("double").alias("paid_revenue"),
                           "n_payments")
        out.write.mode("overwrite").parquet(path)
    return write


# ---- hourly counts with a watermark ---------------------------------------------

def hourly_orders(orders: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Orders per purchase hour; an hour is final once the watermark (latest
    purchase time seen minus ``watermark``) passes its end, and rows arriving
    after that are dropped. An order counts once in each hour its purchase
    time falls in: re-sent rows of it within the watermark are dropped."""
    timed = (orders.select("order_id",
                           parse_timestamp("order_purchase_timestamp").alias("purchased"))
             .where(F.col("purchased").isNotNull())
             .withColumn("hour", utc_hour(F.col("purchased")))
             .withWatermark("purchased", watermark)
             .dropDuplicatesWithinWatermark(["order_id", "hour"]))
    counted = timed.groupBy(F.window("purchased", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_orders"))
    return counted.select(F.col("window.start").alias("hour_start"),
                          F.col("window.end").alias("hour_end"), "n_orders")
