"""Silver upserts and streaming jobs: batches, replays, stops and restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.functions.missing import normalize_missing
from strata.operators.dedup import ORDER_COLUMNS
from strata.schemas import source_schema
from strata.streaming import orders as so

ORDER_DDL = ", ".join(f"{c} string" for c in ORDER_COLUMNS)


def _order(oid, cust, status, purchase, approved=None, carrier=None, delivered=None,
           estimated="2019-02-01 00:00:00"):
    return (oid, cust, status, purchase, approved, carrier, delivered, estimated)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# ---- daily loads of all tables ---------------------------------------------------

def _late_rows(spark):
    """Two loads; in the second, each table holds a row that changes an older order."""
    def frame(table, rows):
        schema = source_schema(table)
        return spark.createDataFrame([row + (None,) * (len(schema) - len(row)) for row in rows], schema)

    first = {
        "shop_orders": [_order(f"o{i}", f"c{i}", "shipped", f"2019-0{i}-01 10:00:00") for i in range(1, 7)],
        "order_items": [(f"o{i}", 1, f"p{i}", "s", "", 10.0 * i, 1.0) for i in range(1, 7) if i != 2],
        "order_payments": [(f"o{i}", 1, "voucher", 1, 11.0 * i) for i in range(1, 7)],
        "customers": [(f"c{i}", "u", "01", "x", "SP" if i % 2 else "RJ") for i in range(1, 7) if i != 3],
        "products": [(f"p{i}", "toys") for i in range(1, 7) if i != 4],
    }
    later = {
        "shop_orders": [_order("o5", "c5", "delivered", "2019-05-01 10:00:00", None, None,
                               "2019-05-09 10:00:00"), _order("o7", "c1", "created", "NA")],
        "order_items": [("o2", 1, "p1", "s", "", 20.0, 1.0), ("o1", 1, "p1", "s", "", 10.0, 1.0)],
        "order_payments": [("o1", 2, "voucher", 1, 100.0), ("o6", 1, "voucher", 1, 66.0),
                           ("o7", 1, "voucher", 1, float("nan"))],
        "customers": [("c3", "u", "01", "x", "MG"), ("c6", "u", "01", "y", "RJ")],
        "products": [("p4", "toys"), ("p5", "Toys")],
    }
    return [{name: frame(name, rows) for name, rows in load.items()} for load in (first, later)]


# ---- streaming -------------------------------------------------------------------

def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ORDER_DDL).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/batch={i:03d}")


def _stream_folder_batches(spark, workdir):
    a = _order("o1", "c1", "shipped", "2019-01-01 10:00:00", "2019-01-01 11:00:00")
    b = _order("o1", "c1", "delivered", "2019-01-01 10:00:00", "2019-01-01 11:00:00",
               "2019-01-02 09:00:00", "2019-01-04 09:00:00")
    c = _order("o2", "NA", "created", "2019-01-02 10:00:00")
    d = _order("o3", "c2", " Delivered ", "not available")
    return [[a, a, c], [b, a], [c, d, b]]


def test_stream_to_bronze_dedups_across_batches_and_restarts(spark, workdir):
    batches = _stream_folder_batches(spark, workdir)
    source = f"{workdir}/landing"
    schema_df = spark.createDataFrame([], ORDER_DDL)
    out, ck = f"{workdir}/bronze", f"{workdir}/ck"
    for upto in (1, 3):
        _write_batches(spark, source, batches[:upto])
        stream = spark.readStream.schema(schema_df.schema).option("maxFilesPerTrigger", 1) \
            .parquet(f"{source}/batch=*")
        so.run_to_end(so.orders_to_bronze(stream, out), ck)
    got = spark.read.parquet(out)
    expected = normalize_missing(spark.createDataFrame(
        [r for rows in batches for r in rows], ORDER_DDL)).distinct()
    assert got.count() == 4 and _same(got, expected)
    so.run_to_end(so.orders_to_bronze(
        spark.readStream.schema(schema_df.schema).parquet(f"{source}/batch=*"), out), ck)
    assert spark.read.parquet(out).count() == 4


def test_hourly_counts_close_hours_after_the_watermark(spark, workdir):
    source, out, ck = f"{workdir}/landing", f"{workdir}/hourly", f"{workdir}/ck"
    schema = spark.createDataFrame([], ORDER_DDL).schema
    batches = [
        [_order("a", "c", "created", "2019-01-01 10:15:00"),
         _order("b", "c", "created", "2019-01-01 10:45:00")],
        [_order("c", "c", "created", "2019-01-03 00:00:00")],
        # arrives after the watermark passed 10:00-11:00 on Jan 1: dropped
        [_order("d", "c", "created", "2019-01-01 10:30:00"),
         _order("e", "c", "created", "2019-01-05 00:00:00")],
    ]
    for upto in range(1, 4):
        _write_batches(spark, source, batches[:upto])
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .parquet(f"{source}/batch=*")
        writer = so.hourly_orders(stream).writeStream.format("parquet") \
            .option("path", out).outputMode("append")
        so.run_to_end(writer, ck)
    got = {r.hour_start.astimezone(dt.timezone.utc).replace(tzinfo=None): r.n_orders
           for r in spark.read.parquet(out).collect()}
    assert got == {dt.datetime(2019, 1, 1, 10): 2, dt.datetime(2019, 1, 3, 0): 1}


def test_stream_revenue_restarts_without_double_counting(spark, workdir):
    order_state = spark.createDataFrame([("o1", "SP"), ("o2", "RJ"), ("o3", "SP")],
                                        "order_id string, state string")
    pay_ddl = ("order_id string, payment_sequential int, payment_type string, "
               "payment_installments int, payment_value double")
    batches = [
        [("o1", 1, "credit_card", 1, 10.0), ("o2", 1, "voucher", 1, 5.5)],
        [("o1", 1, "credit_card", 1, 10.0), ("o9", 1, "voucher", 1, 99.0)],
        [("o3", 1, "boleto", 1, float("nan")), ("o3", 2, "boleto", 1, 1.25)],
    ]
    source, out, ck = f"{workdir}/payments", f"{workdir}/revenue", f"{workdir}/ck"
    schema = spark.createDataFrame([], pay_ddl).schema
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, pay_ddl).coalesce(1).write.parquet(f"{source}/batch={i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .parquet(f"{source}/batch=*")
        writer = so.revenue_by_state_stream(stream, order_state).writeStream \
            .outputMode("complete").foreachBatch(so.overwrite_snapshot(out))
        so.run_to_end(writer, ck)
    got = {r.state: (r.paid_revenue, r.n_payments) for r in spark.read.parquet(out).collect()}
    assert got == {"SP": (21.25, 4), "RJ": (5.5, 1)}
