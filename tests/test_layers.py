"""Raw zone, bronze documents, gold publishing and the layered refresh."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from strata.plans.ingest import land_raw, load_bronze
from strata.plans.refresh import medallion_refresh, run_layers
from strata.schemas import source_schema
from strata.sources import bronze, raw
from strata.sources.tables import read_sources

# Made-up customer rows with awkward text.
AWKWARD_CUSTOMERS = [
    ("c1", "u1", "01310", 'say "hi", ok', "SP"),
    ("c2", "u2", "00001", "line\nbreak", "sp"),
    ("c3", "u3", "12345", "  padded  ", "RJ"),
    ("c4", "u4", "54321", "", None),
    ("c5", "u5", "99999", "São José 🎉", "MG"),
    ("c5", "u5", "99999", "São José 🎉", "MG"),
    ("c6", None, "02020", "crlf\r\nline", "NA"),
]
CUSTOMER_DDL = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                "customer_city string, customer_state string")


def test_raw_round_trip_keeps_every_value(spark, workdir):
    df = spark.createDataFrame(AWKWARD_CUSTOMERS, CUSTOMER_DDL)
    path = f"{workdir}/raw/customers"
    raw.write_raw(df, path)
    back = raw.read_raw_text(spark, path)
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    raw.write_raw(df.limit(2), path)
    assert raw.read_raw_text(spark, path).count() == 2


def test_raw_binds_columns_by_header_name(spark, workdir):
    df = spark.createDataFrame([("a", "1", "x")], "z string, y string, extra string")
    raw.write_raw(df, f"{workdir}/t")
    back = raw.read_raw_text(spark, f"{workdir}/t", ["y", "z"])
    assert back.collect()[0].asDict() == {"y": "1", "z": "a"}


def test_scan_csv_infers_types_and_keeps_dates_as_text(spark, workdir):
    df = spark.createDataFrame(
        [("o1", 1, "2019-01-01 10:00:00", 10.5, float("nan")), ("o2", 2, "2019-01-02", None, 1.0)],
        "order_id string, order_item_id int, shipping_limit_date string, price double, "
        "freight_value double")
    raw.write_raw(df, f"{workdir}/items")
    out = raw.scan_csv(spark, f"{workdir}/items")
    types = dict(out.dtypes)
    assert types == {"order_id": "string", "order_item_id": "bigint",
                     "shipping_limit_date": "string", "price": "double",
                     "freight_value": "double"}
    rows = sorted(out.collect())
    assert rows[0].freight_value is None and rows[1].price is None
    assert rows[1].shipping_limit_date == "2019-01-02"


def test_land_raw_fails_before_writing_when_a_source_is_missing(spark, workdir, small_dir):
    with pytest.raises(AnalysisException):
        read_sources(spark, small_dir, ["shop_orders", "no_such_table"])
    assert not os.path.exists(f"{workdir}/raw")


def test_bronze_documents_and_header_only_tables(spark, workdir):
    df = spark.createDataFrame(AWKWARD_CUSTOMERS, CUSTOMER_DDL)
    docs = bronze.rows_to_documents(df).collect()
    assert len(docs) == len(AWKWARD_CUSTOMERS)
    parsed = [tuple(json.loads(r.doc)[c] for c in df.columns) for r in docs]
    assert sorted(parsed, key=str) == sorted(AWKWARD_CUSTOMERS, key=str)
    assert all(set(json.loads(r.doc)) == set(df.columns) for r in docs)

    raw_dir, bronze_dir = f"{workdir}/raw", f"{workdir}/bronze"
    raw.write_raw(df, f"{raw_dir}/customers")
    report = load_bronze(spark, raw_dir, bronze_dir, tables=["customers"]).first()
    # NULL cells after mapping: c4's '' and NULL state, c6's NULL person key and 'NA' state.
    assert report.n_documents == 7 and report.n_null_cells == 4
    stored = bronze.scan_documents(spark, f"{bronze_dir}/customers", source_schema("customers"))
    assert stored.where(F.col("customer_city") == "  padded  ").count() == 1

    raw.write_raw(df.limit(0), f"{raw_dir}/customers")
    report = load_bronze(spark, raw_dir, bronze_dir, tables=["customers"]).first()
    assert report.n_documents == 0
    assert bronze.scan_documents(spark, f"{bronze_dir}/customers",
                                 source_schema("customers")).count() == 0


def test_scan_documents_ignores_extra_and_nulls_absent_fields(spark, workdir):
    path = f"{workdir}/docs"
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write('{"order_id": "a", "payment_value": 1.5, "extra": 1}\n{"order_id": "b"}\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("order_id", T.StringType()),
                           T.StructField("payment_value", T.DoubleType())])
    rows = sorted(bronze.scan_documents(spark, path, schema).collect())
    assert [tuple(r) for r in rows] == [("a", 1.5), ("b", None)]


def test_refresh_stops_before_any_write_when_a_source_is_missing(spark, small_dir, workdir):
    layers = run_layers(spark, f"{workdir}/nowhere", "test_refresh_missing")
    with pytest.raises(AnalysisException):
        medallion_refresh(spark, layers)
    assert not os.path.exists(layers.raw_dir)


def test_land_raw_report(spark, small_dir, workdir):
    sources = read_sources(spark, small_dir, ["products"])
    report = land_raw(spark, sources, f"{workdir}/raw").first()
    assert (report.n_rows, report.n_columns) == (sources["products"].count(), 9)


def _export(df, path, columns, newline, mark):
    """One CSV file with the columns in the given order, as another system may write it."""
    def cell(value):
        if value is None:
            return ""
        text = str(value)
        return '"' + text.replace('"', '""') + '"' if any(c in text for c in '",\r\n') else text

    rows = [columns] + [[cell(row[c]) for c in columns] for row in df.collect()]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(mark + "".join(",".join(row) + newline for row in rows))


def test_a_large_file_without_broken_lines_is_read_by_several_tasks(spark, workdir, monkeypatch):
    rows = [("id", "text")] + [(str(i), f'"say ""{i}"", ok"') for i in range(20_000)]
    with open(f"{workdir}/t.csv", "w") as f:
        f.writelines(",".join(row) + "\n" for row in rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        df = raw.read_raw_text(spark, f"{workdir}/t.csv")
        assert df.rdd.getNumPartitions() > 3 and df.where("text LIKE 'say \"%'").count() == 20_000
        with open(f"{workdir}/t.csv", "a") as f:
            f.write('x,"two\nlines"\n')
        assert raw.read_raw_text(spark, f"{workdir}/t.csv").where("id = 'x'").first().text == "two\nlines"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_layers_are_stored_compressed(spark, workdir):
    rows = spark.range(5_000).select(F.lit("the same long text in every row").alias("name"))
    raw.write_raw(rows, f"{workdir}/raw")
    bronze.write_documents(rows, f"{workdir}/bronze")
    for layer, plain in (("raw", 32 * 5_000), ("bronze", 43 * 5_000)):
        files = [f"{workdir}/{layer}/{name}" for name in os.listdir(f"{workdir}/{layer}")]
        assert 0 < sum(map(os.path.getsize, files)) < plain / 5
    assert raw.read_raw_text(spark, f"{workdir}/raw").distinct().collect() == rows.distinct().collect()
