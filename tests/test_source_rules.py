"""Rules with a subtle grain, on small rows with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import IntegerType

from strata.functions.text import normal_form
from strata.plans import ingest
from strata.plans.sales import revenue_by_category
from strata.schemas import ORDER_TABLES, source_schema
from strata.sources import bronze


def test_an_item_counts_once_per_distinct_product_row(spark):
    items = spark.createDataFrame([("o1", 1, "p", 10.0), ("o1", 1, "p", 10.0), ("o2", 1, "p", None),
                                   ("o3", 1, "q", float("nan"))],
                                  "order_id string, order_item_id int, product_id string, price double")
    products = spark.createDataFrame(
        [("p", "Toys", 5), ("p", "Toys", 6), ("p", "Toys", 6), ("p", "garden", 5), ("q", "NA", 1)],
        "product_id string, product_category_name string, product_weight_g int")
    assert {tuple(r) for r in revenue_by_category(items, products).collect()} == {
        ("toys", 4, 20.0), ("garden", 2, 10.0), (None, 1, None)}


def test_bronze_keeps_columns_that_are_not_declared(spark):
    schema = source_schema("order_payments")
    names = [*schema.fieldNames(), "channel"]
    text = spark.createDataFrame([("o1", "1", "voucher", "2", "5.90", "web"),
                                  ("o2", "NA", "voucher", "2", "NaN", "")],
                                 ", ".join(f"{name} string" for name in names))
    rows = bronze.typed_bronze(text, schema).collect()
    assert rows[0].asDict() == dict(zip(names, ("o1", 1, "voucher", 2, 5.9, "web")))
    assert (rows[1].payment_sequential, rows[1].payment_value, rows[1].channel) == (None, None, None)


def test_bronze_refuses_text_that_is_no_number(spark):
    schema = source_schema("order_payments")
    text = spark.createDataFrame([("o1", "1", "voucher", "2", "5,90")],
                                 ", ".join(f"{name} string" for name in schema.fieldNames()))
    with pytest.raises(SparkRuntimeException, match="payment_value is no double: 5,90"):
        bronze.typed_bronze(text, schema).collect()


@pytest.mark.parametrize("job", [ingest.land_raw_job, ingest.load_bronze_job])
def test_a_mistyped_source_stops_before_any_write(spark, workdir, monkeypatch, job):
    for name in ORDER_TABLES:
        schema = source_schema(name)
        if name == "customers":
            schema = schema.add("customer_id_text", IntegerType())
            schema = type(schema)(schema.fields[1:])
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{name}.parquet")
    monkeypatch.setattr(ingest.raw, "land_raw", lambda *_: pytest.fail("written"))
    with pytest.raises(ValueError):
        job(spark, workdir)


def test_accents_of_every_script(spark):
    pairs = [("S\u00e3o  Paulo", "sao paulo"), ("\u0419\u043e\u0448\u043a\u0430\u0440", "\u0438\u043e\u0448\u043a\u0430\u0440"),
             ("\u0391\u03b8\u03ae\u03bd\u03b1", "\u03b1\u03b8\u03b7\u03bd\u03b1")]
    rows = spark.createDataFrame(pairs, "city string, expected string")
    assert rows.where(normal_form("city") != rows.expected).isEmpty()
