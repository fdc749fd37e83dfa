"""Declared schemas of the marketplace exports and of the pipeline's layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Column lists and types of the nine raw marketplace exports, in table order.
SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "shop_orders": [
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("order_purchase_timestamp", "string"), ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ],
    "order_items": [
        ("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"),
        ("seller_id", "string"), ("shipping_limit_date", "string"), ("price", "double"),
        ("freight_value", "double"),
    ],
    "order_payments": [
        ("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
        ("payment_installments", "int"), ("payment_value", "double"),
    ],
    "customers": [
        ("customer_id", "string"), ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"), ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "products": [
        ("product_id", "string"), ("product_category_name", "string"),
        ("product_name_length", "int"), ("product_description_length", "int"),
        ("product_photos_qty", "int"), ("product_weight_g", "int"),
        ("product_length_cm", "int"), ("product_height_cm", "int"),
        ("product_width_cm", "int"),
    ],
    "sellers": [
        ("seller_id", "string"), ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"), ("seller_state", "string"),
    ],
    "order_reviews": [
        ("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", "string"), ("review_answer_timestamp", "string"),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", "string"), ("geolocation_lat", "double"),
        ("geolocation_lng", "double"), ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ],
    "category_names": [
        ("product_category_name", "string"), ("product_category_name_english", "string"),
    ],
}

# The five tables the order pipeline moves through raw, bronze and silver.
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "customers", "products")

# The narrow column lists the silver build reads from bronze.
SILVER_INPUT_COLUMNS: dict[str, list[str]] = {
    "shop_orders": ["order_id", "customer_id", "order_purchase_timestamp"],
    "order_items": ["order_id", "product_id", "price"],
    "products": ["product_id", "product_category_name"],
    "customers": ["customer_id", "customer_city", "customer_state"],
    "order_payments": ["order_id", "payment_value"],
}

FACT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "product_id", "price", "product_category_name",
    "customer_city", "customer_state", "payment_value", "order_date",
]

FACT_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("payment_value", T.DoubleType()),
    T.StructField("order_date", T.TimestampType()),
])

REVENUE_BY_STATE_DDL = "customer_state STRING, total_revenue DOUBLE"


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[dtype], True) for name, dtype in columns])


def source_schema(table: str) -> T.StructType:
    return struct_type(SOURCE_SCHEMAS[table])


def projected_schema(table: str, columns: list[str]) -> T.StructType:
    """The declared schema of ``table`` restricted to ``columns``, in that order."""
    types = dict(SOURCE_SCHEMAS[table])
    return struct_type([(name, types[name]) for name in columns])
