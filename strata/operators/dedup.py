"""Reducing repeated and re-sent rows to one current row per key.

Each rule is one grouped ``max``/``min`` over a struct whose leading fields
encode the preference and whose trailing fields carry the row. The aggregate
is partial (map-side), so a key repeated a million times costs one row per
map partition in the shuffle, and the result does not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.missing import is_blank_or_missing
from strata.functions.timestamps import parse_timestamp

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _unpack(df: DataFrame, key: str, struct_col: str, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(f"{struct_col}.{c}").alias(c) if c != key else F.col(key)
                       for c in columns])


def order_progress_key(prefix: str = "") -> list[Column]:
    """Preference of an order row: a parsable delivery time beats none and a
    later one wins; then the carrier hand-over time; then the approval time."""
    return [
        parse_timestamp(f"{prefix}order_delivered_customer_date").alias("_delivered"),
        parse_timestamp(f"{prefix}order_delivered_carrier_date").alias("_carrier"),
        parse_timestamp(f"{prefix}order_approved_at").alias("_approved"),
    ]


def latest_order_records(orders: DataFrame) -> DataFrame:
    """One current record per order_id, keeping the most advanced lifecycle state.

    Remaining ties go to the row that is greatest compared column by column
    as text (NULL lowest); exact repeats are one row. Idempotent.
    """
    chosen = F.max(F.struct(*order_progress_key(), *[F.col(c) for c in ORDER_COLUMNS]))
    reduced = orders.select(*ORDER_COLUMNS).groupBy("order_id").agg(chosen.alias("_r"))
    return _unpack(reduced, "order_id", "_r", ORDER_COLUMNS)


def _nulls_last(col: str) -> list[Column]:
    return [F.col(col).isNull().alias(f"_{col}_null"), F.col(col)]


def customers_dedup(customers: DataFrame) -> DataFrame:
    """One row per customer_id: its most frequent distinct row.

    Ties go to the smallest city, then zip prefix, then person key, then state
    (code point order, NULL last). Values are copied unchanged.
    """
    cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
            "customer_city", "customer_state"]
    counted = customers.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    preference = F.struct(
        (-F.col("_n")).alias("_neg_n"),
        *_nulls_last("customer_city"), *_nulls_last("customer_zip_code_prefix"),
        *_nulls_last("customer_unique_id"), *_nulls_last("customer_state"),
    )
    reduced = counted.groupBy("customer_id").agg(F.min(preference).alias("_r"))
    return _unpack(reduced, "customer_id", "_r", cols)


PRODUCT_COLUMNS = [
    "product_id", "product_category_name", "product_name_length",
    "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]


def products_dedup(products: DataFrame) -> DataFrame:
    """One row per product_id, preferring a version with a known category.

    Then the most frequent row wins, then the smallest category, then the
    smallest remaining columns in table order (NULL last).
    """
    cols = PRODUCT_COLUMNS
    counted = products.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rest = [c for c in cols if c not in ("product_id", "product_category_name")]
    preference = F.struct(
        is_blank_or_missing("product_category_name").alias("_no_category"),
        (-F.col("_n")).alias("_neg_n"),
        *_nulls_last("product_category_name"),
        *[part for c in rest for part in _nulls_last(c)],
    )
    reduced = counted.groupBy("product_id").agg(F.min(preference).alias("_r"))
    return _unpack(reduced, "product_id", "_r", cols)


def distinct_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Exact repeats once. When the data promises that rows equal on ``key``
    are copies, deduplicating on the key alone is the same and cheaper."""
    return df.dropDuplicates(key) if key else df.distinct()
