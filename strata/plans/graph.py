"""Co-purchase structure of the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.operators.pairs import co_occurring_pairs
from strata.sources.tables import read_source


def co_purchase_components(items: DataFrame) -> DataFrame:
    """Products grouped into connected components of "bought in the same order";
    each component is named by its smallest product id."""
    return connected_components(items.select("order_id", "product_id"),
                                node_col="product_id", group_col="order_id")


def product_pair_counts(items: DataFrame) -> DataFrame:
    """Pairs of distinct products bought in at least two of the same orders,
    with the number of such orders; repeated items of one product add nothing."""
    pairs = co_occurring_pairs(items.select("order_id", "product_id"), "order_id",
                               "product_id", min_groups=2)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("n_groups").alias("n_orders"))


def product_pair_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pair_counts(read_source(spark, source_dir, "order_items"))


def co_purchase_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return co_purchase_components(read_source(spark, source_dir, "order_items"))


# ---- the same result in DuckDB SQL, checked by the test suite -------------------

PRODUCT_PAIR_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS n_orders
FROM s x JOIN s y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 2"""
