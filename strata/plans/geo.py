"""Places: canonical city per zip prefix, prefix centroids, seller-to-buyer distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.geo import haversine_km
from strata.functions.stats import fixed_point_mean
from strata.functions.text import normal_form, state_code
from strata.operators.dedup import customers_dedup, latest_order_records
from strata.plans import duckdb_sql as _sql
from strata.plans.sales import distinct_items
from strata.sources.tables import read_source, read_tables

# Bounding box of the country the marketplace ships in (degrees, inclusive);
# points outside it are geocoding errors.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -30.0)

# Coordinates are averaged at micro-degree precision (about 0.1 m) and
# distances at millimetres, so the means do not depend on row order.
COORDINATE_DECIMALS = 6
DISTANCE_DECIMALS = 6


def _most_frequent(df: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """Per key, the value with the most rows; ties to the smallest value."""
    counted = df.groupBy(key, value.alias("_v")).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_v").isNotNull())
    best = counted.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("_v"))).alias("_b"))
    return best.select(key, F.col("_b._v").alias(name))


def city_name_normalization(geolocation: DataFrame) -> DataFrame:
    """One canonical city and state per zip prefix from many spellings."""
    g = geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")
    rows = g.groupBy("zip_code_prefix").agg(F.count(F.lit(1)).alias("n_rows"))
    city = _most_frequent(g, "zip_code_prefix", normal_form("geolocation_city"), "city")
    state = _most_frequent(g, "zip_code_prefix", state_code("geolocation_state"), "state")
    return (rows.join(city, "zip_code_prefix", "left").join(state, "zip_code_prefix", "left")
            .select("zip_code_prefix", "city", "state", "n_rows"))


def zip_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate per zip prefix over the points inside the country's box."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
    return geolocation.where(inside).groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        fixed_point_mean(lat, COORDINATE_DECIMALS).alias("lat"),
        fixed_point_mean(lng, COORDINATE_DECIMALS).alias("lng"),
        F.count(F.lit(1)).alias("n_points"))


def seller_customer_distance(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                             customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Average great-circle distance from seller to buyer per customer state.

    The centroid table has one row per zip prefix, so it is small next to the
    item rows; Spark broadcasts it to both lookups when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    centroids = zip_prefix_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    seller_pt = centroids.select(F.col("zip_code_prefix").alias("seller_zip"),
                                 F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    buyer_pt = centroids.select(F.col("zip_code_prefix").alias("customer_zip"),
                                F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    order_customer = latest_order_records(orders).select("order_id", "customer_id")
    buyer = customers_dedup(customers).select(
        "customer_id", F.col("customer_zip_code_prefix").alias("customer_zip"),
        state_code("customer_state").alias("state"))
    seller = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    joined = (distinct_items(items).select("order_id", "seller_id")
              .join(seller, "seller_id").join(seller_pt, "seller_zip")
              .join(order_customer, "order_id").join(buyer, "customer_id")
              .join(buyer_pt, "customer_zip"))
    distance = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_items"),
        fixed_point_mean(distance, DISTANCE_DECIMALS).alias("avg_km"))


def city_name_normalization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_name_normalization(read_source(spark, source_dir, "geolocation"))


def zip_prefix_centroids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_prefix_centroids(read_source(spark, source_dir, "geolocation"))


def seller_customer_distance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = read_tables(spark, source_dir, "order_items", "sellers", "shop_orders", "customers",
                         "geolocation")
    return seller_customer_distance(*tables)


# ---- the same results in DuckDB SQL, checked by the test suite ------------------

def _most_frequent_sql(expr: str, name: str) -> str:
    return f"""{name}_pick AS (
  SELECT zip_code_prefix, v AS {name} FROM (
    SELECT zip_code_prefix, v, row_number() OVER (PARTITION BY zip_code_prefix
             ORDER BY n DESC, v ASC) AS rn
    FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix, {expr} AS v, count(*) AS n
          FROM geolocation GROUP BY ALL) WHERE v IS NOT NULL) WHERE rn = 1)"""


CITY_NAME_NORMALIZATION_SQL = ("WITH "
                               + _most_frequent_sql(_sql.normal_form("geolocation_city"), "city")
                               + ",\n"
                               + _most_frequent_sql(_sql.state_code("geolocation_state"), "state")
                               + """,
r AS (SELECT geolocation_zip_code_prefix AS zip_code_prefix, CAST(count(*) AS BIGINT) AS n_rows
      FROM geolocation GROUP BY ALL)
SELECT r.zip_code_prefix, c.city, s.state, r.n_rows
FROM r LEFT JOIN city_pick c ON r.zip_code_prefix = c.zip_code_prefix
LEFT JOIN state_pick s ON r.zip_code_prefix = s.zip_code_prefix""")

_CENTROIDS = f"""centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         CAST(sum(CAST(round(geolocation_lat * 1000000) AS BIGINT)) AS DOUBLE) / count(*) / 1000000.0
           AS lat,
         CAST(sum(CAST(round(geolocation_lng * 1000000) AS BIGINT)) AS DOUBLE) / count(*) / 1000000.0
           AS lng,
         CAST(count(*) AS BIGINT) AS n_points
  FROM geolocation
  WHERE geolocation_lat BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]}
    AND geolocation_lng BETWEEN {LNG_RANGE[0]} AND {LNG_RANGE[1]}
  GROUP BY ALL)"""

ZIP_PREFIX_CENTROIDS_SQL = "WITH " + _CENTROIDS + "\nSELECT * FROM centroids"

SELLER_CUSTOMER_DISTANCE_SQL = ("WITH " + _CENTROIDS + ",\n" + _sql.DISTINCT_ITEMS + ",\n"
                                + _sql.LATEST_ORDERS + ",\n" + _sql.CUSTOMERS_DEDUP + f""",
j AS (
  SELECT {_sql.state_code('c.customer_state')} AS state,
         radians(sp.lat) AS p1, radians(cp.lat) AS p2,
         radians(cp.lat) - radians(sp.lat) AS dlat, radians(cp.lng) - radians(sp.lng) AS dlng
  FROM d_items i JOIN sellers s ON i.seller_id = s.seller_id
  JOIN centroids sp ON s.seller_zip_code_prefix = sp.zip_code_prefix
  JOIN latest l ON i.order_id = l.order_id
  JOIN cust c ON l.customer_id = c.customer_id
  JOIN centroids cp ON c.customer_zip_code_prefix = cp.zip_code_prefix)
SELECT state, CAST(count(*) AS BIGINT) AS n_items,
       CAST(sum(CAST(round(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(dlat / 2), 2)
           + cos(p1) * cos(p2) * pow(sin(dlng / 2), 2)))) * 1000000) AS BIGINT)) AS DOUBLE)
         / count(*) / 1000000.0 AS avg_km
FROM j GROUP BY state""")
