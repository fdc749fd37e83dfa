"""Buyer segmentation by recency, frequency and monetary value (k-means)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.orders import customer_rfm
from strata.session import run_folder
from strata.sources.tables import read_bronze, read_source


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Recency in days, and log-scaled frequency and monetary value (both are
    heavy-tailed); a buyer without payments has monetary value 0."""
    return rfm.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.coalesce(F.col("monetary"), F.lit(0.0))).alias("_m"))


def segment_pipeline(k: int = 5, seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])


def customer_segments(rfm: DataFrame, k: int = 5, model_path: str | None = None) -> DataFrame:
    """Assign each buyer a segment number 0..k-1; optionally store the model.

    Scaling, clustering and assigning each read all buyers, so these are stored
    once instead of being joined and summed anew every time.
    """
    path = f"{run_folder(rfm.sparkSession, 'customer_segments')}/rfm"
    rfm.write.parquet(path)
    features = rfm_features(rfm.sparkSession.read.parquet(path))
    model: PipelineModel = segment_pipeline(k).fit(features)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(features).select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        F.col("segment").cast("int"))


def customer_segments_kmeans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rfm = customer_rfm(read_source(spark, source_dir, "shop_orders"),
                       read_source(spark, source_dir, "customers"),
                       read_bronze(spark, source_dir, "order_payments"))
    return customer_segments(rfm, model_path=f"{run_folder(spark, 'customer_segments')}/model")
