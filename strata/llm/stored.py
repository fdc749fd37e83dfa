"""Intermediate tables in the run's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Lets Spark delete a query's shuffle files as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables this process wrote and may delete again.
_written: set[str] = set()


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back.

    Cuts the lineage (a lost executor never costs more than the step that was
    running), keeps an expensive step from running once per use, and gives the
    planner real sizes, so it broadcasts only what is small. The table replaces
    the step's shuffle files, so those do not wait for a garbage collection:
    the disk a job needs is that of its largest step, not of all of them.
    """
    path = f"{folder}/{name}"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    _written.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete tables that :func:`stored` wrote in this process and nothing reads any more."""
    for name in names:
        path = f"{folder}/{name}"
        if path in _written:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
            _written.remove(path)
