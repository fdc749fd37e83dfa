"""Session defaults and the shared work folder for jobs that write layers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

# Settings a job relies on. Adaptive execution re-plans joins at runtime
# (broadcast when a side turns out small, split skewed partitions), which is
# what keeps the hot product and hot state of the marketplace data in check.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is the shared storage every executor can reach. Only
    when the session has none (a local test) is a fresh local folder set.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="strata-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root.

    Each call gets its own folder, so the lazy DataFrames a job returns keep
    reading the files that run wrote.
    """
    return f"{checkpoint_root(spark)}/strata/{job}/{uuid.uuid4().hex}"


T = TypeVar("T")


def run_independent(actions: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run independent Spark actions (such as writes of different tables) from
    a few threads so their jobs share the cluster, and return their results
    by name. The first failure is raised after every action has finished."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
    return {name: future.result() for name, future in futures.items()}
