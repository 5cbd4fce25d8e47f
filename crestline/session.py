"""SparkSession setup for the CLI and tests. The jobs themselves can run in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches reuse the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_DEFAULTS = {
    # Streaming state may be larger than the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    # Let inputs and shuffles of a few megabytes use every core.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "crestline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Cluster or single-machine defaults apply only to options the deployment has not set.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    is_local = spark.sparkContext.master.startswith("local")
    for key, value in (
        _SINGLE_MACHINE_DEFAULTS if is_local else _CLUSTER_DEFAULTS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
