"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One report roughly fills the default codegen cache, and the next reuses many of the same classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    # Read the row groups of a small export in parallel.
    "spark.sql.files.openCostInBytes": "1m",
    # Small tables still have one file per day; write them on all cores and list them without a Spark job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``cores`` cores, or use the master set by spark-submit if ``cores`` is None."""
    builder = SparkSession.builder.appName("clickweave").config(map=_COMMON_CONFIG)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=_LOCAL_CONFIG)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    spark = builder.config(map=dict(options or {})).getOrCreate()
    if cores is not None:
        # Hadoop's local filesystem writes a checksum file for every file, which doubles the cost of small writes.
        spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            spark._jsc.hadoopConfiguration()
        ).setWriteChecksum(False)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. A session without one gets a new one, if it runs on one machine."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickweave-"))
    return sc.getCheckpointDir()
