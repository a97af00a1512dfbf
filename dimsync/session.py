"""SparkSession builder and recommended configuration for dimsync jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also work with any other session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached micro-batches to write fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Deduplication keeps state for every key, which is too much to hold on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up unreferenced checkpoints in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default codegen cache (100 entries) is too small to reuse classes across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each expression slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where inputs are too small for Spark's default split sizes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(512 << 10),
        "spark.ui.showConsoleProgress": "false",
    }
