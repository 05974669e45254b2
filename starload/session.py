"""Spark session builders with settings tuned for these jobs.

Every job also runs on an externally created session; none of these settings affects results.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state grows with the data, and the default state store keeps all of it on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all dimension partitions are small, to avoid sorting the facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # A load runs more distinct plans per batch than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STREAM_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `SETTINGS` and any overrides in `settings`."""
    builder = SparkSession.builder.appName("starload").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_stream_session(
    spark: SparkSession, state_stores: int | None = None
) -> SparkSession:
    """Create a streaming session from the config of `spark`, with `STREAM_SETTINGS` as defaults.

    `state_stores` is the number of state partitions, which is fixed for the life of a checkpoint.
    It defaults to the shuffle partition count, or one per core if a local session leaves that unset.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    settings = dict(STREAM_SETTINGS)
    if spark.sparkContext.master.partition("[")[0] == "local":
        settings[partitions_key] = str(spark.sparkContext.defaultParallelism)
    settings |= spark.conf.getAll
    if state_stores is not None:
        settings[partitions_key] = str(state_stores)
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
