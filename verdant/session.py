"""Session settings suited to the marketplace jobs.

The jobs themselves never create a session; they use the one they are given.
``configure`` applies the settings the jobs rely on (UTC clock, adaptive query
execution with skew-join splitting) and ``build_session`` is a convenience for
command-line use and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes.  Adaptive execution re-plans joins from runtime
# sizes (a sort-merge join becomes a broadcast join only when the measured side
# is below the broadcast threshold) and splits skewed shuffle partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Shuffle partitions are coalesced towards this size after each stage, so a
    # generous partition count costs little on small inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Stream state (distinct viewers per ad, pending deadlines) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap and
    # checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# Shuffle partitions on a cluster: enough that one partition of a 100 TB
# shuffle stays near the advisory size after coalescing.
CLUSTER_SHUFFLE_PARTITIONS = 8192


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to an existing session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "verdant", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster pass ``master=None`` so the launcher's master is kept, and set
    ``spark.checkpoint.dir`` to a shared folder: snapshots and stream checkpoints
    are written below it.  ``shuffle_partitions`` defaults to 8 on a local
    master and to ``CLUSTER_SHUFFLE_PARTITIONS`` otherwise; adaptive execution
    coalesces small shuffles either way.
    """
    if shuffle_partitions is None:
        shuffle_partitions = 8 if master and master.startswith("local") else CLUSTER_SHUFFLE_PARTITIONS
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_SETTINGS)
    settings.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)
