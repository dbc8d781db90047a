"""Session settings and shared locations.

Stored tables, streaming checkpoints and models go to a folder every executor
can reach: ``spark.staylens.warehouse.dir`` when set, otherwise a folder
inside the session's ``spark.checkpoint.dir``. On a cluster there is no
fallback to a machine-local temporary folder: that would lose data with the
executor that wrote it. Only a ``local[...]`` session, where driver and
executors share one machine, gets a fresh folder of its own when nothing is
configured.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.staylens.warehouse.dir"

RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffles, split skewed join
    # partitions and turn joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition sizes. Scans split files into 256 MiB tasks; shuffles start
    # wide and adaptive execution merges them to about 256 MiB each, so a
    # 100 TB fact table gets ~400,000 scan tasks and the small reports a few.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Deduplication and aggregation state kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "staylens", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. A local-mode session with none configured gets a
    new folder, set as its checkpoint folder; any other session must name one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="staylens-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    if not value:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or "
            f"{WAREHOUSE_CONF}) to a location every executor can reach"
        )
    return value.rstrip("/")

