"""Spark session defaults and the shared checkpoint folder.

Every operator in this package is a function from DataFrame to DataFrame, so any
session works.  ``build_session`` only bundles the settings the operators are tuned
for: UTC session time, adaptive execution with skew-join splitting, Arrow transfer
for the few pandas-backed steps, and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tidewater",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators assume."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.parquet.aggregatePushdown", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without that setting gets a fresh private folder; on a
    cluster the setting must name storage that every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder under the checkpoint root for one job; a new run id gives a fresh one."""
    run_id = run_id or uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "tidewater", job, run_id)


def written_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the input once (a reliable
    RDD checkpoint runs its plan a second time to write it) and stores it columnar.
    The folder is on shared storage, so a lost executor never loses the table."""
    spark = df.sparkSession
    folder = job_folder(spark, label)
    df.write.parquet(folder)
    # the schema is known, so reading back needs no footer pass to infer it
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB and checkpoint only its changes,
    so the work of a batch follows the keys it touches and not all keys."""
    prefix = "spark.sql.streaming.stateStore."
    wanted = {
        f"{prefix}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
