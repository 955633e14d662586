"""Session helpers: a UTC session with adaptive execution, and shared scratch space.

Every job in the package interprets zone-less text and calendar fields in UTC, so the
session time zone is pinned before any work runs. Scratch space (for checkpoints and
workspaces of replayed loads) lives under ``spark.checkpoint.dir``, which on a cluster
names a shared folder; a local temporary folder is only chosen when the setting is absent,
as in a single-machine test session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "starflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; instants and calendar fields are read in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent a fresh local folder is used, but only for a single-machine
    (``local``) session; on a cluster every executor must see the folder, so a missing setting
    is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        configured = tempfile.mkdtemp(prefix="starflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of one job and restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def listing_parallelism(spark: SparkSession) -> dict[str, str]:
    """Settings that list many landing folders with a few tasks per core instead of one task
    per folder (the default asks for up to 10,000 listing tasks), and without asking the store where
    each file's blocks lie, which some stores answer file by file."""
    cores = max(spark.sparkContext.defaultParallelism, 1)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores * 2),
            "spark.sql.sources.ignoreDataLocality": "true"}


#: Bytes of a Parquet file, and of shuffled rows, that one task takes at most while a table is written.
SCAN_BYTES = 16 * 1024 * 1024
SHUFFLE_BYTES = 16 * 1024 * 1024


def bounded_tasks(spark: SparkSession) -> dict[str, str]:
    """Settings that deal Parquet files and shuffled rows to tasks in parts of at most ``SCAN_BYTES`` and
    ``SHUFFLE_BYTES``. Repeated values pack so well that Spark's defaults of 128 and 64 MB can hold millions
    of rows, more than a task sorts in memory. A row group is never split, however large, and there are never
    more shuffled parts than the session asks for. Smaller values that the session has are kept.

    Where all parts of one side of a join are that small, they are looked up by hash, so neither side is sorted."""
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {"spark.sql.files.maxPartitionBytes": SCAN_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES}
    settings = {key: str(min(in_bytes(spark.conf.get(key)), limit)) for key, limit in limits.items()}
    return settings | {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(SHUFFLE_BYTES)}
