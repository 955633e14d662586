"""Incremental ingestion of landing files into an append-only bronze table.

``ingest`` runs one Structured Streaming query that discovers landing files not yet ingested
(a ``binaryFile`` source that yields one row per file with its path and modification time; the
file content column is never selected, so it is never read) and, per micro-batch, reads the new
files, conforms them to the remembered schema (see ``starflow.sources.landing``) and appends them to bronze. The query's checkpoint
records which files were ingested, so a rerun without new files adds nothing and a stopped run
resumes where it stopped. ``trigger(availableNow=True)`` drains the available files, then
stops; the call waits for it before returning.

Bronze layout: one folder per micro-batch, ``<bronze>/batch-NNNNNNNNN``. A retried micro-batch
finds its folder complete (Spark's ``_SUCCESS`` marker) and skips the write, or finds a partial
attempt and writes a fresh attempt folder beside it; readers take exactly one complete folder
per batch, so every landed row is in bronze exactly once. ``compact`` merges the files of many batches
for batch readers. Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starflow import fs
from starflow.session import listing_parallelism, scoped_conf
from starflow.sources import landing

#: Landing files count as new however old their dates are; by default a file stream skips those
#: dated over a week before the newest one.
ANY_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Upper bound on the files one micro-batch takes, so a large backfill is drained in bounded
# batches and the per-batch file list stays small on the driver.
MAX_FILES_PER_BATCH = 20_000
_BATCH = re.compile(r"^batch-(\d{9})(?:-[0-9a-f]+)?$")
#: Folder of compacted batches; its first sign hides it from streams.
COMPACTED = "_compacted"
_COMPACTION = re.compile(r"^batches-(\d{9})-(\d{9})(?:-[0-9a-f]+)?$")


@dataclass
class IngestResult:
    """What one ingestion run did."""

    batches: int
    files: int
    schema: StructType | None


def landing_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of new files under ``landing_dir``, whatever their names and dates: one row per file
    (path, modification time). Names starting with ``_`` or ``.`` are hidden. The work per
    micro-batch grows with the number of files, not of rows."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select("path", "modificationTime")


def _batches(spark: SparkSession, bronze: str) -> dict[int, str]:
    """Name of the complete folder of each ingested micro-batch, by batch number."""
    retired, chosen = fs.retired(spark, bronze), {}
    for name in fs.list_dirs(spark, bronze):
        m = _BATCH.match(name)
        if m and name not in retired and int(m.group(1)) not in chosen and fs.is_complete(spark, f"{bronze.rstrip('/')}/{name}"):
            chosen[int(m.group(1))] = name
    return dict(sorted(chosen.items()))


def batch_folders(spark: SparkSession, bronze: str) -> list[str]:
    """One complete folder per ingested micro-batch, in batch order."""
    return [f"{bronze.rstrip('/')}/{name}" for name in _batches(spark, bronze).values()]


def partial_folders(spark: SparkSession, bronze: str) -> list[str]:
    """Names of batch folders that streams must pass over: those that a stopped run left unfinished,
    whose rows are in a later folder of the same batch or will be once the batch is retried, and retired
    ones."""
    chosen = set(_batches(spark, bronze).values())
    return [name for name in fs.list_dirs(spark, bronze) if _BATCH.match(name) and name not in chosen]


def _compactions(spark: SparkSession, bronze: str) -> dict[str, tuple[int, int]]:
    """First and last batch number that each complete compacted folder stands for."""
    root = f"{bronze.rstrip('/')}/{COMPACTED}"
    retired, found = fs.retired(spark, root), {}
    for name in fs.list_dirs(spark, root):
        m = _COMPACTION.match(name)
        if m and name not in retired and fs.is_complete(spark, f"{root}/{name}"):
            found[name] = (int(m.group(1)), int(m.group(2)))
    return found


def live_folders(spark: SparkSession, bronze: str) -> list[str]:
    """The folders that together hold every ingested row once: compacted ones, then the batches that no
    compaction covers."""
    root, compacted = bronze.rstrip("/"), _compactions(spark, bronze)
    loose = [name for n, name in _batches(spark, bronze).items() if not any(a <= n <= b for a, b in compacted.values())]
    return [f"{root}/{COMPACTED}/{name}" for name in sorted(compacted)] + [f"{root}/{name}" for name in loose]


def compact(spark: SparkSession, bronze: str, schema_dir: str) -> str | None:
    """Write the rows of all batches that aren't compacted yet to few large files; returns their folder,
    or None if fewer than two batches are loose.

    Batch readers take the new folder as soon as it is complete, and the batches' own folders until then.
    Streams keep following the batches, so they neither repeat nor miss a row. The replaced folders stay;
    they can be removed once every stream has passed them and no rollback to before them is wanted.
    """
    covered = max((b for _, b in _compactions(spark, bronze).values()), default=-1)
    loose = {n: name for n, name in _batches(spark, bronze).items() if n > covered}
    if len(loose) < 2:
        return None
    root = f"{bronze.rstrip('/')}/{COMPACTED}"
    name = f"batches-{min(loose):09d}-{max(loose):09d}"
    if name in fs.list_dirs(spark, root):  # left by a stopped compaction, or retired
        name += f"-{uuid.uuid4().hex[:8]}"
    schema = landing.with_rescue(landing.load_schema(spark, schema_dir))
    with scoped_conf(spark, listing_parallelism(spark)):
        rows = spark.read.schema(schema).parquet(*[f"{bronze.rstrip('/')}/{folder}" for folder in loose.values()])
        rows.hint("rebalance").write.mode("errorifexists").parquet(f"{root}/{name}")
    return f"{root}/{name}"


def read_bronze(spark: SparkSession, bronze: str, schema_dir: str) -> DataFrame:
    """The bronze table: every ingested row in the (widened) remembered schema."""
    schema = landing.load_schema(spark, schema_dir)
    folders = live_folders(spark, bronze)
    if schema is None:
        raise FileNotFoundError(f"nothing has been ingested into {bronze}")
    full = landing.with_rescue(schema)
    if not folders:
        return spark.createDataFrame([], full)
    with scoped_conf(spark, listing_parallelism(spark)):
        return spark.read.schema(full).parquet(*folders)


def ingest_files(batch: DataFrame, batch_id: int, bronze: str, schema_dir: str) -> int:
    """Append the files listed in ``batch`` (path, modificationTime) to bronze as micro-batch
    ``batch_id``; a repeated call with the same batch id writes nothing. Returns the file count."""
    spark = batch.sparkSession
    groups = landing.file_schemas(batch)
    if not groups:
        return 0
    remembered = landing.load_schema(spark, schema_dir)
    target = landing.widen(remembered, [schema for schema, _ in groups])
    if remembered is None or target != remembered:
        landing.save_schema(spark, schema_dir, target)
    base = f"{bronze.rstrip('/')}/batch-{batch_id:09d}"
    attempts = [p for p in (f"{bronze.rstrip('/')}/{n}" for n in fs.list_dirs(spark, bronze))
                if p == base or p.startswith(base + "-")]
    if batch_id in _batches(spark, bronze):
        return sum(len(paths) for _, paths in groups)
    out = base if not attempts else f"{base}-{uuid.uuid4().hex[:8]}"
    frames = [landing.conform(spark.read.schema(schema).parquet(*paths), target) for schema, paths in groups]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    rows.write.mode("errorifexists").parquet(out)
    return sum(len(paths) for _, paths in groups)


def ingest(spark: SparkSession, landing_dir: str, bronze: str, checkpoint: str,
           max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> IngestResult:
    """Ingest every landing file not yet ingested into ``bronze``, then stop.

    ``checkpoint`` holds the stream's progress (``<checkpoint>/stream``) and the remembered
    schema (``<checkpoint>/schema``); keep one checkpoint per dataset.
    """
    schema_dir = f"{checkpoint.rstrip('/')}/schema"
    counts = {"batches": 0, "files": 0}

    def process(batch: DataFrame, batch_id: int) -> None:
        files = ingest_files(batch, batch_id, bronze, schema_dir)
        if files:
            counts["batches"] += 1
            counts["files"] += files

    with scoped_conf(spark, listing_parallelism(spark)):
        query = (landing_files(spark, landing_dir, max_files_per_trigger)
                 .writeStream.foreachBatch(process)
                 .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    return IngestResult(counts["batches"], counts["files"], landing.load_schema(spark, schema_dir))
