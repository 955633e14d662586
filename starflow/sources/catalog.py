"""Tables on plain Parquet: layer schemas, registration by name, and versioned publishing.

Parquet has no transaction log, so a table that is replaced or merged is written to a new
numbered folder ``<table root>/version-NNNNNN`` and only then published: the catalog entry is
pointed at the new folder and gets its columns. A reader therefore sees either the previous or the new complete
version, never a partial write, and a merge never overwrites the folder it reads from.

A folder counts as a version only when Spark's ``_SUCCESS`` marker is present, so the folder
of a stopped write is ignored. Version numbers always grow past every folder present,
complete or not, so an interrupted write is never reused or overwritten. Versions that a rollback
retired are passed over. The session catalog
may be in memory; ``attach`` re-registers the newest complete version in a new session.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starflow import fs
from starflow.session import bounded_tasks, scoped_conf

LAYERS = ("bronze", "silver", "gold")
_VERSION = re.compile(r"^version-(\d{6,})$")


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    """Create the layer schemas (databases) that do not exist yet."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> bool:
    """Register ``location`` as ``name`` unless the name exists; returns True when it created
    the entry. A second call is a no-op."""
    if table_exists(spark, name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{location}'")
    return True


def quoted(column: str) -> str:
    """A column name as SQL text that means this column, whatever signs it holds."""
    return "`" + column.replace("`", "``") + "`"


def point_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                schema: StructType | None = None) -> None:
    """Register ``name`` at ``location`` with the columns stored there, repointing an existing entry.

    ``schema`` saves reading the columns from the files. Columns that follow those of the entry are added
    to it; if others are gone, moved or have another type, the entry is made anew. Data is never touched.
    """
    schema = schema or spark.read.format(fmt).load(location).schema
    if table_exists(spark, name):
        entry = [(f.name.lower(), f.dataType) for f in spark.table(name).schema.fields]
        if entry == [(f.name.lower(), f.dataType) for f in schema.fields][:len(entry)]:
            current = _location(spark, name)
            if current is None or current.rstrip("/") != _qualified(spark, location).rstrip("/"):
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            add_missing_columns(spark, name, schema)
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION '{location}'")


def add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Give the table ``name`` the columns of ``schema`` that it lacks; older files read as NULL there."""
    present = {c.lower() for c in spark.table(name).columns}
    new = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in present]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")


def _qualified(spark: SparkSession, location: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fsys = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fsys.makeQualified(path).toString())


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """All version folders under ``root`` as (number, path), complete or not."""
    out = []
    for name in fs.list_dirs(spark, root):
        m = _VERSION.match(name)
        if m:
            out.append((int(m.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root`` that wasn't retired, or None."""
    retired = fs.retired(spark, root)
    for _, path in reversed(versions(spark, root)):
        if path.rsplit("/", 1)[-1] not in retired and fs.is_complete(spark, path):
            return path
    return None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path."""
    spark = df.sparkSession
    existing = versions(spark, root)
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{root.rstrip('/')}/version-{number:06d}"
    with scoped_conf(spark, bounded_tasks(spark)):
        df.write.mode("errorifexists").parquet(path)
    return path


def publish(df: DataFrame, name: str, root: str) -> str:
    """Write ``df`` as the next version of the table ``name`` and point the name at it."""
    path = write_version(df, root)
    point_table(df.sparkSession, name, path, schema=df.schema)
    return path


def declare(spark: SparkSession, name: str, root: str, schema) -> str:
    """Make sure the table ``name`` exists before data arrives: when no complete version is on
    disk, publish an empty first version with ``schema``. Returns the current version's path."""
    path = latest_version(spark, root)
    if path is not None:
        point_table(spark, name, path)
        return path
    return publish(spark.createDataFrame([], schema), name, root)


def attach(spark: SparkSession, name: str, root: str) -> str | None:
    """Point ``name`` at the newest complete version under ``root`` if there is one.

    Used when a job starts, so that a new session (whose catalog is empty) or a session that
    last worked on another warehouse sees the table's current state. Returns the path.
    """
    path = latest_version(spark, root)
    if path is not None:
        point_table(spark, name, path)
    return path


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL in this session as ``name``, replacing an earlier view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
