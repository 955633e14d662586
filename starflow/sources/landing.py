"""Landing files: schema discovery, the remembered schema, and conforming rows to it.

Landing files may disagree with each other: a later file can add a column or carry a column
with another type. ``file_schemas`` puts new files into groups without such clashes, and ``conform``
maps every group onto the remembered schema:

* a column the remembered schema lacks is added to it (at the end), so the schema widens;
* a column with another type keeps the remembered type; values that do not convert are set to
  NULL and kept, as text, in the JSON object ``_rescued_data`` keyed by column name;
* a remembered column a file lacks reads as NULL.

The remembered schema is a sequence of JSON documents ``schema-NNNNNN.json`` in the stream's
checkpoint folder; a widening writes the next document, earlier ones are never rewritten.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from starflow import fs
from starflow.sources.catalog import quoted

RESCUE_COLUMN = "_rescued_data"
_SCHEMA_DOC = re.compile(r"^schema-(\d{6,})\.json$")


def _merged_schema(spark: SparkSession, paths: list[str]) -> StructType | None:
    """One schema with the columns of all files, or None if a column has two types among them."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths).schema
    except (Py4JJavaError, PySparkException) as clash:  # Spark passes this error on as it is
        if "CANNOT_MERGE" not in str(clash):
            raise
        return None


def file_schemas(files: DataFrame) -> list[tuple[StructType, list[str]]]:
    """Groups of the files listed in ``files`` (columns ``path`` and ``modificationTime``) that can be
    read together, as (schema, paths), oldest first.

    Spark reads the footers, in parallel and from any store that the session can reach. Files are halved,
    in the order of their dates, only while a column has several types among them, so the number of jobs
    grows with the number of type changes over time. Just the file list reaches the driver.
    """
    spark = files.sparkSession
    listed = sorted((r["modificationTime"], r["path"]) for r in files.select("path", "modificationTime").collect())
    groups, pending = [], [[path for _, path in listed]] if listed else []
    while pending:
        paths = pending.pop()
        schema = _merged_schema(spark, paths)
        if schema is not None:
            groups.append((schema, paths))
        else:
            pending += [paths[len(paths) // 2 :], paths[: len(paths) // 2]]
    return groups


def widen(remembered: StructType | None, incoming: Iterable[StructType]) -> StructType:
    """The remembered schema plus every column first seen in ``incoming``, appended in order.

    Names are compared without case. A column that exists keeps its remembered name and type. The rescue column is never part of it.
    """
    fields = list(remembered.fields) if remembered is not None else []
    names = {f.name.lower() for f in fields}
    for schema in incoming:
        for f in schema.fields:
            if f.name.lower() not in names and f.name != RESCUE_COLUMN:
                fields.append(StructField(f.name, f.dataType, True))
                names.add(f.name.lower())
    return StructType(fields)


def _converts(spark: SparkSession, source: DataType, target: DataType) -> bool:
    """Whether Spark has a conversion between two types at all."""
    try:
        spark.createDataFrame([], StructType([StructField("v", source)])).select(F.col("v").try_cast(target))
    except AnalysisException:
        return False
    return True


def _fitted(spark: SparkSession, value: Column, source: DataType, target: DataType) -> Column:
    """``value`` in the type ``target``, or NULL where that would change it."""
    if not _converts(spark, source, target):
        return F.lit(None).cast(target)
    converted = value.try_cast(target)
    if isinstance(source, StringType):
        if isinstance(target, DateType):  # a time of day doesn't fit into a date
            return F.when(value.try_cast("timestamp").eqNullSafe(converted.cast("timestamp")), converted)
        return converted
    if not _converts(spark, target, source):
        return F.lit(None).cast(target)
    return F.when(converted.try_cast(source).eqNullSafe(value), converted)


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Rows of ``df`` in the columns and types of ``target``, plus ``_rescued_data``.

    Columns are matched by name without case. A value that doesn't convert, or isn't the same when
    converted back, becomes NULL and is kept as text in ``_rescued_data``, beside what the file already
    had there.
    """
    source = {f.name.lower(): f for f in df.schema.fields}
    cols: list[Column] = []
    rescue: list[Column] = []
    for f in target.fields:
        own = source.get(f.name.lower())
        if own is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value = F.col(f"landed.{quoted(own.name)}")  # not the new column of the same name
        if own.dataType == f.dataType:
            cols.append(value.alias(f.name))
        else:
            fitted = _fitted(df.sparkSession, value, own.dataType, f.dataType)
            cols.append(fitted.alias(f.name))
            rescue += [F.lit(f.name), F.when(value.isNotNull() & fitted.isNull(), value.cast("string"))]
    incoming = F.col(f"landed.{RESCUE_COLUMN}").cast("string") if RESCUE_COLUMN.lower() in source else F.lit(None).cast("string")
    if rescue:
        kept = F.map_filter(F.create_map(*rescue), lambda k, v: v.isNotNull())
        earlier = F.map_filter(F.coalesce(F.from_json(incoming, "map<string,string>"), F.create_map().cast("map<string,string>")),
                               lambda k, v: ~F.map_contains_key(kept, k))
        rescued = F.when(F.size(kept) > 0, F.to_json(F.map_concat(kept, earlier))).otherwise(incoming)
    else:
        rescued = incoming
    return df.alias("landed").select(*cols, rescued.alias(RESCUE_COLUMN))


def with_rescue(schema: StructType) -> StructType:
    """``schema`` followed by the rescue column: the schema of the bronze table."""
    return StructType([*schema.fields, StructField(RESCUE_COLUMN, StringType(), True)])


# --- remembered schema ---------------------------------------------------------------------

def load_schema(spark: SparkSession, folder: str) -> StructType | None:
    """The newest remembered schema in ``folder``, or None before the first run."""
    docs = []
    for name in fs.list_files(spark, folder):
        m = _SCHEMA_DOC.match(name)
        if m:
            docs.append((int(m.group(1)), name))
    if not docs:
        return None
    text = fs.read_text(spark, f"{folder.rstrip('/')}/{max(docs)[1]}")
    return StructType.fromJson(json.loads(text))


def save_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Remember ``schema`` as the next schema document in ``folder``."""
    numbers = [int(m.group(1)) for m in map(_SCHEMA_DOC.match, fs.list_files(spark, folder)) if m]
    number = (max(numbers) + 1) if numbers else 1
    fs.write_text(spark, f"{folder.rstrip('/')}/schema-{number:06d}.json", schema.json())
