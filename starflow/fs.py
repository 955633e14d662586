"""Small file-system queries through the Hadoop FileSystem of the session.

Works for any URI scheme the cluster is configured for (local, HDFS, object stores). Only
listings and existence checks live here; data is always read and written with Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _path(spark, uri)
    return bool(fs.exists(path))


def list_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the sub-folders of ``uri`` (empty when it does not exist)."""
    fs, path = _path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def is_complete(spark: SparkSession, uri: str) -> bool:
    """True when a Spark write to ``uri`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, uri.rstrip("/") + "/_SUCCESS")


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write one small new text file (e.g. a schema document). It appears under its name only when
    complete, so a stop while writing leaves nothing that a reader would take for the file."""
    fs, path = _path(spark, uri)
    if fs.exists(path):
        raise FileExistsError(uri)
    folder, name = uri.rsplit("/", 1)
    partial = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_{name}.{uuid.uuid4().hex}")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, path):
        raise FileExistsError(uri)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder of small files. ``target`` appears only when complete; if it exists, nothing happens."""
    fs, to = _path(spark, target)
    if fs.exists(to):
        return
    from_fs, origin = _path(spark, source)
    jvm = spark.sparkContext._jvm
    partial = jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex}")
    fs.mkdirs(to.getParent())
    jvm.org.apache.hadoop.fs.FileUtil.copy(from_fs, origin, fs, partial, False, spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(partial, to):
        raise FileExistsError(target)


def retire(spark: SparkSession, root: str, names: list[str]) -> None:
    """Mark folders under ``root`` as no longer in use. Their files stay."""
    for name in set(names) - retired(spark, root):
        write_text(spark, f"{root.rstrip('/')}/_retired/{name}", "")


def retired(spark: SparkSession, root: str) -> set[str]:
    """Names of the folders under ``root`` that were retired."""
    return set(list_files(spark, f"{root.rstrip('/')}/_retired"))


def read_text(spark: SparkSession, uri: str) -> str:
    fs, path = _path(spark, uri)
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_files(spark: SparkSession, uri: str) -> list[str]:
    fs, path = _path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isFile())


def count_files(spark: SparkSession, uri: str, suffix: str = ".parquet") -> int:
    """Number of files ending in ``suffix`` under ``uri``, at any depth (0 when it does not
    exist). Folders whose name starts with '_' or '.' (metadata, temporary output) are skipped."""
    fs, path = _path(spark, uri)
    if not fs.exists(path):
        return 0
    total, pending = 0, [path]
    while pending:
        for status in fs.listStatus(pending.pop()):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append(status.getPath())
            elif name.endswith(suffix):
                total += 1
    return total
