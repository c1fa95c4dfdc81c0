"""File listing through the cluster's file system (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> list[str]:
    """Paths of all files under ``root`` (metadata only; no data is read)."""
    fs, jpath = _fs(spark, root)
    found = []
    it = fs.listFiles(jpath, recursive)
    while it.hasNext():
        found.append(it.next().getPath().toString())
    return sorted(found)


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders directly under ``root``; empty if it does not exist."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, such as the header of an export."""
    fs, jpath = _fs(spark, path)
    java_io = spark.sparkContext._jvm.java.io
    reader = java_io.BufferedReader(java_io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


#: ``maxFileAge`` of file streams: a century, so that history with old file dates is never passed over.
NO_AGE_LIMIT = "36500d"
