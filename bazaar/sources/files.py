"""Small file-system helpers over Hadoop paths (local, HDFS or object stores).

They go through the session's Hadoop ``FileSystem`` so that the same code
works for every URI scheme Spark can read and write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().endswith(".parquet"))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of everything under ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (a single metadata operation on most file systems)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created itself in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create one small file at a new path."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(data)
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of ``path``, or of each visible file in that folder, by file."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    found = {}
    for status in fs.listStatus(p):
        if status.isFile() and status.getPath().getName()[0] not in "_.":
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
            try:
                found[status.getPath().toString()] = reader.readLine() or ""
            finally:
                reader.close()
    return found
