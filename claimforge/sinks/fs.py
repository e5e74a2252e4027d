"""File-system steps through Hadoop's FileSystem API.

Spark writes datasets as folders of part files. Publishing one named file,
committing a run folder by rename and listing outputs are metadata steps on
the cluster's file system (HDFS, S3, ABFS, local), done through the JVM
gateway of the session so they work on any file system Spark can write to.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority; without a scheme, the default file system's."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def literal(path: str) -> str:
    """``path`` with the characters escaped that Spark's readers take for patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; parent folders of ``dst`` are created.

    An existing ``dst`` is never replaced: it was not made by this run.
    """
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def delete_matching(spark: SparkSession, pattern: str) -> int:
    """Remove the files matching a glob holding this run's id (so made by this run)."""
    fs, p = _fs(spark, pattern)
    matches = fs.globStatus(p) or []
    for status in matches:
        fs.delete(status.getPath(), False)
    return len(matches)


def stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """(length, modification time) of a file."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return int(status.getLen()), int(status.getModificationTime())


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the data files directly inside ``folder``."""
    fs, p = _fs(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
