"""Write-once tables: stage outputs that later stages and reruns reuse.

A stage writes its result to a Parquet folder and reads it back, which cuts the
lineage (a lost executor recomputes from the written table, not from the raw
input) and lets a rerun skip stages whose outputs already exist.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
# Names the inputs and settings that a finished stage was made from; Spark's readers skip it.
_MANIFEST = "_manifest"
_UNFINISHED = "unfinished"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished table (a folder with a _SUCCESS marker) is at path."""
    fs, _ = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, _SUCCESS))
    return bool(fs.exists(marker))


def materialize(df: DataFrame, path: str, force: bool = False, fmt: str = "parquet") -> DataFrame:
    """Write df to path unless a finished table is already there; return the stored table.

    With force the table is replaced whole (Spark's overwrite mode deletes the
    folder this job wrote earlier, then writes the new files).
    """
    spark = df.sparkSession
    if force or not exists(spark, path):
        df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def load(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored stage table."""
    return spark.read.format(fmt).load(path)


def fingerprint(spark: SparkSession, paths: list[str], *settings) -> str:
    """A hash of settings and of the names, sizes and times of all files below the paths."""
    seen = [repr(settings)]
    for path in paths:
        fs, root = _fs(spark, path)
        files = fs.listFiles(root, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
        seen += sorted(found)
    return hashlib.sha256("\n".join(seen).encode("utf-8")).hexdigest()


def _manifest(spark: SparkSession, folder: str) -> str | None:
    fs, path = _fs(spark, posixpath.join(folder, _MANIFEST))
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_manifest(spark: SparkSession, folder: str, text: str) -> None:
    fs, path = _fs(spark, posixpath.join(folder, _MANIFEST))
    stream = fs.create(path, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def finished(spark: SparkSession, folder: str) -> bool:
    """Whether a stage has written all its outputs below folder."""
    return _manifest(spark, folder) not in (None, _UNFINISHED)


def run_stage(spark: SparkSession, folder: str, made_from: str, build: Callable[[], object], force: bool = False) -> bool:
    """Call build, which writes all outputs of a stage below folder, unless they are there and made from the same inputs.

    made_from is a fingerprint of the inputs and settings. It is written when build has returned, so a stage that
    stopped halfway, wherever that was, is built anew. Returns whether build ran.
    """
    if not force and _manifest(spark, folder) == made_from:
        return False
    _write_manifest(spark, folder, _UNFINISHED)
    build()
    _write_manifest(spark, folder, made_from)
    return True


def write_csv(df: DataFrame, path: str) -> None:
    """Write df as CSV with a header line in each part file, replacing an earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
