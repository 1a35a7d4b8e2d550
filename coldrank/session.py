"""Helpers that read settings from the caller's SparkSession.

The library never creates a session and never changes the caller's settings;
it reads tuning knobs with defaults and asks for the shared checkpoint folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Groups (users) with more rows than this are ranked in hash buckets (see operators.ranking).
HOT_GROUP_ROWS_KEY = "coldrank.hotGroupRows"
HOT_GROUP_ROWS_DEFAULT = 1_000_000

# Target rows per hash bucket of a hot group.
BUCKET_ROWS_KEY = "coldrank.bucketRows"
BUCKET_ROWS_DEFAULT = 250_000

# Largest row count of a derived table that may be broadcast.
BROADCAST_ROWS_KEY = "coldrank.broadcastMaxRows"
BROADCAST_ROWS_DEFAULT = 2_000_000
# Largest size in bytes of the values of such a table; the driver needs several times as much to build it.
BROADCAST_BYTES_KEY = "coldrank.broadcastMaxBytes"
BROADCAST_BYTES_DEFAULT = 64 << 20

# Scoring blocks: most rows of queries and items that one task multiplies.
QUERY_BLOCK_KEY = "coldrank.queryBlockRows"
QUERY_BLOCK_DEFAULT = 65536
ITEM_BLOCK_KEY = "coldrank.itemBlockRows"
ITEM_BLOCK_DEFAULT = 65536


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    """Integer setting of the session, or the default when unset."""
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for tables that cut lineage."""
    return posixpath.join(checkpoint_dir(spark), "coldrank", *parts)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes; nulls take none."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, T.StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(0).cast("long"))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType)):
            total = F.aggregate(value, F.lit(0).cast("long"), lambda acc, x: acc + value_bytes(x, kind.elementType))
            return F.coalesce(total, F.lit(0).cast("long"))
        return F.greatest(F.size(value), F.lit(0)).cast("long") * 8
    return F.lit(8).cast("long")


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether df is small enough to send to every executor, by rows and by bytes."""
    spark = df.sparkSession
    limit = max_rows if max_rows is not None else conf_int(spark, BROADCAST_ROWS_KEY, BROADCAST_ROWS_DEFAULT)
    size = sum((value_bytes(F.col(f.name), f.dataType) for f in df.schema.fields), F.lit(0).cast("long"))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= limit and total <= conf_int(spark, BROADCAST_BYTES_KEY, BROADCAST_BYTES_DEFAULT)


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast hint for df when it is small enough.

    The table is checkpointed, so that the size check and the join compute it once and nothing stays in the
    executors' memory. Beyond the limits the join is left to the planner (shuffle join, with AQE splitting
    skewed partitions).
    """
    df = reliable_checkpoint(df)
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (Arrow batches, grouped maps) need
    the package there. When it is not installed in site-packages, a zip of it
    is written below the shared checkpoint folder and added with addPyFile,
    which Spark copies to every executor. A shared folder on a remote file
    system cannot be written with plain file calls; there the package has to
    be installed on the workers (or passed with --py-files).
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED_APPS:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir:
        root = shared_path(spark, "pkg", app)
        if "://" in root and not root.startswith("file:"):
            raise RuntimeError(
                f"coldrank is not installed on the workers and {root} is not a local path; "
                "install the package on every node or pass it with --py-files"
            )
        local_root = root[len("file:"):] if root.startswith("file:") else root
        os.makedirs(local_root, exist_ok=True)
        archive = shutil.make_archive(os.path.join(local_root, "coldrank"), "zip",
                                      os.path.dirname(package_dir), os.path.basename(package_dir))
        spark.sparkContext.addPyFile(archive)
    _SHIPPED_APPS.add(app)
