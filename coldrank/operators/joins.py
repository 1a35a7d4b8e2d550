"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task; a reviewer (or book) with
a third of all review rows would make that task a third of the job.
salted_join finds the hot keys of the large side with a partial count (at most
n / hot_rows of them, broadcast behind a size check), spreads each hot key's
rows over several salts by a hash of the row, and copies the small side's rows
of that key once per salt. Cold keys keep salt 0 and a single copy, so the
small side grows only by the hot keys' copies.

The salt is a hash of the row's values, not a random number, so a recomputed
task (after a lost executor) puts every row in the same place again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldrank.session import (
    BUCKET_ROWS_DEFAULT,
    BUCKET_ROWS_KEY,
    HOT_GROUP_ROWS_DEFAULT,
    HOT_GROUP_ROWS_KEY,
    checked_broadcast,
    conf_int,
)

# Most copies of one key's small-side rows.
MAX_SALTS = 4096


def hot_key_salts(big: DataFrame, keys, hot_rows: int | None = None, bucket_rows: int | None = None) -> DataFrame:
    """(keys..., _nsalt): keys of big with more than hot_rows rows and their salt count.

    The count is a partial aggregate, so a hot key sends one partial row per task.
    Each hot key gets ceil(rows / bucket_rows) salts, at most MAX_SALTS.
    """
    spark = big.sparkSession
    keys = list(keys)
    hot_rows = hot_rows if hot_rows is not None else conf_int(spark, HOT_GROUP_ROWS_KEY, HOT_GROUP_ROWS_DEFAULT)
    bucket_rows = bucket_rows if bucket_rows is not None else conf_int(spark, BUCKET_ROWS_KEY, BUCKET_ROWS_DEFAULT)
    sizes = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    n_salt = F.least(F.lit(MAX_SALTS), F.greatest(F.lit(2), F.ceil(F.col("_rows") / F.lit(float(bucket_rows)))))
    return sizes.filter(F.col("_rows") > hot_rows).select(*keys, n_salt.cast("int").alias("_nsalt"))


def salted_join(big: DataFrame, small: DataFrame, keys, how: str = "inner",
                hot_rows: int | None = None, bucket_rows: int | None = None) -> DataFrame:
    """big joined with small on keys (inner or left), hot keys of big spread over salts.

    Returns the same rows as big.join(small, keys, how). Rows of big with a null
    key match nothing, as in the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how}")
    keys = list(keys)
    hot = checked_broadcast(hot_key_salts(big, keys, hot_rows, bucket_rows))
    others = [c for c in big.columns if c not in keys]
    row_hash = F.xxhash64(*[F.col(c) for c in keys + others])
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_nsalt").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_nsalt"))).cast("int")
    ).drop("_nsalt")
    salted_small = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_nsalt"), F.lit(1)) - 1))
    ).drop("_nsalt")
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")
