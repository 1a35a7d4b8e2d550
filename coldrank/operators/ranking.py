"""Exact positions in an order, computed without one task per hot group.

rank_by_hash numbers each group's rows by a hex hash (then tie columns). A
plain row_number over partitionBy(group) would send a reviewer with a third of
all rows to one task. Here groups above a size threshold are cut into buckets
by a prefix of the hash: the prefix preserves the order, so a row's position is
its position inside the bucket plus the rows of all smaller buckets. The small
bucket-offset table is joined back on (group, bucket), the partitioning the
window already produced, so the big side is shuffled once.

dense_index numbers distinct values 0..n-1 in an order with a distributed sort
instead of a single-partition window: positions inside each sorted partition
plus the sizes of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldrank.session import (
    BUCKET_ROWS_DEFAULT,
    BUCKET_ROWS_KEY,
    HOT_GROUP_ROWS_DEFAULT,
    HOT_GROUP_ROWS_KEY,
    checked_broadcast,
    conf_int,
    reliable_checkpoint,
)

# Longest hash prefix used as a bucket: 16^6 buckets per hot group at most.
MAX_PREFIX = 6


def _order(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col).asc_nulls_first()


def rank_by_hash(
    df: DataFrame,
    group_cols,
    hash_col: str,
    tie_cols=(),
    totals: dict[str, Column] | None = None,
    rank_col: str = "rank",
    hot_rows: int | None = None,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Add rank_col, the 1-based position of each row in its group by (hash_col, tie_cols).

    hash_col must be a lower-case hex digest (uniform, so prefixes split evenly).
    totals maps output names to numeric expressions summed over each group;
    the row count is always added as "cnt" unless given.
    Rows equal in hash and tie columns get consecutive positions in any order.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    hot_rows = hot_rows if hot_rows is not None else conf_int(spark, HOT_GROUP_ROWS_KEY, HOT_GROUP_ROWS_DEFAULT)
    bucket_rows = bucket_rows if bucket_rows is not None else conf_int(spark, BUCKET_ROWS_KEY, BUCKET_ROWS_DEFAULT)
    totals = {"cnt": F.lit(1), **(totals or {})}

    # Hot groups: count per group (partial aggregation, no skew), keep those above
    # the threshold. At most n / hot_rows of them exist; the size is checked again
    # before broadcasting.
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    prefix = F.least(
        F.lit(MAX_PREFIX),
        F.greatest(F.lit(1), F.ceil(F.log(16.0, F.col("_rows") / F.lit(float(bucket_rows))))),
    ).cast("int")
    hot = sizes.filter(F.col("_rows") > hot_rows).select(*group_cols, prefix.alias("_plen"))
    hot = checked_broadcast(hot)

    tagged = df.join(hot, group_cols, "left").withColumn(
        "_bucket",
        F.coalesce(F.col(hash_col).substr(F.lit(1), F.col("_plen")), F.lit("")),
    ).drop("_plen")

    part = group_cols + ["_bucket"]
    ordered = Window.partitionBy(*part).orderBy(_order(hash_col), *[_order(c) for c in tie_cols])
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = tagged.withColumn("_local", F.row_number().over(ordered))
    for name, expr in totals.items():
        ranked = ranked.withColumn(f"_b_{name}", F.sum(expr).over(whole))

    # One row per bucket of a hot group: offsets of buckets and group totals.
    heads = ranked.filter((F.col("_bucket") != "") & (F.col("_local") == 1)).select(
        *part, *[f"_b_{n}" for n in totals]
    )
    by_bucket = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    group_all = Window.partitionBy(*group_cols)
    offsets = heads.select(
        *part,
        F.coalesce(F.sum("_b_cnt").over(before), F.lit(0)).alias("_offset"),
        *[F.sum(f"_b_{n}").over(group_all).alias(f"_g_{n}") for n in totals],
    )

    out = ranked.join(offsets, part, "left").withColumn(
        rank_col, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int")
    )
    for name in totals:
        out = out.withColumn(name, F.coalesce(F.col(f"_g_{name}"), F.col(f"_b_{name}")))
    drop = ["_bucket", "_local", "_offset"] + [f"_b_{n}" for n in totals] + [f"_g_{n}" for n in totals]
    return out.drop(*drop)


def dense_index(df: DataFrame, order_cols, idx_col: str = "idx") -> DataFrame:
    """Number the rows of df 0..n-1 in the order of order_cols (Columns or names).

    A range-partitioned sort puts the rows in order across partitions;
    monotonically_increasing_id encodes (partition, position in partition). The
    sorted table is checkpointed so both uses below see the same partitions,
    then each partition's start is the row count of all partitions before it
    (a table with one row per partition).
    """
    keyed = df.orderBy(*order_cols).withColumn("_di_mid", F.monotonically_increasing_id())
    keyed = reliable_checkpoint(keyed)
    keyed = keyed.withColumn("_di_part", F.shiftright(F.col("_di_mid"), 33)).withColumn(
        "_di_pos", F.col("_di_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    per_part = keyed.groupBy("_di_part").agg(F.count(F.lit(1)).alias("_di_n"))
    starts = per_part.select(
        "_di_part",
        F.coalesce(
            F.sum("_di_n").over(Window.orderBy("_di_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_di_start"),
    )
    # one row per partition of the sorted table: bounded by its partition count
    return keyed.join(F.broadcast(starts), "_di_part").withColumn(idx_col, F.col("_di_start") + F.col("_di_pos")).drop(
        "_di_mid", "_di_part", "_di_pos", "_di_start"
    )
