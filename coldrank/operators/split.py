"""Active-user filter and the reproducible per-user train/test split.

Each active user's rows are ordered by MD5('42|user|book') and then rating,
and the first floor(cnt x pct / 100) rows are held out for test. The order
depends only on the row's values, so every run and every partitioning gives the
same split, and train and test never overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldrank.config import MIN_USER_REVIEWS, SEED, TEST_PCT
from coldrank.functions.keys import md5_key
from coldrank.operators.ranking import rank_by_hash

SPLIT_COLUMNS = ("user_id", "parent_asin", "rating", "cnt", "rank", "split")


def split_label(rank="rank", cnt="cnt", pct: int = TEST_PCT):
    """'test' for the first floor(cnt x pct / 100) positions, 'train' after."""
    n_test = F.floor(F.col(cnt) * F.lit(int(pct)) / F.lit(100))
    return F.when(F.col(rank) <= n_test, F.lit("test")).otherwise(F.lit("train"))


def active_user_split(
    reviews: DataFrame,
    pct: int = TEST_PCT,
    min_reviews: int = MIN_USER_REVIEWS,
    seed: int = SEED,
) -> DataFrame:
    """Rows of users with at least min_reviews rows, with cnt, rank and split.

    reviews needs user_id, parent_asin and rating; every row counts, repeated
    and null-rating rows included.
    """
    rows = reviews.select("user_id", "parent_asin", "rating").withColumn(
        "_h", md5_key(seed, F.col("user_id"), F.col("parent_asin"))
    )
    ranked = rank_by_hash(rows, ["user_id"], "_h", ["rating"])
    active = ranked.filter(F.col("cnt") >= min_reviews)
    return active.select(
        "user_id", "parent_asin", "rating", F.col("cnt").cast("long").alias("cnt"), "rank",
        split_label(pct=pct).alias("split"),
    )


# The same split in SQL over the raw review table, used to check the operator.
ACTIVE_USER_SPLIT_SQL = """
SELECT user_id, parent_asin, rating, cnt, CAST(rnk AS INTEGER) AS rank,
       CASE WHEN rnk <= (cnt * 20) // 100 THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT user_id, parent_asin, rating,
         count(*) OVER (PARTITION BY user_id) AS cnt,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY md5('42|' || user_id || '|' || parent_asin), rating ASC NULLS FIRST) AS rnk
  FROM book_reviews
) s
WHERE cnt >= 14
"""
