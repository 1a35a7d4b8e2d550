"""Review activity per user: counts, overview, percentiles, and per-user history lists.

Counts per user are partial aggregates (a reviewer with millions of rows sends
one partial count per task). The exact percentile aggregate keeps a histogram
of count values, which stays small because per-user counts take few distinct
values; the approximate one is a fixed-size quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldrank.config import RELEVANT_RATING
from coldrank.operators.vocab import PREPARED_CTES

PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Rank error of the approximate percentiles, as a fraction of the user count.
APPROX_RANK_ERROR = 0.001


def user_activity(reviews: DataFrame) -> DataFrame:
    """(user_id, n_reviews): rows per user, every row counted."""
    return reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def activity_overview(reviews: DataFrame) -> DataFrame:
    """One row: rows, users, distinct books, and max / min / mean reviews per user."""
    per_user = user_activity(reviews)
    users = per_user.agg(
        F.sum("n_reviews").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
        F.max("n_reviews").alias("max_per_user"), F.min("n_reviews").alias("min_per_user"),
        F.avg("n_reviews").alias("avg_per_user"),
    )
    items = reviews.agg(F.count_distinct("parent_asin").alias("n_items"))
    both = _keyed(users).join(_keyed(items), "_one")
    return both.select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.col("n_users").cast("long"),
        F.col("n_items").cast("long"), F.col("max_per_user").cast("long"), F.col("min_per_user").cast("long"),
        "avg_per_user",
    )


def activity_percentiles(reviews: DataFrame, ps=PERCENTILES) -> DataFrame:
    """(p, value): exact linearly interpolated percentiles of reviews per user."""
    per_user = user_activity(reviews)
    values = per_user.agg(F.percentile(F.col("n_reviews"), F.array(*[F.lit(float(p)) for p in ps])).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"), F.col("value").cast("double")
    )


def activity_percentiles_approx(reviews: DataFrame, ps=PERCENTILES, rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """(p, value): percentiles of reviews per user from a quantile sketch, rank error at most rank_error."""
    per_user = user_activity(reviews)
    accuracy = int(round(1.0 / rank_error))
    values = per_user.agg(
        F.percentile_approx("n_reviews", [float(p) for p in ps], accuracy).alias("_v")
    )
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"), F.col("value").cast("long")
    )


def user_history_lists(indexed: DataFrame, threshold: float = RELEVANT_RATING) -> DataFrame:
    """(user_idx, history, relevant): sorted training items (repeats kept) and distinct relevant test items."""
    train_item = F.when(F.col("split") == "train", F.col("item_idx"))
    rel_item = F.when((F.col("split") == "test") & (F.col("rating") >= threshold), F.col("item_idx"))
    return indexed.groupBy("user_idx").agg(
        F.array_sort(F.collect_list(train_item)).cast("array<int>").alias("history"),
        F.array_sort(F.collect_set(rel_item)).cast("array<int>").alias("relevant"),
    ).select(F.col("user_idx").cast("int"), "history", "relevant")


# SQL forms over the raw review table.
USER_ACTIVITY_SQL = "SELECT user_id, count(*) AS n_reviews FROM book_reviews GROUP BY user_id"

ACTIVITY_OVERVIEW_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM book_reviews GROUP BY user_id)
SELECT (SELECT count(*) FROM book_reviews) AS n_rows, count(*) AS n_users,
       (SELECT count(DISTINCT parent_asin) FROM book_reviews) AS n_items,
       max(n) AS max_per_user, min(n) AS min_per_user, avg(n) AS avg_per_user
FROM c
"""

ACTIVITY_PERCENTILES_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM book_reviews GROUP BY user_id)
SELECT CAST(0.25 AS DOUBLE) AS p, CAST(quantile_cont(n, 0.25) AS DOUBLE) AS value FROM c
UNION ALL SELECT 0.5, quantile_cont(n, 0.5) FROM c
UNION ALL SELECT 0.75, quantile_cont(n, 0.75) FROM c
UNION ALL SELECT 0.9, quantile_cont(n, 0.9) FROM c
UNION ALL SELECT 0.99, quantile_cont(n, 0.99) FROM c
"""

USER_HISTORY_LISTS_SQL = f"""
WITH {PREPARED_CTES}
SELECT user_idx,
       list_sort(coalesce(list(item_idx) FILTER (WHERE split = 'train'), [])) AS history,
       list_sort(coalesce(list(DISTINCT item_idx) FILTER (WHERE split = 'test' AND rating >= 4), [])) AS relevant
FROM indexed GROUP BY user_idx
"""
