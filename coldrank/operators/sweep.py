"""The per-book mean rating as a fixed baseline for every held-out ratio.

The factor model's ratio sweep refits once per ratio. This baseline needs no
fit, so every ratio is computed in one plan: a row's position in its user's
MD5 order does not depend on the ratio, and only the cut-off
floor(cnt x pct / 100) does. The split rows are fanned out over the ratios,
then

* both sides are first reduced to one row per (pct, book, role, rating) with a
  row count, so a book with a huge share of the reviews reaches the join as a
  few rows;
* the training side becomes one row per (pct, book): its mean rating and its
  row count;
* errors are weighted sums over that join, then one row per ratio.

Rows with a null user or book drop out as they do at the index join. Every
active user keeps at least one training row for any ratio below 100 %
(cnt - floor(cnt x pct / 100) >= 1), so the user vocabulary removes nothing
and only the book vocabulary (books with a training row at that ratio) has to
be applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldrank.operators.split import ACTIVE_USER_SPLIT_SQL

SWEEP_PCTS: tuple[int, ...] = tuple(range(10, 100, 10))

SWEEP_COLUMNS = ("pct", "n_train", "n_test", "rmse", "mae", "coverage", "n_scored")


def _ratios(spark, pcts) -> DataFrame:
    schema = T.StructType([T.StructField("pct", T.IntegerType())])
    return spark.createDataFrame([(int(p),) for p in pcts], schema)


def item_mean_sweep(split_rows: DataFrame, pcts=SWEEP_PCTS) -> DataFrame:
    """One row per held-out percent: indexed sizes and the errors of the per-book mean.

    split_rows: active_user_split output (user_id, parent_asin, rating, cnt,
    rank); its own split column is ignored. Output columns: pct, n_train,
    n_test (indexed rows), rmse, mae (over held-out rows with a rating and a
    book mean), coverage (held-out rows with a book mean / held-out rows) and
    n_scored.
    """
    pcts = [int(p) for p in pcts]
    if any(p < 1 or p > 99 for p in pcts):
        raise ValueError(f"held-out percents must lie in 1..99, got {pcts}")
    rows = split_rows.filter(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull())
    fanned = rows.select(
        F.explode(F.array(*[F.lit(p) for p in pcts])).alias("pct"), "parent_asin", "rating", "rank", "cnt",
    ).withColumn("is_test", F.col("rank") <= F.floor(F.col("cnt") * F.col("pct") / F.lit(100)))
    # One reduction of the fanned rows that all three branches read, so the
    # per-user order is computed once.
    cells = fanned.groupBy("pct", "parent_asin", "is_test", "rating").agg(F.count(F.lit(1)).alias("n"))
    fit = ~F.col("is_test")
    rated = fit & F.col("rating").isNotNull()
    train = cells.groupBy("pct", "parent_asin").agg(
        (F.sum(F.when(rated, F.col("n") * F.col("rating"))) / F.sum(F.when(rated, F.col("n")))).alias("mean"),
        F.sum(F.when(fit, F.col("n")).otherwise(0)).alias("n_rows"),
    ).filter(F.col("n_rows") > 0)
    # Roles are applied inside the aggregates rather than as filters, which
    # Catalyst would push below the shared reduction and so split it in two.
    scored = cells.join(train.select("pct", "parent_asin", "mean"), ["pct", "parent_asin"])
    held = F.col("is_test")
    usable = held & F.col("rating").isNotNull() & F.col("mean").isNotNull()
    err = F.col("rating") - F.col("mean")
    errors = scored.groupBy("pct").agg(
        F.sum(F.when(held, F.col("n")).otherwise(0)).alias("n_test"),
        F.sum(F.when(usable, F.col("n") * err * err)).alias("_se"),
        F.sum(F.when(usable, F.col("n") * F.abs(err))).alias("_ae"),
        F.sum(F.when(usable, F.col("n")).otherwise(0)).alias("n_scored"),
        F.sum(F.when(held & F.col("mean").isNotNull(), F.col("n")).otherwise(0)).alias("_predicted"),
    )
    sizes = train.groupBy("pct").agg(F.sum("n_rows").alias("n_train"))
    grid = _ratios(split_rows.sparkSession, pcts)
    out = grid.join(sizes, "pct", "left").join(errors, "pct", "left")
    n_test = F.coalesce("n_test", F.lit(0)).cast("long")
    n_scored = F.coalesce("n_scored", F.lit(0)).cast("long")
    return out.select(
        "pct",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        n_test.alias("n_test"),
        F.sqrt(F.try_divide("_se", "n_scored")).alias("rmse"),
        F.try_divide("_ae", "n_scored").alias("mae"),
        F.try_divide("_predicted", "n_test").cast("double").alias("coverage"),
        n_scored.alias("n_scored"),
    )


# The same sweep in SQL over the raw review table, row by row with both
# vocabularies applied, used to check the operator.
RATIO_SWEEP_ITEM_MEAN_SQL = f"""
WITH s AS ({ACTIVE_USER_SPLIT_SQL}),
p AS (SELECT CAST(unnest(range(10, 100, 10)) AS INTEGER) AS pct),
f AS (SELECT p.pct, s.user_id, s.parent_asin, s.rating, s.rank <= (s.cnt * p.pct) // 100 AS is_test FROM s CROSS JOIN p),
u AS (SELECT DISTINCT pct, user_id FROM f WHERE NOT is_test),
i AS (SELECT pct, parent_asin, avg(rating) AS m FROM f WHERE NOT is_test GROUP BY 1, 2),
x AS (SELECT f.pct, f.is_test, f.rating, i.m FROM f JOIN u USING (pct, user_id) JOIN i USING (pct, parent_asin)),
tr AS (SELECT pct, count(*) AS n_train FROM x WHERE NOT is_test GROUP BY 1),
te AS (SELECT pct, count(*) AS n_test,
              sqrt(avg((rating - m) * (rating - m)) FILTER (WHERE rating IS NOT NULL AND m IS NOT NULL)) AS rmse,
              avg(abs(rating - m)) FILTER (WHERE rating IS NOT NULL AND m IS NOT NULL) AS mae,
              count(m) / count(*) AS coverage,
              count(*) FILTER (WHERE rating IS NOT NULL AND m IS NOT NULL) AS n_scored
       FROM x WHERE is_test GROUP BY 1)
SELECT p.pct, coalesce(tr.n_train, 0) AS n_train, coalesce(te.n_test, 0) AS n_test, te.rmse, te.mae,
       CAST(te.coverage AS DOUBLE) AS coverage, coalesce(te.n_scored, 0) AS n_scored
FROM p LEFT JOIN tr USING (pct) LEFT JOIN te USING (pct)
"""
