"""Cold-start simulation: seeds and ground truth at every level in one table.

Each evaluated user's held-out rows get one seeded permutation (MD5 order),
reused at all levels: the first floor(n x K / 100) rows are seeds, the rest
ground truth. Because the permutation is shared, seed sets grow with K and
every level is produced by one explode instead of one job per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldrank.config import K_LEVELS, MIN_RATED_TEST_ROWS, RELEVANT_RATING, SEED
from coldrank.functions.keys import md5_key
from coldrank.operators.ranking import dense_index, rank_by_hash
from coldrank.operators.vocab import PREPARED_CTES

SIM_COLUMNS = ("k_pct", "user_idx", "item_idx", "rating", "perm_rank", "is_seed", "is_gt")

# Above this many users the cap uses a distributed index instead of a top-N limit.
CAP_LIMIT_MAX = 100_000


def levels_frame(spark: SparkSession, levels=K_LEVELS) -> DataFrame:
    """The cold-start levels as a one-column table (k_pct int)."""
    return spark.createDataFrame([(int(k),) for k in levels], T.StructType([T.StructField("k_pct", T.IntegerType())]))


def simulate(indexed: DataFrame, levels=K_LEVELS, min_rated: int = MIN_RATED_TEST_ROWS, seed: int = SEED) -> DataFrame:
    """Simulation rows with the ids kept (user_id, parent_asin) and n, the user's test rows.

    indexed holds index_interactions rows; only split 'test' rows are used.
    """
    test = indexed.filter(F.col("split") == "test").select("user_id", "parent_asin", "rating", "user_idx", "item_idx")
    test = test.withColumn("_h", md5_key("sim", seed, F.col("user_id"), F.col("parent_asin")))
    ranked = rank_by_hash(
        test, ["user_idx"], "_h", ["rating"],
        totals={"n_rated": F.col("rating").isNotNull().cast("long")},
        rank_col="perm_rank",
    )
    evaluated = ranked.filter(F.col("n_rated") >= min_rated)
    fanned = evaluated.withColumn("k_pct", F.explode(F.array(*[F.lit(int(k)) for k in levels])))
    n_seed = F.floor(F.col("cnt") * F.col("k_pct") / F.lit(100))
    is_seed = F.col("perm_rank") <= n_seed
    return fanned.select(
        "k_pct", "user_id", "parent_asin", "user_idx", "item_idx", "rating", "perm_rank",
        F.col("cnt").cast("long").alias("n"),
        is_seed.alias("is_seed"), (~is_seed).alias("is_gt"),
    )


def cold_start_simulation(indexed: DataFrame, levels=K_LEVELS, min_rated: int = MIN_RATED_TEST_ROWS,
                          seed: int = SEED) -> DataFrame:
    """Seed and ground-truth tags of every evaluated user's test rows at every level."""
    return simulate(indexed, levels, min_rated, seed).select(*SIM_COLUMNS)


def seeds(sim: DataFrame) -> DataFrame:
    """Seed rows (k_pct, user_idx, item_idx, rating)."""
    return sim.filter("is_seed").select("k_pct", "user_idx", "item_idx", "rating")


def new_seeds(sim: DataFrame, levels=K_LEVELS) -> DataFrame:
    """Seed rows (k_pct, user_idx, item_idx, rating), each at its first level only: it stays a seed at all later ones."""
    before = F.lit(0)
    for low, high in zip(sorted(levels), sorted(levels)[1:], strict=False):
        before = F.when(F.col("k_pct") == high, F.floor(F.col("n") * low / F.lit(100))).otherwise(before)
    return sim.filter(F.col("is_seed") & (F.col("perm_rank") > before)).select("k_pct", "user_idx", "item_idx", "rating")


def relevant_truth(sim: DataFrame, threshold: float = RELEVANT_RATING) -> DataFrame:
    """Distinct relevant ground-truth items (k_pct, user_idx, item_idx)."""
    return sim.filter(F.col("is_gt") & (F.col("rating") >= threshold)).select("k_pct", "user_idx", "item_idx").distinct()


def user_levels(sim: DataFrame) -> DataFrame:
    """One row per (k_pct, user_idx) with n_seed, the user's seed rows at that level."""
    return sim.groupBy("k_pct", "user_idx").agg(F.sum(F.col("is_seed").cast("long")).alias("n_seed"))


def _fill_levels(per_level: DataFrame, spark: SparkSession, levels, columns) -> DataFrame:
    filled = levels_frame(spark, levels).join(per_level, "k_pct", "left")
    return filled.select("k_pct", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])


def simulation_counts(sim: DataFrame, levels=K_LEVELS) -> DataFrame:
    """Per level: evaluated users, seed rows, ground-truth rows and users without a seed."""
    per_user = sim.groupBy("k_pct", "user_idx").agg(
        F.sum(F.col("is_seed").cast("long")).alias("s"), F.sum(F.col("is_gt").cast("long")).alias("g")
    )
    per_level = per_user.groupBy("k_pct").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("s").alias("n_seed_rows"),
        F.sum("g").alias("n_gt_rows"),
        F.sum(F.when(F.col("s") == 0, 1).otherwise(0)).alias("n_no_seed"),
    )
    cols = ("n_users", "n_seed_rows", "n_gt_rows", "n_no_seed")
    return _fill_levels(per_level, sim.sparkSession, levels, cols).orderBy("k_pct")


def user_cap_sample(sim_with_ids: DataFrame, max_users: int = 1000, levels=K_LEVELS, seed: int = SEED) -> DataFrame:
    """The same reproducible sample of at most max_users evaluated users at every level.

    Users are ordered by MD5('cap|42|user_id'), ties by user_idx. sim_with_ids
    is the output of simulate (it keeps user_id).
    """
    users = sim_with_ids.select("user_idx", "user_id").distinct().withColumn(
        "_h", md5_key("cap", seed, F.col("user_id"))
    )
    if max_users <= CAP_LIMIT_MAX:
        kept = users.orderBy("_h", "user_idx").limit(int(max_users))
    else:
        kept = dense_index(users, [F.col("_h").asc(), F.col("user_idx").asc()]).filter(F.col("idx") < max_users)
    return kept.select(
        F.explode(F.array(*[F.lit(int(k)) for k in levels])).alias("k_pct"), "user_idx"
    )


def seed_truth_overlap(sim: DataFrame, levels=K_LEVELS, threshold: float = RELEVANT_RATING) -> DataFrame:
    """Per level: (user, book) pairs that are both seed and ground truth, relevant ones, users."""
    per_pair = sim.groupBy("k_pct", "user_idx", "item_idx").agg(
        F.max(F.col("is_seed").cast("int")).alias("s"),
        F.max(F.col("is_gt").cast("int")).alias("g"),
        F.max(F.when(F.col("is_gt") & (F.col("rating") >= threshold), 1).otherwise(0)).alias("r"),
    )
    both = per_pair.filter((F.col("s") == 1) & (F.col("g") == 1))
    per_user = both.groupBy("k_pct", "user_idx").agg(F.count(F.lit(1)).alias("p"), F.sum("r").alias("r"))
    per_level = per_user.groupBy("k_pct").agg(
        F.sum("p").alias("n_pairs"), F.sum("r").alias("n_relevant_masked"), F.count(F.lit(1)).alias("n_users")
    )
    cols = ("n_pairs", "n_relevant_masked", "n_users")
    return _fill_levels(per_level, sim.sparkSession, levels, cols).orderBy("k_pct")


# SQL forms over the raw review table: the simulation and its per-level counts.
COLD_START_CTES = f"""
{PREPARED_CTES},
sim_base AS (
  SELECT t.*, count(*) OVER (PARTITION BY user_idx) AS n, count(rating) OVER (PARTITION BY user_idx) AS n_rated,
         row_number() OVER (PARTITION BY user_idx
                            ORDER BY md5('sim|42|' || user_id || '|' || parent_asin), rating ASC NULLS FIRST) AS perm_rank
  FROM indexed t WHERE split = 'test'),
levels AS (SELECT * FROM (VALUES (0), (5), (10), (20), (30), (50), (75), (90)) v(k_pct)),
sim AS (
  SELECT CAST(l.k_pct AS INTEGER) AS k_pct, b.user_id, b.user_idx, b.item_idx, b.rating, CAST(b.perm_rank AS INTEGER) AS perm_rank,
         b.n, b.perm_rank <= (b.n * l.k_pct) // 100 AS is_seed, NOT (b.perm_rank <= (b.n * l.k_pct) // 100) AS is_gt
  FROM sim_base b JOIN levels l ON TRUE WHERE b.n_rated >= 5)
"""

COLD_START_SIMULATION_SQL = f"""
WITH {COLD_START_CTES}
SELECT k_pct, user_idx, item_idx, rating, perm_rank, is_seed, is_gt FROM sim
"""

SIMULATION_COUNTS_SQL = f"""
WITH {COLD_START_CTES},
pu AS (SELECT k_pct, user_idx, sum(CAST(is_seed AS INTEGER)) AS s, sum(CAST(is_gt AS INTEGER)) AS g FROM sim GROUP BY 1, 2),
pl AS (SELECT k_pct, count(*) AS n_users, sum(s) AS n_seed_rows, sum(g) AS n_gt_rows,
              sum(CASE WHEN s = 0 THEN 1 ELSE 0 END) AS n_no_seed FROM pu GROUP BY 1)
SELECT CAST(l.k_pct AS INTEGER) AS k_pct, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users,
       CAST(coalesce(n_seed_rows, 0) AS BIGINT) AS n_seed_rows, CAST(coalesce(n_gt_rows, 0) AS BIGINT) AS n_gt_rows,
       CAST(coalesce(n_no_seed, 0) AS BIGINT) AS n_no_seed
FROM levels l LEFT JOIN pl USING (k_pct)
"""

SEED_TRUTH_OVERLAP_SQL = f"""
WITH {COLD_START_CTES},
pp AS (SELECT k_pct, user_idx, item_idx FROM sim GROUP BY 1, 2, 3
       HAVING bool_or(is_seed) AND bool_or(is_gt)),
pr AS (SELECT pp.*, EXISTS (SELECT 1 FROM sim s WHERE s.k_pct = pp.k_pct AND s.user_idx = pp.user_idx
                              AND s.item_idx = pp.item_idx AND s.is_gt AND s.rating >= 4) AS rel FROM pp),
pl AS (SELECT k_pct, count(*) AS n_pairs, sum(CAST(rel AS INTEGER)) AS n_rel, count(DISTINCT user_idx) AS n_users FROM pr GROUP BY 1)
SELECT CAST(l.k_pct AS INTEGER) AS k_pct, CAST(coalesce(n_pairs, 0) AS BIGINT) AS n_pairs,
       CAST(coalesce(n_rel, 0) AS BIGINT) AS n_relevant_masked, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users
FROM levels l LEFT JOIN pl USING (k_pct)
"""

USER_CAP_SAMPLE_SQL = f"""
WITH {COLD_START_CTES},
u AS (SELECT DISTINCT user_idx, user_id FROM sim),
kept AS (SELECT user_idx FROM u ORDER BY md5('cap|42|' || user_id), user_idx LIMIT 1000)
SELECT CAST(l.k_pct AS INTEGER) AS k_pct, kept.user_idx FROM kept JOIN levels l ON TRUE
"""
