"""Text-similarity recommender: model state, cold-start and known-user recommendations.

State is the item vector table, known-user profiles and popularity. A
cold-start user with seeds gets the books closest to the rating-weighted,
unit-length sum of seed vectors (seeds excluded); a user without seeds gets the
popularity list. A known user gets the unseen books closest to the mean vector
of their training history.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.config import K_LEVELS, TOP_K
from coldrank.functions.vectors import as_doubles
from coldrank.operators.catalogue import item_text_clean
from coldrank.operators.evaluation import cold_start_metrics, ranking_metrics
from coldrank.operators.popularity import item_popularity, recommend_popular
from coldrank.operators.profiles import item_vector_table, user_mean_profile, weighted_seed_profile
from coldrank.operators.joins import salted_join
from coldrank.operators.ranking import dense_index
from coldrank.operators.scoring import top_k_scores
from coldrank.operators.text_vectors import item_text_vectors
from coldrank.operators.popularity import COLD_METRICS_TAIL, POPULARITY_ORDER_CTES
from coldrank.operators.simulate import COLD_START_CTES, new_seeds, relevant_truth, seeds, user_levels
from coldrank.operators.vocab import PREPARED_CTES
from coldrank.session import reliable_checkpoint
from coldrank.sources.store import exists, load, materialize
from coldrank.sources.tables import read_table

STATE_TABLES = ("item_vectors", "user_profiles", "popularity")


@dataclass
class ContentState:
    """Stored state of the text-similarity recommender."""

    vectors: DataFrame  # item_idx, embedding, norm, has_vector
    profiles: DataFrame  # user_idx, profile, n_items
    pop: DataFrame  # item_idx, pop


def build_state(train: DataFrame, item_ids: DataFrame, text_vectors: DataFrame) -> ContentState:
    """Declare the state tables from indexed training rows, the item map and text vectors."""
    vectors = item_vector_table(item_ids, text_vectors)
    return ContentState(vectors=vectors, profiles=user_mean_profile(train, vectors), pop=item_popularity(train, item_ids))


def content_model_build(spark: SparkSession, data_dir: str, train: DataFrame, item_ids: DataFrame,
                        state_dir: str, force: bool = False) -> tuple[ContentState, DataFrame]:
    """Store the state once (load it when present) and describe it in one row."""
    paths = {n: posixpath.join(state_dir, n) for n in STATE_TABLES}
    if force or not all(exists(spark, p) for p in paths.values()):
        fresh = build_state(train, item_ids, read_table(spark, data_dir, "text_vectors"))
        materialize(fresh.vectors, paths["item_vectors"], force=True)
        stored_vectors = load(spark, paths["item_vectors"])
        materialize(user_mean_profile(train, stored_vectors), paths["user_profiles"], force=True)
        materialize(fresh.pop, paths["popularity"], force=True)
    state = ContentState(
        vectors=load(spark, paths["item_vectors"]), profiles=load(spark, paths["user_profiles"]),
        pop=load(spark, paths["popularity"]),
    )
    return state, describe_state(state)


def describe_state(state: ContentState) -> DataFrame:
    """One row: n_items, n_items_with_vector, n_profiles, dim, n_pop (one pass over a stacked table)."""
    v = state.vectors.select(F.lit("v").alias("_t"), F.col("has_vector").alias("_hv"), F.size("embedding").alias("_d"))
    p = state.profiles.select(F.lit("p").alias("_t"), F.lit(None).cast("boolean").alias("_hv"), F.lit(None).cast("int").alias("_d"))
    q = state.pop.select(F.lit("q").alias("_t"), F.lit(None).cast("boolean").alias("_hv"), F.lit(None).cast("int").alias("_d"))
    s = v.unionByName(p).unionByName(q)
    return s.agg(
        F.sum(F.when(F.col("_t") == "v", 1).otherwise(0)).cast("long").alias("n_items"),
        F.sum(F.when(F.col("_hv"), 1).otherwise(0)).cast("long").alias("n_items_with_vector"),
        F.sum(F.when(F.col("_t") == "p", 1).otherwise(0)).cast("long").alias("n_profiles"),
        F.coalesce(F.max("_d"), F.lit(0)).cast("int").alias("dim"),
        F.sum(F.when(F.col("_t") == "q", 1).otherwise(0)).cast("long").alias("n_pop"),
    )


def fallback_lists(sim: DataFrame, pop: DataFrame, k: int = TOP_K) -> DataFrame:
    """Popularity lists of (level, user) pairs without any seed (nothing to exclude)."""
    no_seed = user_levels(sim).filter(F.col("n_seed") == 0)
    return recommend_popular(no_seed, pop, k)


def content_cold_topk(sim: DataFrame, state: ContentState, k: int = TOP_K) -> DataFrame:
    """(k_pct, user_idx, rank, item_idx, score) for every evaluated user and level."""
    seed_rows = seeds(sim)
    profiles = weighted_seed_profile(new_seeds(sim), state.vectors, K_LEVELS)
    seeded = top_k_scores(
        profiles, state.vectors, keys=["k_pct", "user_idx"], k=k, exclude=seed_rows,
        mode="item_cosine", query_vec="profile", item_vec="embedding",
    )
    return seeded.unionByName(fallback_lists(sim, state.pop, k))


def content_user_metrics(sim: DataFrame, lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per (level, user) with a relevant item: seeds, relevant, hits, recall, NDCG, fallback flag."""
    per_user = ranking_metrics(lists, relevant_truth(sim), k=k)
    levels = user_levels(sim)
    return per_user.join(levels, ["k_pct", "user_idx"]).select(
        "k_pct", "user_idx", F.col("n_seed").cast("long"), F.col("n_relevant").cast("long"), "hits",
        "recall", "ndcg", (F.col("n_seed") == 0).alias("fallback"),
    )


def content_cold_eval(sim: DataFrame, lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Macro recall and NDCG at k per level, model 'semantic'."""
    return cold_start_metrics(lists, sim, "semantic", k=k)


def content_known_user_topk(train: DataFrame, state: ContentState, k: int = TOP_K) -> DataFrame:
    """(user_idx, rank, item_idx, score): unseen books with a vector closest to the history profile."""
    seen = train.select("user_idx", "item_idx").distinct()
    candidates = state.vectors.filter("has_vector")
    return top_k_scores(
        state.profiles, candidates, keys=["user_idx"], k=k, exclude=seen,
        mode="cosine", query_vec="profile", item_vec="embedding",
    )


def new_book_topk(profiles: DataFrame, text_vectors: DataFrame, reviews: DataFrame, k: int = TOP_K) -> DataFrame:
    """(user_id, user_idx, rank, parent_asin, score): books nobody has reviewed, closest to each user's profile.

    profiles: (user_id, user_idx, profile); reviews: every review there is (parent_asin).
    """
    unseen = text_vectors.select("parent_asin", "embedding").join(reviews.select("parent_asin").distinct(), "parent_asin", "left_anti")
    books = reliable_checkpoint(dense_index(unseen, ["parent_asin"], "item_idx"))
    lists = top_k_scores(profiles, books, keys=["user_idx"], k=k, mode="cosine", query_vec="profile", item_vec="embedding")
    # a new book may be on most lists
    named = salted_join(lists, books.select(F.col("item_idx").cast("int"), "parent_asin"), ["item_idx"])
    return named.join(profiles.select("user_id", "user_idx"), "user_idx").select("user_id", "user_idx", "rank", "parent_asin", "score")


def catalogue_text_topk(train: DataFrame, users: DataFrame, meta: DataFrame, k: int = TOP_K) -> DataFrame:
    """(user_id, rank, parent_asin, score): catalogue books whose texts are closest to those of a user's training rows.

    Vectors are fitted on the catalogue's own texts, so books without reviews or a delivered vector are found too.
    train: (user_idx, parent_asin); users: (user_id, user_idx). Ties go by parent_asin.
    """
    texts = item_text_clean(meta).dropDuplicates(["parent_asin"])
    books = reliable_checkpoint(dense_index(texts, ["parent_asin"], "item_idx"))
    encoded = item_text_vectors(books, books).filter("has_text")
    encoded = reliable_checkpoint(encoded.select("item_idx", as_doubles("embedding").alias("embedding"), F.lit(True).alias("has_vector")))
    read = reliable_checkpoint(salted_join(train.select("user_idx", "parent_asin"), books.select("parent_asin", "item_idx"), ["parent_asin"]))
    lists = top_k_scores(user_mean_profile(read, encoded), encoded, keys=["user_idx"], k=k, exclude=read.select("user_idx", "item_idx").distinct(),
                         mode="cosine", query_vec="profile", item_vec="embedding")
    named = salted_join(lists, books.select(F.col("item_idx").cast("int"), "parent_asin"), ["item_idx"])
    return named.join(users, "user_idx").select("user_id", "rank", "parent_asin", "score")


def content_holdout_eval(test: DataFrame, lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row: precision, recall and hit rate at k over users with test rows and a list."""
    truth = test.select("user_idx", "item_idx").distinct()
    n_truth = truth.groupBy("user_idx").agg(F.count(F.lit(1)).alias("_n"))
    listed = lists.select("user_idx").distinct()
    hits = lists.select("user_idx", "item_idx").join(truth, ["user_idx", "item_idx"]).groupBy("user_idx").agg(
        F.count(F.lit(1)).alias("_h")
    )
    per_user = listed.join(n_truth, "user_idx").join(hits, "user_idx", "left").withColumn(
        "_h", F.coalesce(F.col("_h"), F.lit(0))
    )
    agg = per_user.agg(
        F.avg(F.col("_h") / F.lit(float(k))).alias("precision_at_k"),
        F.avg(F.col("_h") / F.col("_n")).alias("recall_at_k"),
        F.avg(F.when(F.col("_h") > 0, 1.0).otherwise(0.0)).alias("hit_rate_at_k"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return agg.select(
        F.coalesce("precision_at_k", F.lit(0.0)).alias("precision_at_k"),
        F.coalesce("recall_at_k", F.lit(0.0)).alias("recall_at_k"),
        F.coalesce("hit_rate_at_k", F.lit(0.0)).alias("hit_rate_at_k"),
        F.col("n_users").cast("long"),
    )



# SQL forms over the raw tables. Element-wise vector sums unnest each vector
# with its positions and aggregate per position.
ITEM_VECTOR_CTES = """
tv AS (SELECT parent_asin, CAST(embedding AS DOUBLE[]) AS e FROM text_vectors),
dim AS (SELECT max(len(embedding)) AS d FROM text_vectors),
iv0 AS (SELECT i.item_idx, tv.e, tv.e IS NOT NULL AS has_vector,
               sqrt(list_sum(list_transform(tv.e, lambda x: x * x))) AS n0
        FROM items i LEFT JOIN tv USING (parent_asin)),
iv1 AS (SELECT item_idx, has_vector,
               CASE WHEN e IS NULL THEN list_transform(range((SELECT d FROM dim)), lambda x: 0.0)
                    WHEN n0 = 0 THEN e ELSE list_transform(e, lambda x: x / n0) END AS embedding
        FROM iv0),
ivn AS (SELECT item_idx, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS norm, has_vector FROM iv1)
"""

ITEM_VECTOR_TABLE_SQL = f"""
WITH {PREPARED_CTES}, {ITEM_VECTOR_CTES}
SELECT item_idx, embedding, norm, has_vector FROM ivn
"""

USER_MEAN_PROFILE_SQL = f"""
WITH {PREPARED_CTES}, {ITEM_VECTOR_CTES},
el AS (SELECT t.user_idx, unnest(v.embedding) AS x, unnest(range(len(v.embedding))) AS pos
       FROM indexed t JOIN ivn v USING (item_idx) WHERE t.split = 'train' AND v.has_vector),
cnt AS (SELECT t.user_idx, count(*) AS n_items FROM indexed t JOIN ivn v USING (item_idx)
        WHERE t.split = 'train' AND v.has_vector GROUP BY 1),
pm AS (SELECT user_idx, pos, avg(x) AS m FROM el GROUP BY 1, 2)
SELECT pm.user_idx, list(m ORDER BY pos) AS profile, any_value(cnt.n_items) AS n_items
FROM pm JOIN cnt USING (user_idx) GROUP BY pm.user_idx
"""

SEED_PROFILE_CTES = """
sr AS (SELECT k_pct, user_idx, item_idx, rating FROM sim WHERE is_seed),
el AS (SELECT sr.k_pct, sr.user_idx, unnest(list_transform(v.embedding, lambda x: x * coalesce(sr.rating, 0.0))) AS w,
              unnest(range(len(v.embedding))) AS pos
       FROM sr JOIN ivn v USING (item_idx)),
ws AS (SELECT k_pct, user_idx, list(s ORDER BY pos) AS s
       FROM (SELECT k_pct, user_idx, pos, sum(w) AS s FROM el GROUP BY 1, 2, 3) g GROUP BY 1, 2),
wp AS (SELECT k_pct, user_idx, CASE WHEN nn > 0 THEN list_transform(s, lambda x: x / nn) ELSE s END AS profile
       FROM (SELECT *, sqrt(list_sum(list_transform(s, lambda x: x * x))) AS nn FROM ws) z)
"""

WEIGHTED_SEED_PROFILE_SQL = f"""
WITH {COLD_START_CTES}, {ITEM_VECTOR_CTES}, {SEED_PROFILE_CTES}
SELECT k_pct, user_idx, profile FROM wp
"""

CONTENT_LIST_CTES = f"""
{COLD_START_CTES}, {ITEM_VECTOR_CTES}, {SEED_PROFILE_CTES}, {POPULARITY_ORDER_CTES},
sc AS (SELECT wp.k_pct, wp.user_idx, v.item_idx, list_inner_product(v.embedding, wp.profile) / (v.norm + 1e-12) AS score
       FROM wp JOIN ivn v ON TRUE
       WHERE NOT EXISTS (SELECT 1 FROM sr WHERE sr.k_pct = wp.k_pct AND sr.user_idx = wp.user_idx
                                           AND sr.item_idx = v.item_idx)),
seeded AS (SELECT k_pct, user_idx, item_idx, score,
                  row_number() OVER (PARTITION BY k_pct, user_idx ORDER BY round(score, 6) DESC, item_idx) AS rank
           FROM sc QUALIFY rank <= 10),
ul AS (SELECT k_pct, user_idx, sum(CAST(is_seed AS INTEGER)) AS n_seed FROM sim GROUP BY 1, 2),
fb AS (SELECT ul.k_pct, ul.user_idx, p.item_idx, CAST(p.pop AS DOUBLE) AS score, p.prank AS rank
       FROM ul JOIN porder p ON p.prank <= 10 WHERE ul.n_seed = 0),
recs AS (SELECT k_pct, user_idx, CAST(rank AS INTEGER) AS rank, item_idx, score FROM seeded
         UNION ALL SELECT k_pct, user_idx, CAST(rank AS INTEGER), item_idx, score FROM fb)
"""

CONTENT_COLD_TOPK_SQL = f"""
WITH {CONTENT_LIST_CTES}
SELECT k_pct, user_idx, rank, item_idx, score FROM recs
"""

CONTENT_COLD_EVAL_SQL = f"""
WITH {CONTENT_LIST_CTES}, {COLD_METRICS_TAIL}
SELECT 'semantic' AS model, CAST(l.k_pct AS INTEGER) AS k_pct, coalesce(recall, 0.0) AS recall,
       coalesce(ndcg, 0.0) AS ndcg, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users
FROM levels l LEFT JOIN pl USING (k_pct)
"""

CONTENT_USER_METRICS_SQL = f"""
WITH {CONTENT_LIST_CTES}, {COLD_METRICS_TAIL}
SELECT pu.k_pct, pu.user_idx, CAST(ul.n_seed AS BIGINT) AS n_seed, CAST(pu.n_rel AS BIGINT) AS n_relevant,
       CAST(pu.hits AS BIGINT) AS hits, pu.recall, pu.ndcg, ul.n_seed = 0 AS fallback
FROM pu JOIN ul USING (k_pct, user_idx)
"""

KNOWN_USER_CTES = f"""
{PREPARED_CTES}, {ITEM_VECTOR_CTES},
el AS (SELECT t.user_idx, unnest(v.embedding) AS x, unnest(range(len(v.embedding))) AS pos
       FROM indexed t JOIN ivn v USING (item_idx) WHERE t.split = 'train' AND v.has_vector),
prof AS (SELECT user_idx, list(m ORDER BY pos) AS profile
         FROM (SELECT user_idx, pos, avg(x) AS m FROM el GROUP BY 1, 2) g GROUP BY 1),
seen AS (SELECT DISTINCT user_idx, item_idx FROM indexed WHERE split = 'train'),
sc AS (SELECT p.user_idx, v.item_idx,
              list_inner_product(v.embedding, p.profile)
                / (sqrt(list_sum(list_transform(p.profile, lambda x: x * x))) * v.norm + 1e-12) AS score
       FROM prof p JOIN ivn v ON v.has_vector
       WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_idx = p.user_idx AND s.item_idx = v.item_idx)),
known AS (SELECT user_idx, CAST(row_number() OVER (PARTITION BY user_idx ORDER BY round(score, 6) DESC, item_idx) AS INTEGER) AS rank,
                 item_idx, score
          FROM sc QUALIFY rank <= 10)
"""

CONTENT_KNOWN_USER_TOPK_SQL = f"""
WITH {KNOWN_USER_CTES}
SELECT user_idx, rank, item_idx, score FROM known
"""

CONTENT_HOLDOUT_EVAL_SQL = f"""
WITH {KNOWN_USER_CTES},
truth AS (SELECT DISTINCT user_idx, item_idx FROM indexed WHERE split = 'test'),
nt AS (SELECT user_idx, count(*) AS n FROM truth GROUP BY 1),
lu AS (SELECT DISTINCT user_idx FROM known),
h AS (SELECT k.user_idx, count(*) AS h FROM known k JOIN truth USING (user_idx, item_idx) GROUP BY 1),
pu AS (SELECT lu.user_idx, coalesce(h.h, 0) AS h, nt.n FROM lu JOIN nt USING (user_idx) LEFT JOIN h USING (user_idx))
SELECT coalesce(avg(h / 10.0), 0.0) AS precision_at_k, coalesce(avg(h / n), 0.0) AS recall_at_k,
       coalesce(avg(CASE WHEN h > 0 THEN 1.0 ELSE 0.0 END), 0.0) AS hit_rate_at_k, count(*) AS n_users
FROM pu
"""
