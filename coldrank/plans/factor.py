"""Latent factor recommenders: fold-in cold start on item factors, and the ALS ratio sweep.

A cold-start user with seeds is folded into the factor space by solving
G x = b over their seeds (c = 1 + 40 x rating); every book except the seeds
scores features . x. A user without seeds gets the popularity list.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.config import K_LEVELS, TOP_K
from coldrank.operators.als import als_fit, als_rating_eval, als_warm_ranking_eval
from coldrank.operators.evaluation import cold_start_metrics
from coldrank.operators.profiles import fold_in_user, foldin_gram
from coldrank.operators.scoring import top_k_scores
from coldrank.operators.simulate import new_seeds, seeds
from coldrank.plans.content import fallback_lists
from coldrank.operators.split import active_user_split, split_label
from coldrank.plans.preprocess import prepare_from_reviews
from coldrank.session import reliable_checkpoint


SWEEP_SCHEMA = "pct int, n_train bigint, n_test bigint, rmse double, mae double, recall double, ndcg double"


def fold_in_vectors(sim: DataFrame, factors: DataFrame) -> DataFrame:
    """(k_pct, user_idx, vec): fold-in vector of every (level, user) with seeds."""
    return fold_in_user(foldin_gram(new_seeds(sim), factors, levels=K_LEVELS))


def als_cold_topk(sim: DataFrame, factors: DataFrame, pop: DataFrame, k: int = TOP_K) -> DataFrame:
    """(k_pct, user_idx, rank, item_idx, score): fold-in lists with seeds excluded, popularity without seeds."""
    vecs = fold_in_vectors(sim, factors)
    seeded = top_k_scores(vecs, factors, keys=["k_pct", "user_idx"], k=k, exclude=seeds(sim),
                          mode="dot", query_vec="vec", item_vec="features")
    return seeded.unionByName(fallback_lists(sim, pop, k))


def als_cold_eval(sim: DataFrame, lists: DataFrame, k: int = TOP_K) -> DataFrame:
    """Macro recall and NDCG at k per level, model 'als'."""
    return cold_start_metrics(lists, sim, "als", k=k)


def ratio_sweep(spark: SparkSession, reviews: DataFrame, pcts=range(10, 100, 10), k: int = TOP_K, at_once: int = 3) -> DataFrame:
    """Per held-out percent: indexed train/test sizes, rating errors and ranking quality of a fresh fit.

    A row's position in its user's order does not depend on the percent, so the
    ranked active rows are computed and checkpointed once; each percent only
    relabels them with its own cut-off. A fit is a long chain of short Spark jobs
    that leave cores idle, so a few percents run at a time, and each ends as one row.
    """
    ranked = reliable_checkpoint(active_user_split(reviews))

    def evaluate(pct: int) -> tuple:
        split = ranked.withColumn("split", split_label(pct=int(pct)))
        p = prepare_from_reviews(reviews, pct=int(pct), split=split)
        model = als_fit(p.train)
        sizes = p.indexed.agg(
            F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
            F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
        )
        errors = als_rating_eval(model, p.test)
        ranking = als_warm_ranking_eval(model, p.test, k)
        return tuple(_one_row(spark, pct, sizes, errors, ranking).first())

    pool = ThreadPool(at_once)
    try:
        rows = pool.map(inheritable_thread_target(spark)(evaluate), pcts, chunksize=1)
    finally:
        pool.close()
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def _one_row(spark: SparkSession, pct: int, sizes: DataFrame, errors: DataFrame, ranking: DataFrame) -> DataFrame:
    """The sweep row of one percent from three one-row aggregates, joined on the percent."""
    key = F.lit(int(pct)).cast("int").alias("pct")
    row = sizes.select(key, "*").join(errors.select(key, "rmse", "mae"), "pct").join(
        ranking.select(key, "recall", "ndcg"), "pct"
    )
    return row.select("pct", "n_train", "n_test", "rmse", "mae", "recall", "ndcg")
