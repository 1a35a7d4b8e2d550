"""Every benchmark query as a function of (spark, data_dir) returning a DataFrame.

Each function reads the raw tables of data_dir and declares its whole plan.
Jobs that write tables put them in a work folder below the session's shared
checkpoint folder, keyed by the Spark application and the data folder, so
stages reuse each other's outputs within one application and a new
application starts fresh.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from coldrank.config import K_LEVELS, SEED
from coldrank.operators import activity, analysis, audit, catalogue, simulate, split, sweep, vocab
from coldrank.operators import als as als_ops
from coldrank.operators import profiles as prof
from coldrank.operators.popularity import item_popularity as _item_popularity
from coldrank.operators.popularity import recommend_popular
from coldrank.operators.popularity import popularity_topk as _popularity_topk
from coldrank.operators.evaluation import cold_start_metrics
from coldrank.operators.text_vectors import item_text_vectors
from coldrank.plans import analysis as analysis_plan
from coldrank.plans import benchmark as bench_plan
from coldrank.plans import comparison
from coldrank.plans import content as content_plan
from coldrank.plans import evaluation as eval_plan
from coldrank.plans import factor as factor_plan
from coldrank.plans import newcomers as new
from coldrank.plans import own, refresh, tuning
from coldrank.plans import preprocess as prep
from coldrank.plans import twotower as tt
from coldrank.session import reliable_checkpoint, shared_path
from coldrank.sources import reviews as review_src
from coldrank.sources.store import materialize, write_csv
from coldrank.sources.tables import read_table, table_path
from coldrank.streaming import deliveries


def work_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for a job's tables: shared checkpoint folder / application / data folder / job."""
    tag = hashlib.md5(data_dir.encode("utf-8")).hexdigest()[:12]
    return shared_path(spark, "work", spark.sparkContext.applicationId, tag, name)


def _reviews(spark, d):
    return review_src.read_reviews(spark, d)


def _prepared(spark, d, with_items=False):
    return prep.prepare(spark, d, with_items=with_items)


def _sim(p):
    # the simulation feeds seeds, truth and per-user levels of every evaluation
    return reliable_checkpoint(simulate.simulate(p.indexed))


# --- analysis of stored metrics -------------------------------------------

def metrics_load(spark, d):
    return analysis.metrics_load(spark, d)


def crossover_points(spark, d):
    m = analysis.metrics_load(spark, d)
    out = analysis.crossover_points(m)
    write_csv(out, posixpath.join(work_dir(spark, d, "crossover_points"), "csv"))
    return out


def gain_over_cold(spark, d):
    return analysis.gain_over_cold(analysis.metrics_load(spark, d))


def curve_table(spark, d):
    return analysis.curve_table(analysis.metrics_load(spark, d))


def bar_grid(spark, d):
    return analysis.bar_grid(analysis.metrics_load(spark, d))


def summary_pivot(spark, d):
    return analysis.summary_pivot(analysis.metrics_load(spark, d))


def best_model_per_k(spark, d):
    return analysis.best_model_per_k(analysis.metrics_load(spark, d))


def analysis_job(spark, d):
    return analysis_plan.analysis_job(spark, d, work_dir(spark, d, "analysis_job"))


# --- sources ----------------------------------------------------------------

def review_source_extract(spark, d):
    return review_src.review_source_extract(spark, d, work_dir(spark, d, "review_source_extract"))


def review_source_sample(spark, d):
    return review_src.review_source_sample(spark, d, 0.10, SEED)


def meta_source_extract(spark, d):
    return review_src.meta_source_extract(spark, d, work_dir(spark, d, "meta_source_extract"))


def review_validation(spark, d):
    return review_src.review_validation(spark, d, work_dir(spark, d, "review_validation"))


def streaming_review_validation(spark, d):
    read_table(spark, d, "review_deliveries")  # checks the schema
    out = work_dir(spark, d, "deliveries")
    deliveries.validate_deliveries(spark, table_path(d, "review_deliveries") + "*", out).awaitTermination()
    return deliveries.validated_deliveries(spark, out)


# --- activity profile -------------------------------------------------------

def user_activity(spark, d):
    return activity.user_activity(_reviews(spark, d))


def activity_overview(spark, d):
    return activity.activity_overview(_reviews(spark, d))


def activity_percentiles(spark, d):
    return activity.activity_percentiles(_reviews(spark, d))


def activity_percentiles_approx(spark, d):
    return activity.activity_percentiles_approx(_reviews(spark, d))


def boilerplate_coverage(spark, d):
    return catalogue.boilerplate_coverage(review_src.read_meta(spark, d, ["description"]))


# --- preparation ------------------------------------------------------------

def active_user_split(spark, d):
    return split.active_user_split(_reviews(spark, d))


def vocab_index(spark, d):
    p = _prepared(spark, d)
    materialize(p.users, work_dir(spark, d, "vocab_index/user_map"), force=True)
    materialize(p.item_ids, work_dir(spark, d, "vocab_index/item_map"), force=True)
    return p.vocab


def frequency_index(spark, d):
    return vocab.frequency_index(split.active_user_split(_reviews(spark, d)))


def index_interactions(spark, d):
    p = _prepared(spark, d)
    for part, rows in (("train", p.train), ("test", p.test)):
        materialize(rows, work_dir(spark, d, f"index_interactions/{part}"), force=True)
    return p.indexed


def vocab_coverage(spark, d):
    return vocab.vocab_coverage(split.active_user_split(_reviews(spark, d)))


def meta_seen_items(spark, d):
    return catalogue.meta_seen_items(review_src.read_meta(spark, d), split.active_user_split(_reviews(spark, d)))


def item_text_clean(spark, d):
    seen = catalogue.meta_seen_items(review_src.read_meta(spark, d), split.active_user_split(_reviews(spark, d)))
    return catalogue.item_text_clean(seen)


def item_table(spark, d):
    return _prepared(spark, d, with_items=True).items


def preprocess_job(spark, d):
    return prep.preprocess_job(spark, d, work_dir(spark, d, "prepared"))


def dataset_stats(spark, d):
    return prep.dataset_stats(prep.write_prepared(spark, d, work_dir(spark, d, "prepared")))


def user_history_lists(spark, d):
    return activity.user_history_lists(_prepared(spark, d).indexed)


def delivery_refresh_job(spark, d):
    deliveries_table = read_table(spark, d, "review_deliveries")
    return refresh.delivery_refresh_job(_reviews(spark, d), deliveries_table, work_dir(spark, d, "delivery_refresh"))


# --- cold-start simulation ----------------------------------------------------

def cold_start_simulation(spark, d):
    return simulate.cold_start_simulation(_prepared(spark, d).indexed)


def simulation_counts(spark, d):
    return simulate.simulation_counts(_sim(_prepared(spark, d)))


def user_cap_sample(spark, d):
    return simulate.user_cap_sample(_sim(_prepared(spark, d)), max_users=1000)


def seed_truth_overlap(spark, d):
    return simulate.seed_truth_overlap(_sim(_prepared(spark, d)))


# --- popularity ---------------------------------------------------------------

def item_popularity(spark, d):
    p = _prepared(spark, d)
    return _item_popularity(p.train, p.item_ids)


def popularity_topk(spark, d):
    p = _prepared(spark, d)
    return _popularity_topk(_item_popularity(p.train, p.item_ids))


def popularity_cold_eval(spark, d):
    p = _prepared(spark, d)
    sim = _sim(p)
    pop = _item_popularity(p.train, p.item_ids)
    lists = recommend_popular(simulate.user_levels(sim), pop, exclude=simulate.seeds(sim))
    return cold_start_metrics(lists, sim, "popularity")


# --- vectors and profiles -----------------------------------------------------

def _vectors(spark, d, p):
    return prof.item_vector_table(p.item_ids, read_table(spark, d, "text_vectors"))


def _factors(spark, d, p):
    return prof.item_factor_table(p.item_ids, read_table(spark, d, "item_factors"))


def item_vector_table(spark, d):
    p = _prepared(spark, d)
    return materialize(_vectors(spark, d, p), work_dir(spark, d, "item_vector_table"), force=True)


def item_factor_table(spark, d):
    p = _prepared(spark, d)
    return _factors(spark, d, p)


def user_mean_profile(spark, d):
    p = _prepared(spark, d)
    return prof.user_mean_profile(p.train, _vectors(spark, d, p))


def weighted_seed_profile(spark, d):
    p = _prepared(spark, d)
    return prof.weighted_seed_profile(simulate.new_seeds(_sim(p)), _vectors(spark, d, p), K_LEVELS)


def user_mean_factor(spark, d):
    p = _prepared(spark, d)
    return prof.user_mean_factor(p.train, _factors(spark, d, p))


def mean_seed_factor(spark, d):
    p = _prepared(spark, d)
    return prof.mean_seed_factor(simulate.new_seeds(_sim(p)), _factors(spark, d, p), K_LEVELS)


def foldin_gram(spark, d):
    p = _prepared(spark, d)
    return prof.foldin_gram(simulate.new_seeds(_sim(p)), _factors(spark, d, p), levels=K_LEVELS)


def fold_in_user(spark, d):
    p = _prepared(spark, d)
    return prof.fold_in_user(foldin_gram(spark, d))


# --- text-similarity recommender ---------------------------------------------

def _content(spark, d):
    p = _prepared(spark, d)
    state = content_plan.build_state(p.train, p.item_ids, read_table(spark, d, "text_vectors"))
    return p, state


def content_model_build(spark, d):
    p = _prepared(spark, d)
    _, described = content_plan.content_model_build(spark, d, p.train, p.item_ids,
                                                    work_dir(spark, d, "content_state"))
    return described


def content_cold_topk(spark, d):
    p, state = _content(spark, d)
    return content_plan.content_cold_topk(_sim(p), state)


def content_cold_eval(spark, d):
    p, state = _content(spark, d)
    sim = _sim(p)
    return content_plan.content_cold_eval(sim, content_plan.content_cold_topk(sim, state))


def content_user_metrics(spark, d):
    p, state = _content(spark, d)
    sim = _sim(p)
    return content_plan.content_user_metrics(sim, content_plan.content_cold_topk(sim, state))


def content_known_user_topk(spark, d):
    p, state = _content(spark, d)
    return content_plan.content_known_user_topk(p.train, state)


def content_holdout_eval(spark, d):
    p, state = _content(spark, d)
    return content_plan.content_holdout_eval(p.test, content_plan.content_known_user_topk(p.train, state))


# --- latent factor recommenders ------------------------------------------------

def als_cold_topk(spark, d):
    p = _prepared(spark, d)
    return factor_plan.als_cold_topk(_sim(p), _factors(spark, d, p), _item_popularity(p.train, p.item_ids))


def als_cold_eval(spark, d):
    p = _prepared(spark, d)
    sim = _sim(p)
    lists = factor_plan.als_cold_topk(sim, _factors(spark, d, p), _item_popularity(p.train, p.item_ids))
    return factor_plan.als_cold_eval(sim, lists)


def evaluation_job(spark, d):
    return eval_plan.evaluation_job(spark, d, work_dir(spark, d, "evaluation"))


def _als_model(spark, d, p):
    return als_ops.als_fit(p.train, model_dir=posixpath.join(work_dir(spark, d, "als_fit"), "model"))


def als_fit(spark, d):
    p = _prepared(spark, d)
    model = _als_model(spark, d, p)
    return als_ops.factor_rows(model)


def als_predict(spark, d):
    p = _prepared(spark, d)
    return als_ops.als_predict(_als_model(spark, d, p), p.test)


def als_rating_eval(spark, d):
    p = _prepared(spark, d)
    return als_ops.als_rating_eval(_als_model(spark, d, p), p.test)


def als_warm_ranking_eval(spark, d):
    p = _prepared(spark, d)
    return als_ops.als_warm_ranking_eval(_als_model(spark, d, p), p.test)


def als_factor_export(spark, d):
    p = _prepared(spark, d)
    exported = als_ops.als_factor_export(_als_model(spark, d, p), p.users, p.item_ids)
    return materialize(exported, work_dir(spark, d, "als_factor_export"), force=True)


def ratio_sweep(spark, d):
    return factor_plan.ratio_sweep(spark, _reviews(spark, d))


def ratio_sweep_item_mean(spark, d):
    return sweep.item_mean_sweep(split.active_user_split(_reviews(spark, d)))


def factor_model_tuning(spark, d):
    p = _prepared(spark, d)
    return tuning.tune_factor_model(p.train, p.test, posixpath.join(work_dir(spark, d, "factor_model_tuning"), "model"))


# --- hybrid two-tower recommender ---------------------------------------------

def twotower_examples(spark, d):
    p = _prepared(spark, d)
    n_items = p.item_ids.count()
    return tt.twotower_examples(p.train, n_items, epoch=0)


def _twotower(spark, d):
    p = _prepared(spark, d)
    # fitting, encoding and placing users each read both tables
    factors = reliable_checkpoint(_factors(spark, d, p))
    vectors = reliable_checkpoint(_vectors(spark, d, p))
    model = tt.fit(p.train, factors, vectors, model_dir=work_dir(spark, d, "twotower_model"))
    return p, factors, vectors, model


def twotower_item_repr(spark, d):
    _, factors, vectors, model = _twotower(spark, d)
    return tt.twotower_item_repr(model, factors, vectors, work_dir(spark, d, "twotower_item_repr"))


def twotower_cold_topk(spark, d):
    p, factors, vectors, model = _twotower(spark, d)
    reprs = tt.twotower_item_repr(model, factors, vectors)
    return tt.twotower_cold_topk(_sim(p), model, factors, reprs, _item_popularity(p.train, p.item_ids))


def twotower_cold_eval(spark, d):
    p, factors, vectors, model = _twotower(spark, d)
    sim = _sim(p)
    reprs = tt.twotower_item_repr(model, factors, vectors)
    lists = tt.twotower_cold_topk(sim, model, factors, reprs, _item_popularity(p.train, p.item_ids))
    return tt.twotower_cold_eval(sim, lists)


# --- people and books outside the benchmark --------------------------------------

def _newcomers(spark, d, p):
    return new.newcomers(deliveries.good_deliveries(read_table(spark, d, "review_deliveries")), p.item_ids)


def seed_recommendations(spark, d):
    p = _prepared(spark, d)
    people, pop = _newcomers(spark, d, p), reliable_checkpoint(_item_popularity(p.train, p.item_ids))
    lists = new.factor_lists(people, _factors(spark, d, p), pop).withColumn("model", F.lit("als")).unionByName(
        new.text_lists(people, _vectors(spark, d, p), pop).withColumn("model", F.lit("semantic")))
    return lists.select("user_id", "model", "rank", "parent_asin", "score")


def twotower_seed_recommendations(spark, d):
    p, factors, vectors, model = _twotower(spark, d)
    reprs = tt.twotower_item_repr(model, factors, vectors)
    return new.tower_lists(_newcomers(spark, d, p), model, factors, reprs, _item_popularity(p.train, p.item_ids))


def new_book_topk(spark, d):
    p = _prepared(spark, d)
    profiles = reliable_checkpoint(prof.user_mean_profile(p.train, _vectors(spark, d, p)).join(p.users, "user_idx"))
    lists = content_plan.new_book_topk(profiles, read_table(spark, d, "text_vectors"), _reviews(spark, d))
    return lists.select("user_id", "rank", "parent_asin", "score")


def catalogue_text_topk(spark, d):
    p = _prepared(spark, d)
    return content_plan.catalogue_text_topk(p.train, p.users, review_src.read_meta(spark, d))


def item_text_encode(spark, d):
    p = _prepared(spark, d, with_items=True)
    return materialize(item_text_vectors(p.items, p.item_ids), work_dir(spark, d, "item_text_encode"))


# --- whole benchmarks -------------------------------------------------------------

def _all_lists(spark, d):
    """The cold-start lists of the three models, with the simulation, popularity and book vectors."""
    p, factors, vectors, model = _twotower(spark, d)
    sim, pop = _sim(p), reliable_checkpoint(_item_popularity(p.train, p.item_ids))
    state = content_plan.build_state(p.train, p.item_ids, read_table(spark, d, "text_vectors"))
    return {
        "als": factor_plan.als_cold_topk(sim, factors, pop),
        "semantic": content_plan.content_cold_topk(sim, state),
        "dropoutnet": tt.twotower_cold_topk(sim, model, factors, tt.twotower_item_repr(model, factors, vectors), pop),
    }, sim, pop, vectors


def own_recommender_eval(spark, d):
    p = _prepared(spark, d)
    pop = reliable_checkpoint(_item_popularity(p.train, p.item_ids))
    return own.evaluate_recommender(own.also_reviewed, "also_reviewed", _sim(p), p.train, pop)


def paired_model_comparison(spark, d):
    lists, sim, _, _ = _all_lists(spark, d)
    return comparison.paired_comparison(lists, sim)


def recommendation_audit(spark, d):
    lists, _, pop, vectors = _all_lists(spark, d)
    return audit.recommendation_audit(lists, pop, vectors)


def holdout_benchmark(spark, d):
    return comparison.holdout_benchmark(spark, d, work_dir(spark, d, "holdout_benchmark"))


def cold_start_benchmark(spark, d):
    return bench_plan.cold_start_benchmark(spark, d, work_dir(spark, d, "benchmark"))

