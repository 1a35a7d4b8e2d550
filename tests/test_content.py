"""Text-similarity recommender, vector tables and activity operators against their SQL forms."""

from __future__ import annotations

import os

import pytest

from coldrank.operators import activity
from coldrank.operators import simulate as SM
from coldrank.operators.profiles import weighted_seed_profile
from coldrank.plans import content as C
from coldrank.plans.preprocess import prepare
from coldrank.sources.reviews import read_reviews
from coldrank.sources.tables import read_table
from conftest import assert_same_rows, data_root, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark):
    d = os.path.join(data_root(), request.param)
    p = prepare(spark, d, with_items=False)
    sim = SM.simulate(p.indexed).persist()
    state = C.build_state(p.train, p.item_ids, read_table(spark, d, "text_vectors"))
    state = C.ContentState(state.vectors.persist(), state.profiles.persist(), state.pop.persist())
    lists = C.content_cold_topk(sim, state).persist()
    known = C.content_known_user_topk(p.train, state).persist()
    return d, p, sim, state, lists, known


def test_item_vector_table(built):
    d, _, _, state, _, _ = built
    assert_same_rows(state.vectors, C.ITEM_VECTOR_TABLE_SQL, duck(d))


def test_user_mean_profile(built):
    d, _, _, state, _, _ = built
    assert_same_rows(state.profiles, C.USER_MEAN_PROFILE_SQL, duck(d))


def test_weighted_seed_profile(built):
    d, _, sim, state, _, _ = built
    assert_same_rows(weighted_seed_profile(SM.seeds(sim), state.vectors), C.WEIGHTED_SEED_PROFILE_SQL, duck(d))


def test_content_cold_topk(built):
    d, _, _, _, lists, _ = built
    assert_same_rows(lists, C.CONTENT_COLD_TOPK_SQL, duck(d))


def test_no_seed_in_its_list(built):
    _, _, sim, _, lists, _ = built
    clash = lists.join(SM.seeds(sim), ["k_pct", "user_idx", "item_idx"]).count()
    assert clash == 0


def test_content_cold_eval(built):
    d, _, sim, _, lists, _ = built
    assert_same_rows(C.content_cold_eval(sim, lists), C.CONTENT_COLD_EVAL_SQL, duck(d))


def test_content_user_metrics(built):
    d, _, sim, _, lists, _ = built
    assert_same_rows(C.content_user_metrics(sim, lists), C.CONTENT_USER_METRICS_SQL, duck(d))


def test_content_known_user_topk(built):
    d, _, _, _, _, known = built
    assert_same_rows(known, C.CONTENT_KNOWN_USER_TOPK_SQL, duck(d))


def test_content_holdout_eval(built):
    d, p, _, _, _, known = built
    assert_same_rows(C.content_holdout_eval(p.test, known), C.CONTENT_HOLDOUT_EVAL_SQL, duck(d))


def test_user_history_lists(built, spark):
    d, p, _, _, _, _ = built
    assert_same_rows(activity.user_history_lists(p.indexed), activity.USER_HISTORY_LISTS_SQL, duck(d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity(spark, folder):
    d = os.path.join(data_root(), folder)
    reviews = read_reviews(spark, d)
    con = duck(d)
    assert_same_rows(activity.user_activity(reviews), activity.USER_ACTIVITY_SQL, con)
    assert_same_rows(activity.activity_overview(reviews), activity.ACTIVITY_OVERVIEW_SQL, con)
    assert_same_rows(activity.activity_percentiles(reviews), activity.ACTIVITY_PERCENTILES_SQL, con)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_percentiles_approx_rank_error(spark, folder):
    d = os.path.join(data_root(), folder)
    reviews = read_reviews(spark, d)
    counts = sorted(r.n_reviews for r in activity.user_activity(reviews).collect())
    m = len(counts)
    for r in activity.activity_percentiles_approx(reviews).collect():
        ranks = [i for i, c in enumerate(counts) if c == r.value]
        assert ranks, "value must be a count some user has"
        lo, hi = (r.p - 0.001) * m - 1, (r.p + 0.001) * m + 1
        assert any(lo <= i <= hi for i in ranks)


def test_content_state_round_trip(spark, sf01, scratch_dir):
    p = prepare(spark, sf01, with_items=False)
    sim = SM.simulate(p.indexed)
    state, described = C.content_model_build(spark, sf01, p.train, p.item_ids, scratch_dir)
    row = described.first()
    assert row.n_items == p.item_ids.count() and row.dim == 64 and row.n_pop == row.n_items
    stored, _ = C.content_model_build(spark, sf01, p.train, p.item_ids, scratch_dir)
    fresh = C.build_state(p.train, p.item_ids, read_table(spark, sf01, "text_vectors"))
    a = sorted(map(tuple, C.content_cold_topk(sim, stored).select("k_pct", "user_idx", "rank", "item_idx").collect()))
    b = sorted(map(tuple, C.content_cold_topk(sim, fresh).select("k_pct", "user_idx", "rank", "item_idx").collect()))
    assert a == b
