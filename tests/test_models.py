"""Laws of the fitted models: ALS fit quality and predictions, fold-in residuals, two-tower training."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from coldrank.operators import simulate as SM
from coldrank.operators.profiles import fold_in_user, foldin_gram, item_factor_table, item_vector_table
from coldrank.plans import catalog
from coldrank.plans import factor as FP
from coldrank.plans.content import build_state
from coldrank.plans.preprocess import prepare
from coldrank.operators.profiles import user_mean_factor
from coldrank.sources.tables import read_table


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    p = prepare(spark, sf01, with_items=False)
    return p, SM.simulate(p.indexed).persist()


def test_fold_in_residuals(spark, sf01, prepared):
    p, sim = prepared
    factors = item_factor_table(p.item_ids, read_table(spark, sf01, "item_factors"))
    joined = foldin_gram(SM.seeds(sim), factors).join(fold_in_user(foldin_gram(SM.seeds(sim), factors)), ["k_pct", "user_idx"])
    for r in joined.collect():
        d = len(r.rhs)
        g, b, x = np.array(r.gram).reshape(d, d), np.array(r.rhs), np.array(r.vec)
        assert np.max(np.abs(g @ x - b)) <= 1e-6 * max(1.0, np.max(np.abs(b)))


def test_als_cold_topk_matches_brute_force(spark, sf01, prepared):
    p, sim = prepared
    factors = item_factor_table(p.item_ids, read_table(spark, sf01, "item_factors"))
    state = build_state(p.train, p.item_ids, read_table(spark, sf01, "text_vectors"))
    lists = FP.als_cold_topk(sim, factors, state.pop)
    f = {r.item_idx: np.array(r.features) for r in factors.collect()}
    vecs = {(r.k_pct, r.user_idx): np.array(r.vec) for r in FP.fold_in_vectors(sim, factors).collect()}
    seeds = {}
    for r in SM.seeds(sim).collect():
        seeds.setdefault((r.k_pct, r.user_idx), set()).add(r.item_idx)
    got = {}
    for r in lists.orderBy("rank").collect():
        got.setdefault((r.k_pct, r.user_idx), []).append(r.item_idx)
    for key, v in list(vecs.items())[:60]:
        scored = sorted((-round(float(np.dot(f[i], v)), 6), i) for i in f if i not in seeds[key])
        assert got[key] == [i for _, i in scored[:10]]
    n_levels = sim.select("k_pct", "user_idx").distinct().count()
    assert lists.select("k_pct", "user_idx").distinct().count() == n_levels


def test_ratio_sweep_sizes_and_laws(spark, sf001):
    from coldrank.operators.split import active_user_split
    from coldrank.operators.sweep import item_mean_sweep
    from coldrank.sources.reviews import read_reviews

    reviews = read_reviews(spark, sf001)
    pcts = (20, 50)
    fitted = {r.pct: r for r in FP.ratio_sweep(spark, reviews, pcts=pcts).collect()}
    baseline = {r.pct: r for r in item_mean_sweep(active_user_split(reviews), pcts=pcts).collect()}
    assert sorted(fitted) == list(pcts)
    for pct in pcts:
        f, b = fitted[pct], baseline[pct]
        assert (f.n_train, f.n_test) == (b.n_train, b.n_test)
        assert f.mae <= f.rmse
        assert 0.0 <= f.recall <= 1.0 and 0.0 <= f.ndcg <= 1.0
    assert fitted[50].n_test > fitted[20].n_test


def test_ratio_sweep_fits_ratios_side_by_side(spark, monkeypatch):
    fit, both = FP.als_fit, threading.Barrier(2, timeout=60)

    def fit_together(train):
        both.wait()
        return fit(train)

    monkeypatch.setattr(FP, "als_fit", fit_together)
    reviews = spark.range(320).selectExpr("concat('u', id % 16) user_id", "concat('b', id div 16) parent_asin", "cast(1 + id % 5 as double) rating")
    rows = FP.ratio_sweep(spark, reviews, pcts=(20, 50)).collect()
    assert [(r.pct, r.n_train) for r in rows] == [(20, 256), (50, 160)]


def test_twotower_reads_stored_factors_and_vectors(spark, monkeypatch):
    def aligned(name):
        return lambda *_: spark.range(3).selectExpr("cast(id as int) item_idx", f"array(1D) {name}").join(spark.range(3), F.col("id") == F.col("item_idx"))

    monkeypatch.setattr(catalog, "_prepared", lambda *_: SimpleNamespace(train=None))
    monkeypatch.setattr(catalog, "_factors", aligned("features"))
    monkeypatch.setattr(catalog, "_vectors", aligned("embedding"))
    monkeypatch.setattr(catalog.tt, "fit", lambda *_, **__: None)
    _, factors, vectors, _ = catalog._twotower(spark, "unused")
    for table in (factors, vectors):
        assert table.count() == 3 and "Join" not in table._jdf.queryExecution().executedPlan().toString()
