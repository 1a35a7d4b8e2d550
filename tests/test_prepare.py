"""Preparation, simulation and popularity operators against their SQL forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coldrank.operators import popularity as P
from coldrank.operators import simulate as SM
from coldrank.operators import split as S
from coldrank.operators import vocab as V
from coldrank.plans.preprocess import prepare
from conftest import assert_same_rows, data_root, duck

DATA = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA)
def prepared(request, spark):
    d = os.path.join(data_root(), request.param)
    p = prepare(spark, d, with_items=False)
    sim = SM.simulate(p.indexed).persist()
    return d, p, sim


def test_split(prepared):
    d, p, _ = prepared
    assert_same_rows(p.split, S.ACTIVE_USER_SPLIT_SQL, duck(d))


def test_split_laws(prepared):
    _, p, _ = prepared
    per_user = p.split.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("t"),
        F.max("cnt").alias("cnt"), F.countDistinct("rank").alias("ranks"),
    ).collect()
    for r in per_user:
        assert r["n"] == r["cnt"] >= 14
        assert r["t"] == r["cnt"] // 5
        assert r["ranks"] == r["n"]


def test_vocab(prepared):
    d, p, _ = prepared
    assert_same_rows(p.vocab, V.VOCAB_INDEX_SQL, duck(d))


def test_frequency_index(prepared):
    d, p, _ = prepared
    assert_same_rows(V.frequency_index(p.split), V.FREQUENCY_INDEX_SQL, duck(d))


def test_index_interactions(prepared):
    d, p, _ = prepared
    assert_same_rows(p.indexed, V.INDEX_INTERACTIONS_SQL, duck(d))


def test_vocab_coverage(prepared):
    d, p, _ = prepared
    assert_same_rows(V.vocab_coverage(p.split), V.VOCAB_COVERAGE_SQL, duck(d))


def test_simulation(prepared):
    d, _, sim = prepared
    assert_same_rows(sim.select(*SM.SIM_COLUMNS), SM.COLD_START_SIMULATION_SQL, duck(d))


def test_simulation_laws(prepared):
    _, _, sim = prepared
    seeds = {}
    for r in sim.filter("is_seed").select("k_pct", "user_idx", "perm_rank").collect():
        seeds.setdefault((r["user_idx"], r["k_pct"]), set()).add(r["perm_rank"])
    levels = sorted({k for _, k in seeds})
    for (u, k), s in seeds.items():
        assert k > 0
        for higher in levels:
            if higher > k:
                assert s <= seeds.get((u, higher), set())
    bad = sim.filter(F.col("is_seed") == F.col("is_gt")).count()
    assert bad == 0


def test_simulation_counts(prepared):
    d, _, sim = prepared
    assert_same_rows(SM.simulation_counts(sim), SM.SIMULATION_COUNTS_SQL, duck(d))


def test_seed_truth_overlap(prepared):
    d, _, sim = prepared
    assert_same_rows(SM.seed_truth_overlap(sim), SM.SEED_TRUTH_OVERLAP_SQL, duck(d))


def test_user_cap_sample(prepared):
    d, _, sim = prepared
    assert_same_rows(SM.user_cap_sample(sim), SM.USER_CAP_SAMPLE_SQL, duck(d))


def test_user_cap_sample_distributed_path(prepared):
    _, _, sim = prepared
    small = SM.user_cap_sample(sim, max_users=7)
    big = SM.user_cap_sample(sim, max_users=SM.CAP_LIMIT_MAX + 1)
    n_users = sim.select("user_idx").distinct().count()
    assert big.count() == 8 * n_users
    assert small.select("user_idx").distinct().count() == min(7, n_users)


def test_popularity(prepared):
    d, p, _ = prepared
    pop = P.item_popularity(p.train, p.item_ids)
    assert_same_rows(pop, P.ITEM_POPULARITY_SQL, duck(d))
    assert_same_rows(P.popularity_topk(pop), P.POPULARITY_TOPK_SQL, duck(d))


def test_popularity_deep_users_path(prepared):
    """Users deeper than the broadcast head join the full order; lists are the same."""
    _, p, sim = prepared
    pop = P.item_popularity(p.train, p.item_ids)
    order = P.popularity_order(pop)
    users, ex = SM.user_levels(sim), SM.seeds(sim)
    a = P.popularity_lists(users, order, 10, exclude=ex)
    b = P.popularity_lists(users, order, 10, exclude=ex, head_positions=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_popularity_lists_brute_force(spark):
    """A user whose seeds are the most popular books reaches past many blocks; ties order by item."""
    pops = [(i, (40 - i) // 2) for i in range(40)]
    pop = spark.createDataFrame(pops, "item_idx int, pop long")
    seeds = {(5, 1): list(range(25)), (5, 2): [0, 3, 7], (5, 3): []}
    users = spark.createDataFrame([(k, u, len(s)) for (k, u), s in seeds.items()], "k_pct int, user_idx int, n_seed long")
    ex = spark.createDataFrame([(k, u, i) for (k, u), s in seeds.items() for i in s],
                               "k_pct int, user_idx int, item_idx int")
    order = sorted(pops, key=lambda r: (-r[1], r[0]))
    want = []
    for (k, u), s in seeds.items():
        kept = [r for r in order if r[0] not in s][:10]
        want += [(k, u, rank + 1, i, float(p)) for rank, (i, p) in enumerate(kept)]
    for head in (4, 7, 1000):
        got = P.popularity_lists(users, P.popularity_order(pop), 10, exclude=ex, head_positions=head)
        assert sorted(map(tuple, got.collect())) == sorted(want)
