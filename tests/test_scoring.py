"""Blocked top-k scoring and the skew-safe ranking operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coldrank.functions.keys import md5_key
from coldrank.operators.ranking import dense_index, rank_by_hash
from coldrank.operators.scoring import ItemBlocks, ItemScorer, query_groups, round_half_up, top_k_scores


def brute_force(q, items, k, exclude, mode):
    out = {}
    for key, qv in q.items():
        cands = []
        for iid, iv in items.items():
            if (key, iid) in exclude:
                continue
            s = float(np.dot(qv, iv))
            if mode == "item_cosine":
                s /= np.linalg.norm(iv) + 1e-12
            elif mode == "cosine":
                s /= np.linalg.norm(qv) * np.linalg.norm(iv) + 1e-12
            cands.append((-float(round_half_up(np.array([s]))[0]), iid))
        out[key] = [iid for _, iid in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("mode", ["dot", "item_cosine", "cosine"])
@pytest.mark.parametrize("blocks", [(1000, 1000), (3, 4)])
def test_matches_brute_force(spark, mode, blocks):
    rng = np.random.default_rng(7)
    n_items, d = 37, 5
    items = {i: rng.normal(size=d).round(2) for i in range(n_items)}
    items[3] = np.zeros(d)  # a book without a vector
    items[5] = items[6].copy()  # tied scores, broken by item_idx
    q = {(k, u): rng.normal(size=d).round(2) for k in (0, 5) for u in range(11)}
    exclude = {((k, u), int(i)) for (k, u) in q for i in rng.choice(n_items, size=4, replace=False)}
    qdf = spark.createDataFrame([(k, u, v.tolist()) for (k, u), v in q.items()], "k_pct int, user_idx int, vec array<double>")
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "item_idx int, vec array<double>")
    edf = spark.createDataFrame([(k, u, i) for (k, u), i in exclude], "k_pct int, user_idx int, item_idx int")
    got = top_k_scores(qdf, idf, k=10, exclude=edf, mode=mode, query_block_rows=blocks[0], item_block_rows=blocks[1])
    lists = {}
    for r in got.orderBy("k_pct", "user_idx", "rank").collect():
        lists.setdefault((r.k_pct, r.user_idx), []).append(r.item_idx)
    assert lists == brute_force(q, items, 10, exclude, mode)


@pytest.mark.parametrize("mode", ["dot", "item_cosine", "cosine"])
def test_bounds_skip_blocks_and_lists_stay_exact(spark, mode):
    """Books in tight groups: most queries need few of the blocks, and no list changes."""
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(12, 8))
    items = {i: groups[i % 12] + rng.normal(scale=0.02, size=8) for i in range(360)}
    q = {(0, u): groups[u % 12] + rng.normal(scale=0.1, size=8) for u in range(60)} | {(0, 60): np.zeros(8)}
    exclude = {((0, u), i) for u in range(60) for i in range(u % 12, 200, 12)}
    qdf = spark.createDataFrame([(*key, v.tolist()) for key, v in q.items()], "k_pct int, user_idx int, vec array<double>")
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "item_idx int, vec array<double>")
    edf = spark.createDataFrame([(*key, i) for key, i in exclude], "k_pct int, user_idx int, item_idx int")
    got = top_k_scores(qdf, idf, k=10, exclude=edf, mode=mode, item_block_rows=30)
    lists = {}
    for r in got.orderBy("k_pct", "user_idx", "rank").collect():
        lists.setdefault((r.k_pct, r.user_idx), []).append(r.item_idx)
    assert lists == brute_force(q, items, 10, exclude, mode)

    blocks = ItemBlocks(idf.withColumnRenamed("vec", "_vec"), 360, 30, mode)
    n = len(blocks.radii)
    found = top_k_scores(qdf, idf, k=10, mode=mode).filter("rank = 10").select("k_pct", "user_idx", F.col("score").alias("_least"))
    later = blocks.visits(qdf.withColumnRenamed("vec", "_vec").join(found, ["k_pct", "user_idx"]).filter("user_idx < 60"), ["k_pct", "user_idx"])
    assert n >= 12 and later.count() < 60 * (n - 1) / 3


@pytest.mark.parametrize("mode", ["dot", "item_cosine", "cosine"])
def test_few_items_are_scored_exactly(mode):
    """Items that single precision cannot tell apart keep their order, also among excluded and equal ones."""
    rng = np.random.default_rng(5)
    items, q = rng.normal(size=(3000, 16)), rng.normal(size=(40, 16))
    items[7] = q[4] = 0.0
    items[1000:1400] = items[999] * (1 + 1e-6 * np.arange(400)[:, None])
    items[2000:2050] = items[1999]
    ids = rng.permutation(3000).astype(np.int32)
    gone = rng.integers(0, 40, 900), rng.integers(0, 3000, 900)
    scorer = ItemScorer(items, ids, 10, mode)
    rows, cols, scores = scorer.best(q, *gone)
    assert scorer.rough is not None and len(rows) == 400
    excluded = {(r, int(ids[c])) for r, c in zip(*gone, strict=True)}
    got = {r: ids[cols[rows == r]].tolist() for r in range(40)}
    assert got == brute_force(dict(enumerate(q)), dict(zip(ids.tolist(), items, strict=True)), 10, excluded, mode)


def test_queries_with_one_best_block_are_dealt_into_groups(spark):
    visits = spark.range(1000).select(F.when(F.col("id") < 990, 3).otherwise(1).cast("int").alias("_home"), F.lit(3).alias("_ib"))
    groups = {r["_home"]: (r["_first"], r["_parts"]) for r in query_groups(visits, 100, 10, 20).collect()}
    assert groups[3][1] == 10 and groups[1][1] == 1
    assert sorted(first for first, _ in groups.values())[0] == 0 and groups[1][0] not in range(groups[3][0], groups[3][0] + 10)


def test_short_catalogue_returns_fewer(spark):
    qdf = spark.createDataFrame([(0, 1, [1.0])], "k_pct int, user_idx int, vec array<double>")
    idf = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "item_idx int, vec array<double>")
    edf = spark.createDataFrame([(0, 1, 2)], "k_pct int, user_idx int, item_idx int")
    got = [(r.rank, r.item_idx) for r in top_k_scores(qdf, idf, k=10, exclude=edf).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 0)]


def _plain_rank(df, group, hash_col, tie):
    w = Window.partitionBy(group).orderBy(F.col(hash_col), F.col(tie).asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(w)).withColumn("cnt", F.count(F.lit(1)).over(Window.partitionBy(group)))


def test_rank_by_hash_hot_groups_match_plain_window(spark):
    # made-up rows: one group holds most rows, with repeated rows and null ties
    rows = [("hot", f"i{i % 300}", float(i % 5) if i % 7 else None) for i in range(3000)]
    rows += [(f"u{j}", f"i{j}", 1.0) for j in range(50)]
    df = spark.createDataFrame(rows, "g string, item string, r double").withColumn("h", md5_key(42, F.col("g"), F.col("item")))
    want = sorted(map(tuple, _plain_rank(df, "g", "h", "r").select("g", "item", "r", "rank", "cnt").collect()),
                  key=lambda t: (t[0], t[3]))
    got = rank_by_hash(df, ["g"], "h", ["r"], hot_rows=100, bucket_rows=40)
    got = sorted(map(tuple, got.select("g", "item", "r", "rank", "cnt").collect()), key=lambda t: (t[0], t[3]))
    assert [(a[0], a[3], a[4]) for a in got] == [(a[0], a[3], a[4]) for a in want]
    assert sorted(got, key=lambda t: (t[0], t[3], str(t[2]))) == sorted(want, key=lambda t: (t[0], t[3], str(t[2])))


def test_rank_by_hash_independent_of_partitioning(spark):
    rows = [(f"u{j % 13}", f"i{j}", float(j % 5)) for j in range(500)]
    df = spark.createDataFrame(rows, "g string, item string, r double").withColumn("h", md5_key(42, F.col("g"), F.col("item")))
    a = rank_by_hash(df.repartition(1), ["g"], "h", ["r"]).select("g", "item", "rank").collect()
    b = rank_by_hash(df.repartition(7, "item"), ["g"], "h", ["r"], hot_rows=10, bucket_rows=5).select("g", "item", "rank").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_dense_index(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(997)], "id string").repartition(5)
    got = {r.id: r.idx for r in dense_index(ids, [F.col("id").asc()]).collect()}
    assert got == {f"id{i:04d}": i for i in range(997)}
