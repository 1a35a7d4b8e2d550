"""Hand-computed cases of the metric, vector, fold-in and text operators, and degenerate inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldrank.functions.text import clean_description, item_text
from coldrank.operators.profiles import fold_in_user, foldin_gram, weighted_seed_profile
from coldrank.operators.simulate import simulate
from coldrank.session import HOT_GROUP_ROWS_KEY


def test_seed_counts_for_thirteen_rows(spark):
    # one made-up user with 13 test rows, all rated, so it is evaluated
    rows = [("test", "AUSER", f"B00000000{i:01d}" if i < 10 else f"B0000000{i:02d}", 5.0, 0, i) for i in range(13)]
    indexed = spark.createDataFrame(rows, "split string, user_id string, parent_asin string, rating double, user_idx int, item_idx int")
    got = {r.k_pct: r.s for r in simulate(indexed).groupBy("k_pct").agg(F.sum(F.col("is_seed").cast("int")).alias("s")).collect()}
    assert [got[k] for k in (0, 5, 10, 20, 30, 50, 75, 90)] == [0, 0, 1, 2, 3, 6, 9, 11]


def _factors(spark, rows):
    return spark.createDataFrame(rows, "item_idx int, features array<double>")


def test_fold_in_one_dimension(spark):
    seeds = spark.createDataFrame([(5, 1, 0, 5.0)], "k_pct int, user_idx int, item_idx int, rating double")
    gram = foldin_gram(seeds, _factors(spark, [(0, [2.0])]))
    g = gram.first()
    assert math.isclose(g.gram[0], 804.01) and math.isclose(g.rhs[0], 402.0)
    x = fold_in_user(gram).first().vec
    assert math.isclose(x[0], 0.499994, abs_tol=1e-6)


def test_fold_in_two_dimensions(spark):
    seeds = spark.createDataFrame([(5, 1, 0, 5.0), (5, 1, 1, 1.0)], "k_pct int, user_idx int, item_idx int, rating double")
    gram = foldin_gram(seeds, _factors(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0])]))
    g = gram.first()
    assert np.allclose(g.gram, [242.01, 41.0, 41.0, 41.01]) and np.allclose(g.rhs, [242.0, 41.0])
    x = fold_in_user(gram).first().vec
    assert np.allclose(x, [0.99995, 0.00005], atol=1e-6)


def test_fold_in_null_rating_and_repeats(spark):
    seeds = spark.createDataFrame([(5, 1, 0, None), (5, 1, 0, None)], "k_pct int, user_idx int, item_idx int, rating double")
    g = foldin_gram(seeds, _factors(spark, [(0, [1.0])])).first()
    assert math.isclose(g.gram[0], 2.01) and math.isclose(g.rhs[0], 2.0)


def test_fold_in_sums_over_batches_and_tasks(spark):
    # user 1 has a third of the rows: it ends up in several batches, and with a low limit in several tasks
    rng = np.random.default_rng(4)
    y = rng.normal(size=(7, 3))
    rows = [(0, 1 if i % 3 == 0 else i, int(rng.integers(7)), float(rng.integers(1, 6))) for i in range(120)]
    seeds = spark.createDataFrame(rows, "k_pct int, user_idx int, item_idx int, rating double")
    factors = _factors(spark, [(i, v.tolist()) for i, v in enumerate(y)])
    expected = {}
    for _, user, item, rating in rows:
        expected[user] = expected.get(user, 0.01 * np.eye(3)) + (1 + 40 * rating) * np.outer(y[item], y[item])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for limit in ("1000", "10"):
            spark.conf.set(HOT_GROUP_ROWS_KEY, limit)
            got = {r.user_idx: r.gram for r in foldin_gram(seeds, factors).collect()}
            assert got.keys() == expected.keys()
            assert all(np.allclose(got[u], expected[u].ravel()) for u in expected)
    finally:
        spark.conf.unset(HOT_GROUP_ROWS_KEY)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_weighted_profile(spark):
    seeds = spark.createDataFrame([(5, 1, 0, 5.0), (5, 1, 1, 2.0)], "k_pct int, user_idx int, item_idx int, rating double")
    vec = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "item_idx int, embedding array<double>")
    p = weighted_seed_profile(seeds, vec).first().profile
    assert np.allclose(p, [0.928477, 0.371391], atol=1e-6)


def test_weighted_profile_zero_stays_zero(spark):
    seeds = spark.createDataFrame([(5, 1, 0, None)], "k_pct int, user_idx int, item_idx int, rating double")
    vec = spark.createDataFrame([(0, [0.0, 0.0])], "item_idx int, embedding array<double>")
    assert weighted_seed_profile(seeds, vec).first().profile == [0.0, 0.0]


# Made-up catalogue texts exercising the cleaning rules.
@pytest.mark.parametrize("paragraphs,expected", [
    (None, ""),
    (["x", None, "y"], "x y"),
    (["Review  About the Author  A fine\tbook"], "A fine book"),
    (["Product Description\nGreat read", "Praise for the author"], "Great read the author"),
    (["Reviewer notes"], "Reviewer notes"),
    (["  spaced   out  "], "spaced out"),
])
def test_clean_description(spark, paragraphs, expected):
    df = spark.createDataFrame([(paragraphs,)], "description array<string>")
    assert df.select(clean_description("description").alias("t")).first().t == expected


def test_clean_description_keeps_500_characters(spark):
    df = spark.createDataFrame([(["é" * 600],)], "description array<string>")
    assert len(df.select(clean_description("description").alias("t")).first().t) == 500


def test_item_text_null_title(spark):
    df = spark.createDataFrame([(None, ["Review"]), ("Title", None)], "title string, description array<string>")
    got = [r.t for r in df.select(item_text().alias("t")).collect()]
    assert got == ["", "Title"]
