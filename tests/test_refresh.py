"""Delivered reviews in the processed tables, tuning of the factor model, and recommenders of one's own."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coldrank.plans import catalog, refresh
from coldrank.sources.reviews import read_reviews
from coldrank.sources.tables import DELIVERY_SCHEMA, read_table
from conftest import assert_same_rows, data_root, duck, normalized_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("delivery_refresh_job", refresh.DELIVERY_REFRESH_SQL)])
def test_query_matches_sql(spark, folder, name, sql):
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(catalog, name)(spark, d), sql, duck(d))


def test_refresh_keeps_rows_and_numbers(spark, sf001, scratch_dir):
    reviews, feed = read_reviews(spark, sf001), read_table(spark, sf001, "review_deliveries")
    refresh.start(reviews, scratch_dir)
    rows, maps = refresh.refreshed_tables(spark, scratch_dir)
    before, numbers = normalized_rows(map(tuple, rows.collect())), set(map(tuple, maps.collect()))
    assert before == normalized_rows(map(tuple, catalog.index_interactions(spark, sf001).collect()))
    # in two portions that overlap, the second one sent again
    assert refresh.refresh(feed.filter("delivery_id % 3 < 2"), scratch_dir)
    assert refresh.refresh(feed.filter("delivery_id % 3 > 0"), scratch_dir)
    assert not refresh.refresh(feed.filter("delivery_id % 3 > 0"), scratch_dir)
    rows, maps = refresh.refreshed_tables(spark, scratch_dir)
    after = rows.collect()
    assert not Counter(before) - Counter(normalized_rows(map(tuple, after))) and len(after) > len(before)
    assert numbers < set(map(tuple, maps.collect()))
    sizes = maps.groupBy("kind").agg(F.count("id").alias("n"), F.count_distinct("idx").alias("d"), F.max("idx").alias("m")).collect()
    assert all(r.n == r.d == r.m + 1 for r in sizes)


def test_people_and_books_come_in_when_they_can(spark, scratch_dir):
    """Made-up reviews: ann is active, bob becomes active with his second delivery."""
    books = [f"B{i:09d}" for i in range(20)]
    rows = [("ann", b, 5.0) for b in books[:14]] + [("bob", b, 4.0) for b in books[:10]]
    refresh.start(spark.createDataFrame(rows, "user_id string, parent_asin string, rating double"), scratch_dir)
    at = dt.datetime(2024, 5, 1)

    def deliver(first, chosen):
        sent = [(first + i, "bob", b, 4.0, at) for i, b in enumerate(chosen)]
        refresh.refresh(spark.createDataFrame(sent, DELIVERY_SCHEMA), scratch_dir)
        found, _ = refresh.refreshed_tables(spark, scratch_dir)
        return {(r.user_id, r.split): r["count"] for r in found.groupBy("user_id", "split").count().collect()}

    assert not any(user == "bob" for user, _ in deliver(0, books[10:13]))
    found = deliver(10, books[13:20])
    assert found["bob", "train"] == 16 and found["ann", "train"] == 12
    with pytest.raises(ValueError, match="start"):
        refresh.refresh(spark.createDataFrame([], DELIVERY_SCHEMA), os.path.join(scratch_dir, "none"))
