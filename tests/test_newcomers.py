"""Lists for people and books outside the benchmark, delivered reviews, paired comparison, and the two-tower fit's laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from coldrank.plans.content import catalogue_text_topk, new_book_topk

TS = dt.datetime(2024, 5, 1)
BOOKS = ["B000000001", "B000000002", "B000000003", "B000000004"]
VECTORS = np.array([[1.0, 0.0], [0.8, 0.6], [0.0, 1.0], [0.0, 0.0]])


@pytest.fixture(scope="module")
def shop(spark):
    """Four made-up books with their popularity and two-dimensional vectors."""
    ids = spark.createDataFrame([(b, i) for i, b in enumerate(BOOKS)], "parent_asin string, item_idx int")
    vectors = spark.createDataFrame([(i, v.tolist(), float(np.linalg.norm(v)), True) for i, v in enumerate(VECTORS)],
                                    "item_idx int, embedding array<double>, norm double, has_vector boolean")
    pop = spark.createDataFrame([(0, 1), (1, 5), (2, 5), (3, 2)], "item_idx int, pop bigint")
    return ids, vectors, pop


def test_new_books_are_those_without_any_review(spark):
    profiles = spark.createDataFrame([("ann", 0, [1.0, 0.0]), ("bob", 1, [0.0, 0.0])], "user_id string, user_idx int, profile array<double>")
    vectors = spark.createDataFrame(list(zip(BOOKS, VECTORS.tolist())), "parent_asin string, embedding array<float>")
    reviews = spark.createDataFrame([(BOOKS[0],), (BOOKS[0],), (BOOKS[3] + " ",)], "parent_asin string")
    rows = sorted((r.user_id, r["rank"], r.parent_asin, round(r.score, 6)) for r in new_book_topk(profiles, vectors, reviews, 2).collect())
    assert rows == [("ann", 1, BOOKS[1], 0.8), ("ann", 2, BOOKS[2], 0.0), ("bob", 1, BOOKS[1], 0.0), ("bob", 2, BOOKS[2], 0.0)]
    everything = vectors.select("parent_asin")
    assert new_book_topk(profiles, vectors, everything, 2).count() == 0


def test_catalogue_lists_by_text(spark):
    """Made-up catalogue: readers of sea books get sea books, also ones without reviews, and none they have read."""
    words = {"sea": "ship storm sailor harbour wave", "bread": "flour oven crust yeast dough"}
    meta = [(f"{kind}{i}", f"{words[kind]} {kind} {i % 4}", None) for kind in words for i in range(16)]
    meta = spark.createDataFrame([*meta, meta[0], ("none", None, None), ("dots", "...", None)], "parent_asin string, title string, description array<string>")
    read = [(0, "sea0"), (0, "sea0"), (0, "sea1"), (1, "bread3"), (2, "none"), (2, "unknown"), (3, "sea2"), (3, "dots")]
    train = spark.createDataFrame(read, "user_idx int, parent_asin string")
    users = spark.createDataFrame([(f"u{i}", i) for i in range(5)], "user_id string, user_idx int")
    lists = {}
    for r in catalogue_text_topk(train, users, meta).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.parent_asin, round(r.score, 6)))
    assert set(lists) == {"u0", "u1", "u3"} and all(len(set(found)) == 10 for found in lists.values())
    for user, kind, seen in (("u0", "sea", {"sea0", "sea1"}), ("u1", "bread", {"bread3"}), ("u3", "sea", {"sea2"})):
        books = [book for book, _ in lists[user]]
        assert all(book.startswith(kind) for book in books) and not seen & set(books)
        assert lists[user] == sorted(lists[user], key=lambda found: (-found[1], found[0]))
