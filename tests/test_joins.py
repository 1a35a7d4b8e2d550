"""Salted joins: the same rows as a plain join, with hot keys spread over several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldrank.operators.joins import hot_key_salts, salted_join
from coldrank.operators.vocab import index_interactions


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple(str(v) for v in r))


@pytest.fixture(scope="module")
def sides(spark):
    # Key "a" holds most rows; repeated rows, a null key and keys on one side only.
    big = spark.createDataFrame(
        [("a", i % 7) for i in range(300)] + [("b", 1), ("b", 1), (None, 2), ("c", 3), ("c", 3), ("e", 5)],
        "k string, v int",
    )
    small = spark.createDataFrame([("a", 10), ("b", 20), ("b", 21), (None, 30), ("d", 40)], "k string, w int")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, sides, how):
    big, small = sides
    got = salted_join(big, small, ["k"], how, hot_rows=10, bucket_rows=25)
    assert got.columns == big.join(small, ["k"], how).columns
    assert _rows(got) == _rows(big.join(small, ["k"], how))


def test_hot_key_gets_salts(spark, sides):
    big, _ = sides
    hot = {r["k"]: r["_nsalt"] for r in hot_key_salts(big, ["k"], hot_rows=10, bucket_rows=25).collect()}
    assert hot == {"a": 12}


def test_hot_key_rows_reach_several_partitions(spark, sides):
    big, small = sides
    # A shuffle join with every shuffle partition kept, as on large tables.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(big, small, ["k"], hot_rows=10, bucket_rows=25)
        parts = joined.filter(F.col("k") == "a").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert parts > 1


def test_salted_join_rejects_other_join_types(spark, sides):
    big, small = sides
    with pytest.raises(ValueError):
        salted_join(big, small, ["k"], "full")


def test_index_interactions_with_hot_user_and_book(spark):
    # Made-up ids: one reviewer and one book hold most rows.
    rows = [("train", "u1", f"b{i % 40}", 4.0) for i in range(200)] + \
           [("train", f"u{i % 30 + 2}", "b0", 5.0) for i in range(200)] + \
           [("test", "u1", "b0", None), ("test", "u9", "zz", 3.0), ("train", None, "b1", 2.0)]
    split_rows = spark.createDataFrame(rows, "split string, user_id string, parent_asin string, rating double")
    users = spark.createDataFrame([(f"u{i}", i) for i in range(1, 32)], "user_id string, user_idx int")
    items = spark.createDataFrame([(f"b{i}", i) for i in range(40)], "parent_asin string, item_idx int")
    spark.conf.set("coldrank.hotGroupRows", "50")
    spark.conf.set("coldrank.bucketRows", "20")
    try:
        got = index_interactions(split_rows, users, items)
        want = split_rows.join(users, "user_id").join(items, "parent_asin").select(*got.columns)
        assert _rows(got) == _rows(want)
    finally:
        spark.conf.unset("coldrank.hotGroupRows")
        spark.conf.unset("coldrank.bucketRows")
