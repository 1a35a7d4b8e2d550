"""Preparation stage: raw reviews and catalogue to processed train, test, items and maps.

prepare() declares the whole preparation lazily (the dense indexes are the only
materialised step); preprocess_job() writes every table once to a folder and
reads them back, so later stages and reruns start from the stored tables.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.config import TEST_PCT
from coldrank.operators.catalogue import ITEM_TEXT_CLEAN_SQL, item_table, item_text_clean, meta_seen_items
from coldrank.operators.split import active_user_split
from coldrank.operators.vocab import PREPARED_CTES, index_interactions, item_map, user_map, vocab_index
from coldrank.session import reliable_checkpoint
from coldrank.sources.reviews import read_meta, read_reviews
from coldrank.sources.store import exists, load, materialize

PREPARED_TABLES = ("train", "test", "items", "user_map", "item_map")


@dataclass
class Prepared:
    """The processed data set: indexed rows, the items table and the two maps."""

    indexed: DataFrame  # split, user_id, parent_asin, rating, user_idx, item_idx
    items: DataFrame  # parent_asin, text, item_idx
    users: DataFrame  # user_id, user_idx
    item_ids: DataFrame  # parent_asin, item_idx
    split: DataFrame | None = None  # active_user_split rows, when built in this run

    @property
    def train(self) -> DataFrame:
        return self.indexed.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.indexed.filter(F.col("split") == "test")

    @property
    def vocab(self) -> DataFrame:
        return self.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("user_idx").alias("idx")).unionByName(
            self.item_ids.select(F.lit("item").alias("kind"), F.col("parent_asin").alias("id"), F.col("item_idx").alias("idx"))
        )


def prepare_from_reviews(reviews: DataFrame, pct: int = TEST_PCT, split: DataFrame | None = None) -> Prepared:
    """Split, vocabularies and indexed rows of a review table (no items table).

    The split feeds both vocabularies and the index join (and the catalogue
    filter), so it is checkpointed once to the shared folder (or taken as given).
    """
    if split is None:
        split = reliable_checkpoint(active_user_split(reviews, pct=pct))
    vocab = vocab_index(split)
    users, items_map = user_map(vocab), item_map(vocab)
    indexed = reliable_checkpoint(index_interactions(split, users, items_map))
    return Prepared(indexed=indexed, items=None, users=users, item_ids=items_map, split=split)


def prepare(spark: SparkSession, data_dir: str, pct: int = TEST_PCT, with_items: bool = True,
            split: DataFrame | None = None) -> Prepared:
    """Declare the preparation over the raw tables of data_dir."""
    p = prepare_from_reviews(read_reviews(spark, data_dir), pct=pct, split=split)
    if with_items:
        p.items = item_table(item_text_clean(meta_seen_items(read_meta(spark, data_dir), p.split)), p.item_ids)
    return p


def load_prepared(spark: SparkSession, out_dir: str) -> Prepared:
    """The stored tables of preprocess_job."""
    def t(name):
        return load(spark, posixpath.join(out_dir, name))

    train = t("train").withColumn("split", F.lit("train"))
    test = t("test").withColumn("split", F.lit("test"))
    cols = ["split", "user_id", "parent_asin", "rating", "user_idx", "item_idx"]
    return Prepared(
        indexed=train.select(*cols).unionByName(test.select(*cols)),
        items=t("items"), users=t("user_map"), item_ids=t("item_map"),
    )


def prepared_exists(spark: SparkSession, out_dir: str) -> bool:
    """Whether every table of preprocess_job is stored in out_dir."""
    return all(exists(spark, posixpath.join(out_dir, n)) for n in PREPARED_TABLES)


def write_prepared(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False,
                   pct: int = TEST_PCT) -> Prepared:
    """Write the processed tables once (or replace them with force) and return them stored."""
    if force or not prepared_exists(spark, out_dir):
        split = materialize(active_user_split(read_reviews(spark, data_dir), pct=pct),
                            posixpath.join(out_dir, "split"), force=True)
        p = prepare(spark, data_dir, pct=pct, with_items=False, split=split)
        cols = ["user_id", "parent_asin", "rating", "user_idx", "item_idx"]
        materialize(p.users, posixpath.join(out_dir, "user_map"), force=True)
        materialize(p.item_ids, posixpath.join(out_dir, "item_map"), force=True)
        stored_users = load(spark, posixpath.join(out_dir, "user_map"))
        stored_items = load(spark, posixpath.join(out_dir, "item_map"))
        indexed = index_interactions(p.split, stored_users, stored_items)
        materialize(indexed.filter(F.col("split") == "train").select(*cols), posixpath.join(out_dir, "train"), force=True)
        materialize(indexed.filter(F.col("split") == "test").select(*cols), posixpath.join(out_dir, "test"), force=True)
        items = item_table(item_text_clean(meta_seen_items(read_meta(spark, data_dir), p.split)), stored_items)
        materialize(items, posixpath.join(out_dir, "items"), force=True)
    return load_prepared(spark, out_dir)


def preprocess_job(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False,
                   pct: int = TEST_PCT) -> DataFrame:
    """Run the preparation and report the sizes of the stored tables (one row)."""
    p = write_prepared(spark, data_dir, out_dir, force=force, pct=pct)
    s = _stacked(p)
    return s.agg(
        F.sum(F.when(F.col("_t") == "u", 1).otherwise(0)).cast("long").alias("n_users"),
        F.sum(F.when(F.col("_t") == "i", 1).otherwise(0)).cast("long").alias("n_items"),
        F.sum(F.when(F.col("_t") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("_t") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
        F.count_distinct(F.when(F.col("_t") == "m", F.col("_id"))).cast("long").alias("n_items_with_text"),
    )


def _stacked(p: Prepared) -> DataFrame:
    """All prepared tables as (_t, _id, _rating) rows, for one-pass size statistics."""
    def part(df, tag, id_col=None, rating=None):
        return df.select(
            F.lit(tag).alias("_t"),
            (F.col(id_col) if id_col else F.lit(None).cast("string")).alias("_id"),
            (F.col(rating) if rating else F.lit(None).cast("double")).alias("_rating"),
        )

    return (
        part(p.users, "u")
        .unionByName(part(p.item_ids, "i"))
        .unionByName(part(p.items, "m", "parent_asin"))
        .unionByName(part(p.train, "train", rating="rating"))
        .unionByName(part(p.test, "test", rating="rating"))
    )


def dataset_stats(p: Prepared) -> DataFrame:
    """One row summarising the processed data set: sizes, shares, density, activity."""
    base = _stacked(p).agg(
        F.sum(F.when(F.col("_t") == "u", 1).otherwise(0)).cast("long").alias("n_users"),
        F.sum(F.when(F.col("_t") == "i", 1).otherwise(0)).cast("long").alias("n_items"),
        F.count_distinct(F.when(F.col("_t") == "m", F.col("_id"))).cast("long").alias("n_items_with_meta"),
        F.sum(F.when(F.col("_t") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("_t") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
        F.min("_rating").alias("rating_min"),
        F.max("_rating").alias("rating_max"),
    )
    total = F.col("n_train") + F.col("n_test")
    return base.select(
        "n_users", "n_items", "n_items_with_meta", "n_train", "n_test",
        total.alias("n_total"),
        F.try_divide(F.lit(100.0) * F.col("n_train"), total).alias("train_pct"),
        F.try_divide(F.lit(100.0) * F.col("n_test"), total).alias("test_pct"),
        F.try_divide(F.lit(100.0) * total, F.col("n_users") * F.col("n_items")).alias("density_pct"),
        F.try_divide(total, "n_users").alias("per_user"),
        F.try_divide(total, "n_items").alias("per_item"),
        "rating_min", "rating_max",
    )


# SQL forms over the raw tables.
_SIZES_CTES = f"""
{PREPARED_CTES},
clean AS ({ITEM_TEXT_CLEAN_SQL}),
itab AS (SELECT c.parent_asin, c.text, i.item_idx FROM clean c JOIN items i USING (parent_asin)),
sizes AS (SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM items) AS n_items,
                 (SELECT count(*) FROM indexed WHERE split = 'train') AS n_train,
                 (SELECT count(*) FROM indexed WHERE split = 'test') AS n_test,
                 (SELECT count(DISTINCT parent_asin) FROM itab) AS n_with_text,
                 (SELECT min(rating) FROM indexed) AS rating_min, (SELECT max(rating) FROM indexed) AS rating_max)
"""

PREPROCESS_JOB_SQL = f"""
WITH {_SIZES_CTES}
SELECT n_users, n_items, n_train, n_test, n_with_text AS n_items_with_text FROM sizes
"""

DATASET_STATS_SQL = f"""
WITH {_SIZES_CTES}
SELECT n_users, n_items, n_with_text AS n_items_with_meta, n_train, n_test, n_train + n_test AS n_total,
       100.0 * n_train / (n_train + n_test) AS train_pct, 100.0 * n_test / (n_train + n_test) AS test_pct,
       100.0 * (n_train + n_test) / (n_users * n_items) AS density_pct,
       (n_train + n_test) / n_users AS per_user, (n_train + n_test) / n_items AS per_item,
       rating_min, rating_max
FROM sizes
"""
