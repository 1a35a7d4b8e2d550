"""Bring delivered reviews into the processed train and test tables without renumbering anything.

Models are fitted on dense indexes, so a refresh must keep every user and book number and leave every
row where it was. refresh() therefore only adds: each call writes one more version folder with the new
train and test rows, the new entries of the two maps and the delivery ids it has taken in. The tables are
the union of all versions, and a refresh costs what the new reviews cost, not a rewrite of the history.

Rows that cannot be used yet wait in the newest version: reviews of people who are not active so far, and
test rows of books without an index. They come in once later deliveries allow it.

A version counts when its manifest is written, which happens last; one that was cut short is written anew.
Deliveries taken in before are skipped, so a refresh can be repeated safely.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.config import MIN_USER_REVIEWS, SEED, TEST_PCT
from coldrank.functions.keys import md5_key
from coldrank.operators.joins import salted_join
from coldrank.operators.ranking import dense_index, rank_by_hash
from coldrank.operators.split import active_user_split, split_label
from coldrank.operators.vocab import PREPARED_CTES, item_map, user_map, vocab_index
from coldrank.session import reliable_checkpoint
from coldrank.sources.store import finished, materialize, run_stage
from coldrank.streaming.deliveries import good_deliveries

ROW = ["user_id", "parent_asin", "rating"]
INDEXED = [*ROW, "user_idx", "item_idx"]


def _versions(spark: SparkSession, state_dir: str) -> list[str]:
    """The folders of all finished versions, oldest first."""
    found: list[str] = []
    while finished(spark, path := posixpath.join(state_dir, f"version-{len(found)}")):
        found.append(path)
    return found


def _all(spark: SparkSession, versions: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*[posixpath.join(v, table) for v in versions])


def _write(folder: str, rows: DataFrame, vocab: DataFrame, known: DataFrame | None, applied: DataFrame) -> None:
    """Write a version: rows (ROW and split, null for people who are not active) with the new map entries in vocab.

    known holds the map entries of earlier versions.
    """
    every = vocab if known is None else known.unionByName(vocab)
    indexed = salted_join(salted_join(rows, user_map(every), ["user_id"], "left"), item_map(every), ["parent_asin"], "left")
    indexed = reliable_checkpoint(indexed.select("split", *INDEXED))
    ready = F.col("split").isNotNull() & F.col("user_idx").isNotNull() & F.col("item_idx").isNotNull()
    for part in ("train", "test"):
        materialize(indexed.filter(ready & (F.col("split") == part)).select(*INDEXED), posixpath.join(folder, part), force=True)
    materialize(indexed.filter(~ready).select("split", *ROW), posixpath.join(folder, "waiting"), force=True)
    materialize(vocab, posixpath.join(folder, "maps"), force=True)
    materialize(applied.select("delivery_id"), posixpath.join(folder, "applied"), force=True)


def start(reviews: DataFrame, state_dir: str) -> None:
    """Write the first version from the reviews processed so far, unless there is one."""
    spark = reviews.sparkSession
    if _versions(spark, state_dir):
        return
    folder = posixpath.join(state_dir, "version-0")

    def build() -> None:
        everyone = active_user_split(reviews, min_reviews=1)
        rows = reliable_checkpoint(everyone.select(*ROW, F.when(F.col("cnt") >= MIN_USER_REVIEWS, F.col("split")).alias("split")))
        _write(folder, rows, vocab_index(rows), None, spark.createDataFrame([], "delivery_id bigint"))

    run_stage(spark, folder, "processed reviews", build)


def added_vocab(rows: DataFrame, known: DataFrame) -> DataFrame:
    """(kind, id, idx): ids of training rows that known lacks, numbered on from its last index in ascending id order."""
    train = rows.filter("split = 'train'")
    ids = train.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).unionByName(
        train.select(F.lit("item").alias("kind"), F.col("parent_asin").alias("id"))
    ).distinct().join(known, ["kind", "id"], "left_anti")
    placed = dense_index(ids, ["kind", "id"], "_pos")
    # a row for each kind
    starts = placed.groupBy("kind").agg(F.min("_pos").alias("_start"))
    starts = starts.join(known.groupBy("kind").agg((F.max("idx") + 1).alias("_next")), "kind", "left")
    idx = F.col("_pos") - F.col("_start") + F.coalesce("_next", F.lit(0))
    return placed.join(F.broadcast(starts), "kind").select("kind", "id", idx.cast("int").alias("idx"))


def refresh(deliveries: DataFrame, state_dir: str, pct: int = TEST_PCT, min_reviews: int = MIN_USER_REVIEWS) -> bool:
    """Take in the good reviews of deliveries that earlier calls have not; returns whether there were any.

    A person's new rows are split among themselves, as a first split would do. A person is active with min_reviews
    rows, old and new ones together.
    """
    spark = deliveries.sparkSession
    versions = _versions(spark, state_dir)
    if not versions:
        raise ValueError(f"{state_dir} holds no processed reviews; call start() first")
    good = good_deliveries(deliveries)
    fresh = reliable_checkpoint(good.join(_all(spark, versions, "applied"), "delivery_id", "left_anti"))
    if fresh.isEmpty():
        return False
    folder = posixpath.join(state_dir, f"version-{len(versions)}")

    def build() -> None:
        known, waiting = _all(spark, versions, "maps"), _all(spark, versions[-1:], "waiting")
        # all rows of a person who was not active wait, so theirs are counted here; active ones are in the map
        unsplit = waiting.filter("split IS NULL").select(*ROW).unionByName(fresh.select(*ROW))
        hashed = unsplit.withColumn("_h", md5_key(SEED, F.col("user_id"), F.col("parent_asin")))
        ranked = rank_by_hash(hashed, ["user_id"], "_h", ["rating"]).drop("_h")
        ranked = salted_join(ranked, user_map(known), ["user_id"], "left")
        active = F.col("user_idx").isNotNull() | (F.col("cnt") >= min_reviews)
        rows = ranked.select("user_id", "parent_asin", "rating", F.when(active, split_label(pct=pct)).alias("split"))
        rows = reliable_checkpoint(rows.unionByName(waiting.filter("split IS NOT NULL").select(*ROW, "split")))
        _write(folder, rows, added_vocab(rows, known), known, fresh)

    return run_stage(spark, folder, "deliveries", build)


def refreshed_tables(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """All train and test rows (split, ids, rating, indexes), and the maps (kind, id, idx)."""
    versions = _versions(spark, state_dir)
    parts = [_all(spark, versions, part).select(F.lit(part).alias("split"), *INDEXED) for part in ("train", "test")]
    return parts[0].unionByName(parts[1]), _all(spark, versions, "maps")


def delivery_refresh_job(reviews: DataFrame, deliveries: DataFrame, state_dir: str) -> DataFrame:
    """The train and test rows after the deliveries have been taken in."""
    start(reviews, state_dir)
    refresh(deliveries, state_dir)
    return refreshed_tables(reviews.sparkSession, state_dir)[0]


# The same tables in SQL over the raw reviews and deliveries.
DELIVERY_REFRESH_SQL = f"""
WITH {PREPARED_CTES},
good AS (
  SELECT DISTINCT delivery_id, user_id, parent_asin, rating FROM review_deliveries
  WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating) AND regexp_full_match(parent_asin, '[0-9A-Z]{{10}}')),
pool AS (
  SELECT user_id, parent_asin, rating FROM book_reviews WHERE user_id NOT IN (SELECT user_id FROM split)
  UNION ALL SELECT user_id, parent_asin, rating FROM good),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY md5('42|' || user_id || '|' || parent_asin), rating ASC NULLS FIRST) AS rnk
  FROM pool),
added AS (
  SELECT user_id, parent_asin, rating, CASE WHEN rnk <= (n * 20) // 100 THEN 'test' ELSE 'train' END AS split
  FROM ranked WHERE n >= 14 OR user_id IN (SELECT user_id FROM split)),
every AS (SELECT user_id, parent_asin, rating, split FROM split UNION ALL SELECT user_id, parent_asin, rating, split FROM added),
more_users AS (
  SELECT user_id, (SELECT count(*) FROM users) + row_number() OVER (ORDER BY user_id) - 1 AS user_idx
  FROM (SELECT DISTINCT user_id FROM added WHERE split = 'train' AND user_id NOT IN (SELECT user_id FROM users)) u),
more_items AS (
  SELECT parent_asin, (SELECT count(*) FROM items) + row_number() OVER (ORDER BY parent_asin) - 1 AS item_idx
  FROM (SELECT DISTINCT parent_asin FROM added WHERE split = 'train' AND parent_asin NOT IN (SELECT parent_asin FROM items)) i)
SELECT split, user_id, parent_asin, rating, CAST(user_idx AS INTEGER) AS user_idx, CAST(item_idx AS INTEGER) AS item_idx
FROM every
JOIN (SELECT * FROM users UNION ALL SELECT * FROM more_users) u USING (user_id)
JOIN (SELECT * FROM items UNION ALL SELECT * FROM more_items) i USING (parent_asin)
"""
