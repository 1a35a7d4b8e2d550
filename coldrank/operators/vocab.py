"""Vocabularies of training ids and their dense indexes.

Indexes come from training rows only: a test row whose user or book never
appears in training cannot be scored by any model and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldrank.operators.joins import salted_join
from coldrank.operators.ranking import dense_index
from coldrank.operators.split import ACTIVE_USER_SPLIT_SQL
from coldrank.session import reliable_checkpoint

KINDS = (("user", "user_id"), ("item", "parent_asin"))


def _train(split_rows: DataFrame) -> DataFrame:
    return split_rows.filter(F.col("split") == "train")


def vocab_map(split_rows: DataFrame, column: str, kind: str) -> DataFrame:
    """(kind, id, idx): distinct training ids of one column, idx in ascending id order."""
    ids = _train(split_rows).select(F.col(column).alias("id")).distinct()
    indexed = dense_index(ids, [F.col("id").asc()])
    return indexed.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int").alias("idx"))


def vocab_index(split_rows: DataFrame) -> DataFrame:
    """User and item maps stacked: (kind, id, idx int).

    Both kinds are numbered in one distributed sort of (kind, id); each kind's
    indexes then start from its first position (a two-row table, broadcast).
    """
    train = _train(split_rows)
    ids = train.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).unionByName(
        train.select(F.lit("item").alias("kind"), F.col("parent_asin").alias("id"))
    ).distinct()
    indexed = dense_index(ids, [F.col("kind").asc(), F.col("id").asc()], idx_col="_pos")
    starts = F.broadcast(indexed.groupBy("kind").agg(F.min("_pos").alias("_start")))
    return indexed.join(starts, "kind").select("kind", "id", (F.col("_pos") - F.col("_start")).cast("int").alias("idx"))


def frequency_map(split_rows: DataFrame, column: str, kind: str) -> DataFrame:
    """(kind, id, idx double): ids by training row count descending, ties by id."""
    counts = _train(split_rows).groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    indexed = dense_index(counts, [F.col("_n").desc(), F.col("id").asc()])
    return indexed.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("double").alias("idx"))


def frequency_index(split_rows: DataFrame) -> DataFrame:
    """Frequency-ordered user and item maps stacked: (kind, id, idx double), in one distributed sort."""
    train = _train(split_rows)
    counts = train.groupBy(F.lit("user").alias("kind"), F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_n")
    ).unionByName(
        train.groupBy(F.lit("item").alias("kind"), F.col("parent_asin").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    )
    indexed = dense_index(counts, [F.col("kind").asc(), F.col("_n").desc(), F.col("id").asc()], idx_col="_pos")
    starts = F.broadcast(indexed.groupBy("kind").agg(F.min("_pos").alias("_start")))
    return indexed.join(starts, "kind").select(
        "kind", "id", (F.col("_pos") - F.col("_start")).cast("double").alias("idx")
    )


def user_map(vocab: DataFrame) -> DataFrame:
    """(user_id, user_idx) from the stacked map."""
    return vocab.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))


def item_map(vocab: DataFrame) -> DataFrame:
    """(parent_asin, item_idx) from the stacked map."""
    return vocab.filter(F.col("kind") == "item").select(
        F.col("id").alias("parent_asin"), F.col("idx").alias("item_idx")
    )


def index_interactions(split_rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Split rows with user_idx and item_idx; rows with an id outside the maps are dropped.

    users is (user_id, user_idx), items is (parent_asin, item_idx). Both are
    salted joins: a reviewer or book holding a large share of the rows is
    spread over several tasks instead of one.
    """
    joined = salted_join(salted_join(split_rows, users, ["user_id"]), items, ["parent_asin"])
    return joined.select("split", "user_id", "parent_asin", "rating", "user_idx", "item_idx")


def vocab_coverage(split_rows: DataFrame) -> DataFrame:
    """Per split: rows, rows whose user and book are in the training vocabulary, and the rest.

    The split rows feed the vocabularies, the hot-key counts and both joins, so
    they are checkpointed once.
    """
    split_rows = reliable_checkpoint(split_rows)
    train = _train(split_rows)
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = train.select("parent_asin").distinct().withColumn("_i", F.lit(True))
    flagged = salted_join(salted_join(split_rows, users, ["user_id"], "left"), items, ["parent_asin"], "left")
    kept = F.col("_u").isNotNull() & F.col("_i").isNotNull()
    out = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(kept, 1).otherwise(0)).cast("long").alias("n_kept"),
    )
    return out.withColumn("n_dropped", F.col("n_rows") - F.col("n_kept")).select(
        "split", "n_rows", "n_kept", "n_dropped"
    )


# SQL forms of the vocabulary operators over the raw review table.

VOCAB_INDEX_SQL = f"""
WITH split AS ({ACTIVE_USER_SPLIT_SQL}), tr AS (SELECT * FROM split WHERE split = 'train')
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id AS id FROM tr) u
UNION ALL
SELECT 'item' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT parent_asin AS id FROM tr) i
"""

FREQUENCY_INDEX_SQL = f"""
WITH split AS ({ACTIVE_USER_SPLIT_SQL}), tr AS (SELECT * FROM split WHERE split = 'train')
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY n DESC, id) - 1 AS DOUBLE) AS idx
FROM (SELECT user_id AS id, count(*) AS n FROM tr GROUP BY 1) u
UNION ALL
SELECT 'item' AS kind, id, CAST(row_number() OVER (ORDER BY n DESC, id) - 1 AS DOUBLE) AS idx
FROM (SELECT parent_asin AS id, count(*) AS n FROM tr GROUP BY 1) i
"""

# Common table expressions ending in `indexed`, the rows of index_interactions.
PREPARED_CTES = f"""
split AS ({ACTIVE_USER_SPLIT_SQL}),
users AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
          FROM (SELECT DISTINCT user_id FROM split WHERE split = 'train') u),
items AS (SELECT parent_asin, CAST(row_number() OVER (ORDER BY parent_asin) - 1 AS INTEGER) AS item_idx
          FROM (SELECT DISTINCT parent_asin FROM split WHERE split = 'train') i),
indexed AS (SELECT s.split, s.user_id, s.parent_asin, s.rating, u.user_idx, i.item_idx
            FROM split s JOIN users u USING (user_id) JOIN items i USING (parent_asin))
"""

INDEX_INTERACTIONS_SQL = f"""
WITH {PREPARED_CTES}
SELECT split, user_id, parent_asin, rating, user_idx, item_idx FROM indexed
"""

VOCAB_COVERAGE_SQL = f"""
WITH split AS ({ACTIVE_USER_SPLIT_SQL}),
u AS (SELECT DISTINCT user_id FROM split WHERE split = 'train'),
i AS (SELECT DISTINCT parent_asin FROM split WHERE split = 'train')
SELECT s.split, count(*) AS n_rows,
       CAST(sum(CASE WHEN u.user_id IS NOT NULL AND i.parent_asin IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_kept,
       CAST(count(*) - sum(CASE WHEN u.user_id IS NOT NULL AND i.parent_asin IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_dropped
FROM split s LEFT JOIN u USING (user_id) LEFT JOIN i USING (parent_asin)
GROUP BY s.split
"""
