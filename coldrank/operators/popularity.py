"""Popularity: training review counts per book, and popularity lists per user.

A user's popularity list skips that user's seed books, so it reaches at most
n_seed positions deeper than k. Each (level, user) expands only those
k + n_seed positions of the global popularity order, instead of scoring every
book for every user. The first positions are shared by all users (a join key
every user hits), so they come from a broadcast of the order's head, whose
size is a fixed parameter; only users with more seeds than the head covers
join the full order, by blocks of positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldrank.config import TOP_K
from coldrank.operators.ranking import dense_index
from coldrank.operators.simulate import COLD_START_CTES
from coldrank.operators.vocab import PREPARED_CTES

# Positions of the popularity order broadcast to every task.
HEAD_POSITIONS = 20_000

LIST_COLUMNS = ("k_pct", "user_idx", "rank", "item_idx", "score")


def item_popularity(train: DataFrame, items: DataFrame) -> DataFrame:
    """(item_idx, pop): training rows per indexed book, zero for books without any.

    train holds indexed rows (item_idx); items is the item map (item_idx).
    """
    counts = train.groupBy("item_idx").agg(F.count(F.lit(1)).alias("pop"))
    every = items.select("item_idx").distinct()
    return every.join(counts, "item_idx", "left").select(
        F.col("item_idx").cast("int").alias("item_idx"), F.coalesce(F.col("pop"), F.lit(0)).cast("long").alias("pop")
    )


def popularity_topk(pop: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, item_idx, score): the k most reviewed books, ties by item_idx.

    orderBy + limit plans as a distributed top-k (each task keeps k rows).
    """
    top = pop.orderBy(F.col("pop").desc(), F.col("item_idx").asc()).limit(int(k))
    w = Window.orderBy(F.col("pop").desc(), F.col("item_idx").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "item_idx", F.col("pop").cast("double").alias("score")
    )


def popularity_order(pop: DataFrame) -> DataFrame:
    """(prank, item_idx, pop): every book's 1-based position by pop desc, item_idx asc."""
    ordered = dense_index(pop, [F.col("pop").desc(), F.col("item_idx").asc()], idx_col="_i")
    return ordered.select((F.col("_i") + 1).cast("int").alias("prank"), "item_idx", "pop")


def popularity_head(pop: DataFrame, n: int) -> DataFrame:
    """(prank, item_idx, pop) of the n most popular books: a distributed top-n, then n rows numbered."""
    top = pop.orderBy(F.col("pop").desc(), F.col("item_idx").asc()).limit(int(n))
    w = Window.orderBy(F.col("pop").desc(), F.col("item_idx").asc())
    return top.select(F.row_number().over(w).cast("int").alias("prank"), "item_idx", "pop")


def recommend_popular(users: DataFrame, pop: DataFrame, k: int = TOP_K, exclude: DataFrame | None = None,
                      head_positions: int = HEAD_POSITIONS) -> DataFrame:
    """Popularity lists for (k_pct, user_idx, n_seed) rows, reading only as deep as needed.

    When no user needs more than head_positions positions (k plus their seeds),
    only that head of the popularity order is built (a top-n, no full sort);
    otherwise the whole order is numbered with a distributed sort.
    """
    deepest = int(k)
    if exclude is not None:
        deepest += int(users.agg(F.max("n_seed")).first()[0] or 0)
    if deepest <= head_positions:
        return popularity_lists(users, popularity_head(pop, deepest), k, exclude, head_positions, any_deep=False)
    return popularity_lists(users, popularity_order(pop), k, exclude, head_positions)


def popularity_lists(
    users: DataFrame,
    order: DataFrame,
    k: int = TOP_K,
    exclude: DataFrame | None = None,
    head_positions: int = HEAD_POSITIONS,
    any_deep: bool = True,
) -> DataFrame:
    """Top-k popularity list of every (k_pct, user_idx) without its excluded books.

    users: (k_pct, user_idx, n_seed); order: popularity_order; exclude:
    (k_pct, user_idx, item_idx) pairs never recommended (the seeds).
    Returns (k_pct, user_idx, rank, item_idx, score = pop).

    A user needing at most head_positions positions expands them one by one
    against the broadcast head. A deeper user (one with very many seeds) asks
    for blocks of head_positions positions instead: the order is joined on
    the block number, so that user's candidates are spread over the tasks that
    hold the blocks, each block keeps its best k after the exclusion, and the
    final ranking of the user sees at most k rows per block. any_deep=False
    states that no user needs more than head_positions positions, and leaves
    the block path out of the plan.
    """
    block = int(head_positions)
    depth = F.lit(int(k)) + (F.col("n_seed") if exclude is not None else F.lit(0))
    base = users.select("k_pct", "user_idx", depth.cast("long").alias("_depth"))
    shallow = base.filter(F.col("_depth") <= block).withColumn(
        "prank", F.explode(F.sequence(F.lit(1), F.col("_depth").cast("int")))
    ).join(F.broadcast(order.filter(F.col("prank") <= block)), "prank").withColumn("_blk", F.lit(-1).cast("long"))
    cands = shallow
    if any_deep:
        blocks = base.filter(F.col("_depth") > block).withColumn(
            "_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_depth") - 1) / F.lit(block)).cast("long")))
        )
        numbered = order.withColumn("_blk", F.floor((F.col("prank") - 1) / F.lit(block)).cast("long"))
        cands = cands.unionByName(blocks.join(numbered, "_blk").filter(F.col("prank") <= F.col("_depth")))
    cands = cands.drop("_depth")
    if exclude is not None:
        cands = cands.join(exclude.select("k_pct", "user_idx", "item_idx"), ["k_pct", "user_idx", "item_idx"], "left_anti")
    if any_deep:
        by_block = Window.partitionBy("k_pct", "user_idx", "_blk").orderBy("prank")
        deep_best = cands.filter(F.col("_blk") >= 0).withColumn("_r", F.row_number().over(by_block)).filter(
            F.col("_r") <= k).drop("_r")
        cands = cands.filter(F.col("_blk") < 0).unionByName(deep_best)
    w = Window.partitionBy("k_pct", "user_idx").orderBy("prank")
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "k_pct", "user_idx", F.col("rank").cast("int").alias("rank"), "item_idx", F.col("pop").cast("double").alias("score")
    )


# SQL forms over the raw review table.
ITEM_POPULARITY_SQL = f"""
WITH {PREPARED_CTES}
SELECT i.item_idx, CAST(count(t.item_idx) AS BIGINT) AS pop
FROM items i LEFT JOIN (SELECT item_idx FROM indexed WHERE split = 'train') t USING (item_idx)
GROUP BY i.item_idx
"""

POPULARITY_TOPK_SQL = f"""
WITH pop AS ({ITEM_POPULARITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY pop DESC, item_idx) AS INTEGER) AS rank, item_idx, CAST(pop AS DOUBLE) AS score
FROM pop QUALIFY rank <= 10
"""

# Metric tail shared by the cold-start evaluations: needs `sim` and `recs` (k_pct, user_idx, item_idx, rank).
COLD_METRICS_TAIL = """
rel AS (SELECT DISTINCT k_pct, user_idx, item_idx FROM sim WHERE is_gt AND rating >= 4),
nr AS (SELECT k_pct, user_idx, count(*) AS n_rel FROM rel GROUP BY 1, 2),
h AS (SELECT r.k_pct, r.user_idx, count(*) AS hits, sum(1 / log2(r.rank + 1)) AS dcg
      FROM recs r JOIN rel USING (k_pct, user_idx, item_idx) GROUP BY 1, 2),
idc AS (SELECT r AS n, sum(1 / log2(r + 1)) OVER (ORDER BY r) AS idcg FROM range(1, 11) t(r)),
pu AS (SELECT nr.k_pct, nr.user_idx, nr.n_rel, coalesce(h.hits, 0) AS hits,
              coalesce(h.hits, 0) / nr.n_rel AS recall, coalesce(h.dcg, 0) / idc.idcg AS ndcg
       FROM nr LEFT JOIN h USING (k_pct, user_idx) JOIN idc ON idc.n = least(nr.n_rel, 10)),
pl AS (SELECT k_pct, avg(recall) AS recall, avg(ndcg) AS ndcg, count(*) AS n_users FROM pu GROUP BY 1)
"""

# Popularity and its order, over the `indexed` and `items` expressions of PREPARED_CTES.
POPULARITY_ORDER_CTES = """
pop AS (
  SELECT i.item_idx, count(t.item_idx) AS pop FROM items i
  LEFT JOIN (SELECT item_idx FROM indexed WHERE split = 'train') t USING (item_idx) GROUP BY i.item_idx),
porder AS (SELECT item_idx, pop, row_number() OVER (ORDER BY pop DESC, item_idx) AS prank FROM pop)
"""

POPULARITY_COLD_EVAL_SQL = f"""
WITH {COLD_START_CTES}, {POPULARITY_ORDER_CTES},
ul AS (SELECT k_pct, user_idx, sum(CAST(is_seed AS INTEGER)) AS n_seed FROM sim GROUP BY 1, 2),
seedset AS (SELECT DISTINCT k_pct, user_idx, item_idx FROM sim WHERE is_seed),
cand AS (SELECT ul.k_pct, ul.user_idx, p.item_idx, p.prank FROM ul JOIN porder p ON p.prank <= 10 + ul.n_seed
         WHERE NOT EXISTS (SELECT 1 FROM seedset s WHERE s.k_pct = ul.k_pct AND s.user_idx = ul.user_idx
                                                 AND s.item_idx = p.item_idx)),
recs AS (SELECT k_pct, user_idx, item_idx, row_number() OVER (PARTITION BY k_pct, user_idx ORDER BY prank) AS rank
         FROM cand QUALIFY rank <= 10),
{COLD_METRICS_TAIL}
SELECT 'popularity' AS model, CAST(l.k_pct AS INTEGER) AS k_pct, coalesce(recall, 0.0) AS recall,
       coalesce(ndcg, 0.0) AS ndcg, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users
FROM levels l LEFT JOIN pl USING (k_pct)
"""
