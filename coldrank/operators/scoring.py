"""Top-k scoring of query vectors against every item vector.

A recommender scores every indexed book for every (level, user). Emitting one row per
(user, book) pair would multiply the data by the catalogue size, so the work is done as
distributed matrix products: a task multiplies a block of queries with a block of items
and keeps each query's best k.

* A catalogue that fits into one block is sent once to each query block, and every query
  travels once.
* A larger one is cut into blocks of similar items. A block has a centre and a radius, so
  no item of it can score more than the centre does, plus the radius times the query's
  length. Each query first visits the block with the highest bound; the k-th score found
  there then rules out every block whose bound is lower. Lists are exact all the same.
* Excluded (query, item) pairs go to the one block that holds the item, so a user with
  many seeds never ships a long list.

Items are ordered by score rounded to 6 decimals descending, ties by item_idx,
and excluded items are never returned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldrank.config import TOP_K
from coldrank.operators.joins import salted_join
from coldrank.session import (
    ITEM_BLOCK_DEFAULT,
    ITEM_BLOCK_KEY,
    QUERY_BLOCK_DEFAULT,
    QUERY_BLOCK_KEY,
    checked_broadcast,
    conf_int,
    reliable_checkpoint,
    ship_package,
)

MODES = ("dot", "item_cosine", "cosine")
EPS = 1e-12
# Scores held at once inside a task.
CHUNK_SCORES = 1 << 23
# Scores this close may be equal once rounded.
ROUNDING = 1e-6
# Items whose best score stands for all of them in the first look at a block.
STRIDE = 64
# Lengths between which single precision tells scores apart.
SHORT, LONG = 1e-4, 1e12
# Most clusters of items; larger ones are cut further without changing their centre.
MAX_CLUSTERS = 1024
# Items that the clusters are fitted on; any clusters give exact lists, good ones skip more.
CLUSTER_SAMPLE = 200_000


def round_half_up(x: np.ndarray, digits: int = 6) -> np.ndarray:
    """Round half away from zero, as SQL round does (numpy rounds half to even)."""
    f = 10.0 ** digits
    return np.sign(x) * np.floor(np.abs(x) * f + 0.5) / f


def block_top_k(scores: np.ndarray, items: np.ndarray, k: int):
    """Row and column positions of each row's best k by (rounded score desc, item asc); -inf never kept."""
    near = np.isfinite(scores)
    if scores.shape[1] > k:
        near &= scores >= np.partition(scores, -k, axis=1)[:, -k, None] - ROUNDING
    rows, columns = np.nonzero(near)
    order = np.lexsort((items[columns], -round_half_up(scores[rows, columns]), rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]


def _exact_scores(queries: np.ndarray, items: np.ndarray, mode: str) -> np.ndarray:
    """Scores of all queries with all items."""
    scores = queries @ items.T
    if mode == "item_cosine":
        scores /= _lengths(items) + EPS
    elif mode == "cosine":
        scores /= _lengths(queries)[:, None] * _lengths(items) + EPS
    return scores


class ItemScorer:
    """The best k of a block of items for many queries.

    Scores are first made in single precision. The best of every STRIDE items gives a score that at least k items
    reach; only items that come as near to it as the precision can tell are scored again exactly.
    """

    def __init__(self, items: np.ndarray, item_ids: np.ndarray, k: int, mode: str):
        self.items, self.item_ids, self.k, self.mode = items, item_ids, k, mode
        self.length = _lengths(items)
        self.strides = -(-len(items) // STRIDE)
        some = self.length[self.length > 0]
        self.rough = None
        if self.strides >= 2 * k and len(some) and np.isfinite(self.length).all() and some.min() > SHORT and some.max() < LONG:
            self.rough = np.zeros((self.strides * STRIDE, items.shape[1]), np.float32)
            self.rough[: len(items)] = items if mode == "dot" else items / (self.length[:, None] + EPS)
            self.longest = self.length.max() if mode == "dot" else 1.0
            self.scores = np.zeros((0, len(self.rough)), np.float32)

    def best(self, queries: np.ndarray, ex_rows: np.ndarray, ex_cols: np.ndarray):
        """Row and column positions and scores of each query's best k items; excluded pairs are left out."""
        length = _lengths(queries)
        some = length[length > 0]
        if self.rough is None or not np.isfinite(length).all() or (len(some) and not (some.min() > SHORT and some.max() < LONG)):
            scores = _exact_scores(queries, self.items, self.mode)
            scores[ex_rows, ex_cols] = -np.inf
            rows, cols = block_top_k(scores, self.item_ids, self.k)
            return rows, cols, scores[rows, cols]
        if self.mode == "cosine":
            asked, reach = queries / (length[:, None] + EPS), np.ones(len(queries))
        else:
            asked, reach = queries, length * self.longest
        if len(self.scores) < len(queries):
            self.scores = np.empty((len(queries), len(self.rough)), np.float32)
        scores = np.matmul(asked.astype(np.float32), self.rough.T, out=self.scores[: len(queries)])
        scores[:, len(self.items) :] = -np.inf
        scores[ex_rows, ex_cols] = -np.inf
        strided = scores.reshape(len(queries), STRIDE, self.strides)
        most = strided.max(axis=1)
        # twice the largest rounding error of an inner product in single precision
        error = 2 * (queries.shape[1] + 4) * np.finfo(np.float32).eps * reach
        least = np.partition(most, -self.k, axis=1)[:, -self.k] - error - 2 * ROUNDING
        rows, stride = np.nonzero((most >= least[:, None]) & (most > -np.inf))
        near = strided[rows, :, stride]
        hit, at = np.nonzero((near >= least[rows, None]) & (near > -np.inf))
        rows, cols = rows[hit], at * self.strides + stride[hit]
        exact = np.einsum("ij,ij->i", queries[rows], self.items[cols])
        if self.mode == "item_cosine":
            exact /= self.length[cols] + EPS
        elif self.mode == "cosine":
            exact /= length[rows] * self.length[cols] + EPS
        order = np.lexsort((self.item_ids[cols], -round_half_up(exact), rows))
        rows, cols, exact = rows[order], cols[order], exact[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k
        return rows[kept], cols[kept], exact[kept]


def _matrix(col: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    d = len(flat) // n if n else 0
    return flat.reshape(n, d)


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _excluded(left: pa.Table, is_query: np.ndarray, keys: list[str], item_ids: np.ndarray):
    """(query row, item column) of the excluded pairs whose query and item are both in this task."""
    _, group = np.unique(np.column_stack([left.column(c).to_numpy() for c in keys]), axis=0, return_inverse=True)
    group = group.ravel()
    row_of = np.full(len(group), -1)
    row_of[group[is_query]] = np.arange(is_query.sum())
    wanted, rows = left.column("_ex").to_numpy(zero_copy_only=False)[~is_query], row_of[group[~is_query]]
    order = np.argsort(item_ids, kind="stable")
    at = order[np.minimum(np.searchsorted(item_ids, wanted, sorter=order), len(item_ids) - 1)]
    found = (item_ids[at] == wanted) & (rows >= 0)
    return rows[found], at[found]


def _score_pair_fn(keys: list[str], k: int, mode: str):
    def score_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        is_query = left.column("_vec").is_valid().to_numpy()
        queries = left.filter(pa.array(is_query))
        nq, ni = queries.num_rows, right.num_rows
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0)]]
        if nq and ni:
            qmat, imat = _matrix(queries.column("_vec"), nq), _matrix(right.column("_vec"), ni)
            item_ids = right.column("item_idx").to_numpy()
            ex_rows, ex_cols = _excluded(left, is_query, keys, item_ids)
            scorer, step = ItemScorer(imat, item_ids, k, mode), max(CHUNK_SCORES // ni, 1)
            for start in range(0, nq, step):
                here = (ex_rows >= start) & (ex_rows < start + step)
                rows, cols, scores = scorer.best(qmat[start : start + step], ex_rows[here] - start, ex_cols[here])
                for column, values in zip(out, (start + rows, item_ids[cols], scores), strict=True):
                    column.append(values)
        rows, items, scores = (np.concatenate(column) for column in out)
        found = {c: pa.array(queries.column(c).to_numpy()[rows] if nq else np.zeros(0), pa.int32()) for c in keys}
        return pa.table(found | {"item_idx": pa.array(items, pa.int32()), "score": pa.array(scores, pa.float64())})

    return score_pair


class ItemBlocks:
    """Items dealt into blocks of similar ones, with the centre and radius of each block.

    The driver holds one centre for each block, so it sees as many vectors as there are blocks and no items.
    """

    def __init__(self, items: DataFrame, n_items: int, block_rows: int, mode: str):
        self.mode = mode
        length = F.sqrt(F.aggregate("_vec", F.lit(0.0), lambda acc, x: acc + x * x))
        # scores of both cosines are inner products with items of unit length
        point = F.col("_vec") if mode == "dot" else F.transform("_vec", lambda x: x / (length + F.lit(EPS)))
        points = items.select(array_to_vector(point).alias("features"))
        points = reliable_checkpoint(points.sample(min(1.0, CLUSTER_SAMPLE / n_items), seed=1) if n_items > CLUSTER_SAMPLE else points)
        clusters = min(math.ceil(n_items / block_rows), MAX_CLUSTERS)
        centres = np.array(KMeans(k=clusters, maxIter=5, seed=1, initMode="random").fit(points).clusterCenters())

        def nearest(batches):
            for batch in batches:
                vectors = _matrix(batch.column("_vec"), batch.num_rows)
                if mode != "dot":
                    vectors = vectors / (_lengths(vectors)[:, None] + EPS)
                far = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(axis=1)
                cluster = far.argmin(axis=1) if len(vectors) else np.zeros(0, np.int64)
                away = _lengths(vectors - centres[cluster])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32()), pa.array(away)], [*batch.schema.names, "_c", "_away"])

        near = reliable_checkpoint(items.mapInArrow(nearest, "item_idx int, _vec array<double>, _c int, _away double"))
        parts = near.groupBy("_c").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_parts"), F.max("_away").alias("_radius"))
        found = sorted(parts.collect())
        first = np.cumsum([0, *(r._parts for r in found)])
        self.centres = np.repeat(centres[[r._c for r in found]], [r._parts for r in found], axis=0)
        self.radii = np.repeat([r._radius for r in found], [r._parts for r in found])
        starts = items.sparkSession.createDataFrame([(r._c, int(at), r._parts) for r, at in zip(found, first, strict=False)], "_c int, _first int, _parts int")
        block = F.col("_first") + F.pmod(F.xxhash64("item_idx"), F.col("_parts"))
        self.items = reliable_checkpoint(near.join(F.broadcast(starts), "_c").select(block.cast("int").alias("_ib"), "item_idx", "_vec"))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and block, a score that no item of the block exceeds."""
        if self.mode == "cosine":
            queries = queries / (_lengths(queries)[:, None] + EPS)
        most = queries @ self.centres.T + _lengths(queries)[:, None] * self.radii + ROUNDING
        # very short vectors score nearer to zero than their direction tells
        return np.maximum(most, 0.0) if self.mode == "cosine" else most

    def visits(self, queries: DataFrame, keys: list[str]) -> DataFrame:
        """(keys, _vec, _home, _ib): the best block of each query, or with a column _least all others that may hold as much."""
        centres, radii, mode, later = self.centres, self.radii, self.mode, "_least" in queries.columns

        def run(batches):
            blocks = object.__new__(ItemBlocks)
            blocks.centres, blocks.radii, blocks.mode = centres, radii, mode
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    most = blocks.bounds(_matrix(part.column("_vec"), part.num_rows))
                    home = most.argmax(axis=1)
                    rows, block = np.arange(len(home)), home
                    if later:
                        may = most >= part.column("_least").to_numpy()[:, None]
                        may[rows, home] = False
                        rows, block = np.nonzero(may)
                    out = pa.Table.from_batches([part]).select([*keys, "_vec"]).take(pa.array(rows))
                    out = out.append_column("_home", pa.array(home[rows], pa.int32())).append_column("_ib", pa.array(block, pa.int32()))
                    yield from out.combine_chunks().to_batches()

        schema = ", ".join([f"{c} int" for c in keys] + ["_vec array<double>, _home int, _ib int"])
        return queries.mapInArrow(run, schema)


def _scored(left: DataFrame, exclude: DataFrame | None, right: DataFrame, keys: list[str], k: int, mode: str) -> DataFrame:
    """keys + (item_idx, score): each query's best k items in each block it visits.

    left: keys, _vec, _qb, _ib; exclude: keys, _ex, _qb, _ib; right: _ib, item_idx, _vec.
    """
    cells = checked_broadcast(left.select("_qb", "_ib").distinct())
    left = left.select("_qb", "_ib", *keys, "_vec", F.lit(None).cast("int").alias("_ex"))
    if exclude is not None:
        left = left.unionByName(exclude.select("_qb", "_ib", *keys, F.lit(None).cast("array<double>").alias("_vec"), "_ex"))
    schema = T.StructType([T.StructField(c, T.IntegerType()) for c in keys]
                          + [T.StructField("item_idx", T.IntegerType()), T.StructField("score", T.DoubleType())])
    # fresh names, as cells come from the other side
    right = right.join(cells, "_ib").select(*[F.col(c).alias(c) for c in ("_qb", "_ib", "item_idx", "_vec")])
    return left.groupBy("_qb", "_ib").cogroup(right.groupBy("_qb", "_ib")).applyInArrow(_score_pair_fn(keys, k, mode), schema)


def top_k_scores(
    queries: DataFrame,
    items: DataFrame,
    keys=("k_pct", "user_idx"),
    k: int = TOP_K,
    exclude: DataFrame | None = None,
    mode: str = "dot",
    query_vec: str = "vec",
    item_vec: str = "vec",
    query_block_rows: int | None = None,
    item_block_rows: int | None = None,
) -> DataFrame:
    """keys + (rank, item_idx, score): each query's best k items by the chosen score.

    queries: keys (integers) + query_vec; items: item_idx + item_vec;
    exclude: keys + item_idx pairs that must not be returned.
    mode 'dot' scores q . i, 'item_cosine' (q . i) / (|i| + 1e-12),
    'cosine' (q . i) / (|q| |i| + 1e-12).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = queries.sparkSession
    ship_package(spark)
    keys = list(keys)
    item_rows = item_block_rows or conf_int(spark, ITEM_BLOCK_KEY, ITEM_BLOCK_DEFAULT)

    # Both inputs are read more than once; a checkpoint in the shared folder fixes them and cuts their lineage.
    q = queries.select(*[F.col(c).cast("int").alias(c) for c in keys], F.col(query_vec).cast("array<double>").alias("_vec"))
    q = reliable_checkpoint(q.filter("_vec IS NOT NULL"))
    it = reliable_checkpoint(
        items.select(F.col("item_idx").cast("int").alias("item_idx"), F.col(item_vec).cast("array<double>").alias("_vec"))
    )
    n_q, n_i = q.count(), it.count()
    if n_q == 0 or n_i == 0:
        schema = ", ".join([f"{c} int" for c in keys] + ["rank int", "item_idx int", "score double"])
        return spark.createDataFrame([], schema)
    # large blocks copy less; smaller ones keep every core busy
    most = query_block_rows or conf_int(spark, QUERY_BLOCK_KEY, QUERY_BLOCK_DEFAULT)
    query_blocks = max(math.ceil(n_q / most), min(2 * spark.sparkContext.defaultParallelism, n_q // 512), 1)
    query_block = F.pmod(F.xxhash64(*keys), F.lit(query_blocks)).cast("int")
    ex = None if exclude is None else exclude.select(*[F.col(c).cast("int").alias(c) for c in keys], F.col("item_idx").cast("int").alias("_ex"))

    if n_i <= item_rows:
        one = F.lit(0).alias("_ib")
        partial = _scored(
            q.select("*", query_block.alias("_qb"), one), None if ex is None else ex.select("*", query_block.alias("_qb"), one),
            it.select(one, "item_idx", "_vec"), keys, int(k), mode,
        )
    else:
        partial = _scored_by_bounds(q, ItemBlocks(it, n_i, item_rows, mode), ex, keys, int(k), most, math.ceil(n_q / most))
    w = Window.partitionBy(*keys).orderBy(F.round("score", 6).desc(), F.col("item_idx").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*keys, F.col("rank").cast("int"), "item_idx", "score")


def query_groups(visits: DataFrame, most: int, query_blocks: int, item_blocks: int) -> DataFrame:
    """(_home, _first, _parts): for each best block, the groups that its queries are dealt into.

    About `most` queries of a group at most visit the same block, so that a task's memory does not grow with the queries.
    """
    cells = visits.groupBy("_home", "_ib").agg(F.count(F.lit(1)).alias("n")).groupBy("_home").agg(F.max("n").alias("n")).collect()
    parts = [max(math.ceil(r.n / most), query_blocks // item_blocks, 1) for r in cells]
    first = np.cumsum([0, *parts]).tolist()
    rows = [(r["_home"], at, n) for r, at, n in zip(cells, first, parts, strict=False)]
    return visits.sparkSession.createDataFrame(rows, "_home int, _first int, _parts int")


def _scored_by_bounds(q: DataFrame, blocks: ItemBlocks, ex: DataFrame | None, keys: list[str], k: int, most: int, query_blocks: int) -> DataFrame:
    """keys + (item_idx, score) from the blocks that can hold one of a query's best k items."""
    if ex is not None:
        # a bestseller may be excluded for a large share of all queries
        ex = reliable_checkpoint(salted_join(ex, blocks.items.select(F.col("item_idx").alias("_ex"), "_ib"), ["_ex"]))

    def visit(queries: DataFrame) -> DataFrame:
        # queries with the same best block visit much the same others; that block may be the best for most queries
        visits = reliable_checkpoint(blocks.visits(queries, keys))
        left = visits.join(F.broadcast(query_groups(visits, most, query_blocks, len(blocks.radii))), "_home")
        group = F.col("_first") + F.pmod(F.xxhash64(*keys), F.col("_parts"))
        left = left.select(*keys, "_vec", group.cast("int").alias("_qb"), "_ib")
        gone = None if ex is None else ex.join(left.select(*keys, "_qb", "_ib"), [*keys, "_ib"])
        return reliable_checkpoint(_scored(left, gone, blocks.items, keys, k, blocks.mode))

    first = visit(q)
    reached = first.groupBy(*keys).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("_least"))
    rest = q.join(reached, keys, "left").withColumn("_least", F.coalesce("_least", F.lit(float("-inf"))) - ROUNDING)
    return first.union(visit(rest))
