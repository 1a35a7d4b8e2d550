"""Mine hard negatives: rows of another label that score almost as high as a positive.

Components become whole numbers, so every score is exact. Candidates are packed
before they are multiplied (Kronecker substitution): their components are raised
until none is negative, and those of several candidates stand in separate fields of
one wide number. One multiplication by a component of the anchor then serves all of
them, and the fields of the sum are the scores of the raised vectors, from which the
exact ones follow. The wide numbers are held in doubles, which are exact up to 2^53
and multiply fast as matrices; components too large for that use unbounded integers.

Anchors and candidates are cut into blocks of bounded size, and one task multiplies
one block of each. Positives are searched for among rows of the anchor's label only,
so the second pass over all rows already knows which scores it has to look for.

Results for odd rows: a row with a null id, label or vector, or with a null or
non-finite component, takes no part, nor does one whose scores could exceed a long;
a shorter vector counts as filled up with zeros; rows that share an id are never
each other's positives or negatives; repeated rows each count, as anchors too. An anchor
without another row of its label, or a positive without a negative in range, gives
no row. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldrank.llm.common import read_table
from coldrank.session import checked_broadcast, reliable_checkpoint

SCALE = 256
POSITIVES = NEGATIVES = 5
# A negative scores at least this percentage of its positive, and at most as much.
LEAST_PERCENT = 80
# Rows of one task: anchors wait in memory, candidates are multiplied with a few anchors at a time.
ANCHOR_ROWS, CANDIDATE_ROWS, CHUNK_SCORES = 1 << 15, 1 << 13, 1 << 21
# The whole numbers that a double holds exactly.
EXACT_BITS = 53
LONGEST = float(1 << 31)


def whole(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """floor(SCALE * x) of every component, one row a vector, filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    flat = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class Packed:
    """Candidates as wide numbers, to be multiplied by anchors whose components are `lowest` or more."""

    def __init__(self, candidates: np.ndarray, lowest: float, highest: float):
        self.n, self.width = candidates.shape
        self.raise_by = -min(lowest, 0.0)
        top = int(max(highest, 0.0) + self.raise_by)
        self.bits = max((self.width * top * top).bit_length(), 1)
        self.exact = self.bits <= EXACT_BITS
        self.fields = max(EXACT_BITS // self.bits, 1)
        raised = self._raised(candidates)
        self.sums = raised.sum(axis=1)
        groups = -(-self.n // self.fields)
        padded = np.zeros((groups * self.fields, self.width), raised.dtype)
        padded[: self.n] = raised
        by_field = padded.reshape(groups, self.fields, self.width)
        self.wide = sum(by_field[:, f] * (1 << (f * self.bits)) for f in range(self.fields)).T

    def _raised(self, rows: np.ndarray) -> np.ndarray:
        rows = rows + self.raise_by
        return rows if self.exact else np.vectorize(int, otypes=[object])(rows)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The exact inner products of anchors (rows) and candidates (columns)."""
        anchors = self._raised(anchors)
        left = anchors @ self.wide
        out = np.empty((len(anchors), left.shape[1], self.fields), left.dtype)
        for f in range(self.fields - 1, 0, -1):
            unit = 1 << (f * self.bits)
            out[:, :, f] = np.floor(left * (1.0 / unit))
            left = left - out[:, :, f] * unit
        out[:, :, 0] = left
        out = out.reshape(len(anchors), -1)[:, : self.n]
        # (a + r)(c + r) summed over the components, less what the raise r added
        by = self.raise_by if self.exact else int(self.raise_by)
        out = out - by * anchors.sum(axis=1)[:, None] - by * (self.sums - self.width * by)[None, :]
        return out.astype(np.int64)


def first_of_rows(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Where the n best entries of each row stand: highest score first, ties by smaller id."""
    order = np.lexsort((ids, -scores, rows))
    by_row = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(by_row, by_row) < n]


def _pairs(left: pa.Table, right: pa.Table, pick):
    """pick(anchor numbers, scores, candidate ids, labels) for a few anchors at a time, joined into one table."""
    left, right = left.combine_chunks(), right.combine_chunks()
    width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (left, right))
    anchors, candidates = (whole(t.column("vector"), width) for t in (left, right))
    both = [anchors, candidates] if width else [np.zeros((1, 1))]
    packed = Packed(candidates, min(x.min() for x in both), max(x.max() for x in both))
    ids = right.column("id").to_numpy()
    step = max(CHUNK_SCORES // len(ids), 1)
    found = []
    for start in range(0, len(anchors), step):
        at = np.arange(start, min(start + step, len(anchors)))
        found.append(pick(at, packed.scores(anchors[at]), ids))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _positives(n: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "id", "score")})
        anchors, names = left.column("row").to_numpy(), left.column("id").to_numpy()

        def pick(at, scores, ids):
            other = names[at][:, None] != ids
            if len(ids) > n:
                masked = np.where(other, scores, np.iinfo(np.int64).min)
                other &= scores >= np.partition(masked, len(ids) - n, axis=1)[:, len(ids) - n, None]
            rows, columns = np.nonzero(other)
            best = first_of_rows(rows, scores[rows, columns], ids[columns], n)
            rows, columns = rows[best], columns[best]
            return anchors[at][rows], ids[columns], scores[rows, columns]

        return pa.table(dict(zip(("anchor", "id", "score"), _pairs(left, right, pick), strict=True)))

    return run


def _negatives(n: int, percent: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "place", "id", "score")})
        anchors = left.column("row").to_numpy()
        names, labels = left.column("id").to_numpy(), left.column("label").to_numpy()
        others = right.column("label").to_numpy()
        known = left.column("positive_scores").combine_chunks()
        lengths = known.value_lengths().to_numpy()
        # positives stand in falling order; anchors with fewer repeat their last one, which is skipped below
        first = np.cumsum(lengths) - lengths
        width = lengths.max()
        bounds = known.flatten().to_numpy()[first[:, None] + np.minimum(np.arange(width), lengths[:, None] - 1)]
        # the smallest whole score of at least `percent` of the positive's, without leaving the range of a long
        floors = bounds - (bounds // 100 * (100 - percent) + bounds % 100 * (100 - percent) // 100)

        def pick(at, scores, ids):
            near = (scores <= bounds[at, :1]) & (scores >= floors[at].min(axis=1)[:, None])
            near &= (labels[at][:, None] != others) & (names[at][:, None] != ids)
            rows, columns = np.nonzero(near)
            values, out = scores[rows, columns], []
            for place in range(width):
                fits = np.flatnonzero((values <= bounds[at[rows], place]) & (values >= floors[at[rows], place]) & (place < lengths[at[rows]]))
                best = fits[first_of_rows(rows[fits], values[fits], ids[columns[fits]], n)]
                out.append((anchors[at][rows[best]], np.full(len(best), place), ids[columns[best]], values[best]))
            return [np.concatenate(x) for x in zip(*out, strict=True)]

        return pa.table(dict(zip(("anchor", "place", "id", "score"), _pairs(left, right, pick), strict=True)))

    return run


def _paired(anchors: DataFrame, rows: DataFrame, run, schema: str, by_label: bool) -> DataFrame:
    """run on every pair of an anchor block and a row block, with by_label only within one label."""
    n, m = (F.ceil(F.count(F.lit(1)) / size).cast("long") for size in (ANCHOR_ROWS, CANDIDATE_ROWS))
    if by_label:
        sizes = anchors.groupBy("label").agg(n.alias("_n")).join(rows.groupBy("label").agg(m.alias("_m")), "label")
        sizes = checked_broadcast(sizes)
        anchors, rows = anchors.join(sizes, "label"), rows.join(sizes, "label")
    else:
        n, m = F.lit(anchors.agg(n).first()[0]), F.lit(rows.agg(m).first()[0])
        anchors, rows = (t.select("*", n.alias("_n"), m.alias("_m")) for t in (anchors, rows))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in a block of its own side, once for each block of the other side."""
        table = table.withColumn(f"block{own}", F.pmod(F.xxhash64("row"), F.col(own)))
        others = F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
        return table.withColumn(f"block{other}", F.explode(others)).drop("_n", "_m")

    keys = [*(["label"] if by_label else []), "block_n", "block_m"]
    left, right = dealt(anchors, "_n", "_m"), dealt(rows, "_m", "_n")
    left = left.select([F.col(c).alias(c) for c in left.columns])  # both sides come from one table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (id, label, vector).

    is_anchor is a condition on those columns. The positives of an anchor are the rows of its label that score
    highest with it; each positive has up to `negatives` rows of other labels that score between `least_percent`
    of its own score and all of it.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x.cast("double")) * SCALE + 1, F.lit(2.0)))
    # a null or NaN component makes the sum null or NaN, which is not below the bound
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").filter("id IS NOT NULL AND label IS NOT NULL")
    rows = reliable_checkpoint(rows.filter(length < LONGEST**2).withColumn("row", F.monotonically_increasing_id()))
    anchors = rows.filter(is_anchor)
    found = _paired(anchors, rows, _positives(positives), "anchor long, id long, score long", by_label=True)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
    known = reliable_checkpoint(
        found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found")).select(
            F.col("anchor").alias("row"), F.col("found.id").alias("positive_ids"), F.col("found.score").alias("positive_scores")
        ).join(anchors, "row")
    )
    near = _paired(
        known.drop("positive_ids"), rows, _negatives(negatives, least_percent), "anchor long, place long, id long, score long", by_label=False
    )
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    place = F.col("place").cast("int") + 1
    return near.withColumnRenamed("id", "negative_id").join(known.withColumnRenamed("row", "anchor"), "anchor").select(
        F.col("id").alias("anchor_id"), F.element_at("positive_ids", place).alias("positive_id"), "rank", "negative_id",
        F.element_at("positive_scores", place).alias("positive_score"), F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; the labels of every seventh are shifted, as a source of mistakes."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
