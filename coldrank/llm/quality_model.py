"""Score the quality of texts with a kernel model over document statistics.

statistics() turns a text into eleven numbers. Random Fourier features of the
standardised numbers approximate a Gaussian kernel, so that a linear model in
them is a smooth non-linear model of the statistics. Its ridge weights come from
normal equations that each partition sums over its own rows. Isotonic regression
on rows that took no part in that fit turns the raw score into a probability.

The fit takes at most about `max_rows` labelled rows, chosen by a hash of their
ids; scoring takes every text whole. Null and empty texts have the statistics of
a text without words and are scored like others. Without labels every score is
0.5; a repeated id takes the mean of its labels.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import held_out, read_table
from coldrank.session import reliable_checkpoint

MAX_ROWS = 100_000
FEATURES = 128
WIDTH = 2.5  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3
BINS = 1_000
FIT_PARTITIONS = 16
THRESHOLD = 0.7

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "symbols", "punctuation", "non_ascii", "distinct_words",
    "line_words", "distinct_lines", "compression",
)
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#*$%&|<>=+~^\\_{}[]@"
_PUNCTUATION = b".,;:!?\"'()-"
_HIGH = bytes(range(128, 256))


def statistics(text: str | None) -> list[float]:
    """The numbers named in STATISTICS; shares are of the text's bytes, words or lines."""
    data = (text or "").encode("utf-8", "replace")
    size = max(len(data), 1)
    words = data.split()
    n = max(len(words), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(of: bytes) -> float:
        return (len(data) - len(data.translate(None, of))) / size

    return [
        np.log1p(len(words)), len(data) / n, share(_UPPER), share(_DIGITS), share(_SYMBOLS), share(_PUNCTUATION), share(_HIGH),
        len(set(words)) / n, np.log1p(n / max(len(lines), 1)), len(set(lines)) / max(len(lines), 1),
        len(zlib.compress(data, 1)) / size if data else 1.0,
    ]


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, x) with the statistics of every row's text."""

    def run(batches):
        for batch in batches:
            x = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, x array<double>")


class Model:
    """Standardisation, random features, ridge weights and the calibration curve."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = draw.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        z = np.clip((x - self.mean) / self.deviation, -10, 10)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.curve)


def isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to totals / counts, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for total, n in zip(totals, counts, strict=True):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + size]
    return np.concatenate([np.full(int(size), total / n) for total, n, size in blocks])


def _rows(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return np.asarray(batch.column(column).flatten()).reshape(batch.num_rows, -1)


def fit(labelled: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Learn from rows (doc_id, x, label) with labels 0 and 1."""
    total = labelled.count()
    if total == 0:
        return Model(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.filter(draw < min(1.0, max_rows / total)).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    # the sample's numbers are few: a fixed number of partitions bounds the sums that the driver adds up
    sample = reliable_checkpoint(sample.repartition(FIT_PARTITIONS))
    moments = sample.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]).first()
    if moments[0] is None:
        return Model(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = Model(np.array(moments[: len(STATISTICS)]), np.array(moments[len(STATISTICS) :]))

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.expand(_rows(batch))
                total += z.T @ np.column_stack([z, np.asarray(batch.column("label"), np.float64)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    learning = sample.filter(~F.col("calibrates")).select("x", "label")
    sums = sum(np.frombuffer(r[0]).reshape(FEATURES + 1, -1) for r in learning.mapInArrow(equations, "sums binary").collect())
    size = max(sums[-1, -2], 1.0)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * size * np.eye(FEATURES + 1) / FEATURES, sums[:, -1])

    def binned(batches):
        for batch in batches:
            if batch.num_rows:
                raw = np.clip(model.raw(_rows(batch)), -0.5, 1.5)
                yield pa.RecordBatch.from_arrays([pa.array(np.floor((raw + 0.5) * BINS / 2), pa.float64()), batch.column("label").cast(pa.float64())], ["bin", "label"])

    bins = sample.filter("calibrates").select("x", "label").mapInArrow(binned, "bin double, label double")
    bins = sorted(tuple(r) for r in bins.groupBy("bin").agg(F.sum("label"), F.count(F.lit(1))).collect())
    if bins:
        at, totals, counts = np.array(bins, np.float64).T
        model.curve = ((at + 0.5) * 2 / BINS - 0.5, isotonic(totals, counts))
    return model


def score(stats: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for rows (doc_id, x)."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_rows(batch)))], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id bigint, score double")


def with_labels(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that may be learnt from: labelled and not held out."""
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    return stats.filter(~held_out(F.col("doc_id"))).join(known, "doc_id")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of docs that score at least the threshold, unchanged; the texts are not shuffled."""
    model = fit(with_labels(reliable_checkpoint(features(docs)), labels))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.array([statistics(text.as_py()) for text in batch.column("text")])
                yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of them took no part in the fit."""
    stats = reliable_checkpoint(features(read_table(spark, data_dir, "documents")))
    model = fit(with_labels(stats, read_table(spark, data_dir, "labels")))
    return score(stats, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
