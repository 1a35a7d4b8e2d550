"""Find groups of near-duplicate texts with MinHash signatures.

A text's set holds the hashes of its distinct five-word shingles. One-permutation
hashing cuts the hash range into bins and keeps the smallest hash of each; an
empty bin borrows from the first filled one in an order of its own (optimal
densification). Bands of bins put likely pairs into one bucket, and each bucket
links its members to its smallest document only, a star, so a group of n copies
makes n - 1 candidate pairs a band and not n * n / 2. Candidates are confirmed on
the full sets, and connected documents form a group.

Two members of a bucket may resemble each other but not its centre. Buckets whose
members are in different groups after the stars are therefore compared once more, in
blocks of bounded size by their whole signatures. Likely partners form families, whose
members meet again with their full sets. Each task reports for each member the one
smallest member or group that it is joined to, so neither likely pairs nor links are
ever written one by one.

Texts with equal sets are one class, so exact copies cost one row each and no pair.

Results for odd rows: a null, empty or blank text has an empty set and is linked
with nothing; a text of fewer than five words is one shingle; rows without an id
are linked with nothing and have no component; rows that share an id share what is
linked to it, and are kept or dropped together. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import SLICE_BYTES, read_table, text_bytes, text_slices
from coldrank.operators.joins import salted_join
from coldrank.session import checked_broadcast, reliable_checkpoint

SHINGLE_WORDS = 5
PERCENT = 80
# A pair at 80 % similarity misses all bands once in a million, one at 85 % once in a billion.
BAND_BINS, BANDS = 5, 36
BINS = BAND_BINS * BANDS
# Members of a bucket that one task compares with as many others.
BLOCK_ROWS = 512
# Shingles that a task counts at once when it compares full sets.
SHINGLE_COLUMNS = 4096
# Pairs whose signatures agree in fewer bins than their similarity asks for, less six standard deviations, are no candidates.
DEVIATIONS = 6.0

_MULTIPLIER = 0x9E3779B97F4A7C15
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_draw = np.random.default_rng(11)
# _ORDER[i, j]: when bin i is empty, the place of bin j in the order in which i looks for a filled one
_ORDER = np.argsort(_draw.random((BINS, BINS)), axis=1).argsort(axis=1).astype(np.int16)
_WEIGHTS = _draw.integers(1, 1 << 63, (SHINGLE_WORDS + 1, 2), np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _all_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n of base; slices of usual size share one table."""
    return _all_powers(base, max(n + 1, SLICE_BYTES + 1))[: n + 1]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text of an Arrow column, lower-cased in A to Z."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    gap = _GAP[data]
    # texts follow each other without a gap, so a word also starts and ends where a text does
    starts, ends = ~gap, ~gap
    starts[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    starts[bounds] = ~gap[bounds]
    ends[bounds - 1] = ~gap[bounds - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers = _powers(_MULTIPLIER, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    words = _mixed((sums[last] - sums[first]) * _powers(pow(_MULTIPLIER, -1, 1 << 64), len(data))[first])
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        runs += words[i : i + n] * _WEIGHTS[i, 0]
    runs = _mixed(runs)
    cuts = np.searchsorted(first, offsets)
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if stop - start >= SHINGLE_WORDS:
            yield _distinct(runs[start : stop - SHINGLE_WORDS + 1])
        elif stop > start:
            short = (words[start:stop] * _WEIGHTS[: stop - start, 1]).sum(keepdims=True) + np.uint64(stop - start)
            yield _mixed(short)
        else:
            yield words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins borrow."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.empty(BINS, bool)
    np.less(at[:-1], at[1:], out=filled[:-1])
    filled[-1] = at[-1] < len(shingles)
    bins = shingles[np.minimum(at, len(shingles) - 1)]
    if not filled.all():
        empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
        bins[empty] = bins[full[_ORDER[empty[:, None], full].argmin(axis=1)]]
    return bins


def bands(bins: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature (a row of bins), different between bands."""
    groups = bins.reshape(-1, BANDS, BAND_BINS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)
    return _mixed(total + (groups * _WEIGHTS[:BAND_BINS, 0]).sum(axis=2, dtype=np.uint64))


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, bands, one byte of each bin); null digests for empty sets."""

    def run(batches):
        for batch in text_slices(batches):
            sizes, digests, bins = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    bins.append(signature(shingles))
            bins = np.array(bins, np.uint64).reshape(-1, BINS)
            keys, sketches = iter(bands(bins).view(np.int64)), iter(_mixed(bins).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([next(keys) if n else None for n in sizes], pa.list_(pa.int64())),
                 pa.array([next(sketches).tobytes() if n else None for n in sizes], pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def connected(pairs: DataFrame) -> DataFrame:
    """(node, component) for the nodes of pairs (a, b) whose component has a smaller node, named by its smallest.

    Alternates two steps until nothing changes: link the larger neighbours of each node to its smallest one,
    then the smaller ones. The number of steps grows with the logarithm of the longest chain.
    """
    edges = pairs.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = reliable_checkpoint(smaller.union(least.select("u", F.col("m").alias("v"))).distinct())


def full_sets(reps: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents named in reps (doc_id)."""

    def run(batches):
        for batch in text_slices(batches):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    sets = docs.select(F.col("doc_id").cast("long"), "text").join(checked_broadcast(reps.distinct()), "doc_id", "left_semi")
    return reliable_checkpoint(sets.mapInArrow(run, "doc_id bigint, shingles array<bigint>"))


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose full sets are similar enough."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    both = both.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", shared.alias("n"), (F.size("x") + F.size("y")).alias("total")).filter(
        F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent
    ).select("a", "b")


def likely(bins: np.ndarray, component: np.ndarray, rows: np.ndarray, columns: np.ndarray, percent: int) -> np.ndarray:
    """Which rows and columns are in different groups but agree in enough bins of their signatures."""
    share = percent / 100
    least = int(BINS * share - DEVIATIONS * (BINS * share * (1 - share)) ** 0.5)
    found = np.empty((len(rows), len(columns)), bool)
    for i, row in enumerate(rows):
        found[i] = (bins[columns] == bins[row]).sum(axis=1) >= least
    return found & (component[rows][:, None] != component[columns])


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)


def joins(linked: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.Table:
    """(a, b): for each id of x (rows of linked) or y (columns), the smallest id a that links lead to from b, if it is another."""
    least_x, least_y, before = x, y, None
    while before is None or (least_x != before).any():
        before = least_x
        least_y = np.minimum(least_y, np.where(linked.T, least_x, np.iinfo(np.int64).max).min(axis=1))
        least_x = np.minimum(least_x, np.where(linked, least_y, np.iinfo(np.int64).max).min(axis=1))
    pairs = np.column_stack([np.concatenate([least_x, least_y]), np.concatenate([x, y])])
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the members of the two blocks of a cell stand; the same ones twice if it compares a block with itself."""
    block = cell.column("_block").to_numpy()
    return np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())


def families(members: DataFrame, percent: int) -> DataFrame:
    """(rep, family) for members with a likely partner in another group, from rows (band, rep, centre, component, sketch).

    The members outside the centre's group are compared with each other and with the rest. Both sides are cut
    into blocks, and each task compares two blocks, so no bucket has to fit into one task.
    """
    outside = F.col("component") != F.col("centre")
    sizes = members.groupBy("band").agg(F.count_if(outside).alias("_out"), F.count(F.lit(1)).alias("_all")).filter("_out > 0 AND _all > 2")
    blocks = sizes.select(
        "band", F.ceil(F.col("_out") / BLOCK_ROWS).cast("int").alias("_outer"),
        F.ceil((F.col("_all") - F.col("_out")) / BLOCK_ROWS).cast("int").alias("_inner"),
    )
    draw = F.xxhash64("rep")
    block = F.when(outside, F.pmod(draw, F.col("_outer"))).otherwise(F.col("_outer") + F.pmod(draw, F.col("_inner"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(outside, F.col("_outer") + F.col("_inner")).otherwise(F.col("_outer")) - 1))
    cells = members.join(blocks, "band").withColumn("_block", block).withColumn("_other", other).select(
        "band", F.least("_block", "_other").alias("i"), F.greatest("_block", "_other").alias("j"), "_block", "rep", "component", "sketch"
    )

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        rep, component, (rows, columns) = cell.column("rep").to_numpy(), cell.column("component").to_numpy(), _sides(cell)
        return joins(likely(_sketches(cell), component, rows, columns, percent), rep[rows], rep[columns])

    named = connected(cells.groupBy("band", "i", "j").applyInArrow(compare, "a bigint, b bigint"))
    return named.union(named.select("component", "component").distinct()).toDF("rep", "family")


def joined_groups(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of groups that links between full sets join, from rows (family, rep, component, sketch, shingles)."""
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_blocks"))
    cells = members.join(blocks, "family").withColumn("_block", F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int"))
    cells = cells.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "family", F.least("_block", "_other").alias("i"), F.greatest("_block", "_other").alias("j"), "_block", "component", "sketch", "shingles"
    )

    def confirm(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        component, sets, (rows, columns) = cell.column("component").to_numpy(), cell.column("shingles").combine_chunks(), _sides(cell)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        near = likely(_sketches(cell), component, rows, columns, percent)
        # only shingles that several sets hold count
        _, which, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        several = times > 1
        number, owner = np.cumsum(several) - 1, np.repeat(np.arange(len(sizes)), sizes)[several[which]]
        which = number[which[several[which]]]
        order = np.argsort(which, kind="stable")
        which, owner = which[order], owner[order]
        shared = np.zeros(near.shape, np.float32)
        for start in range(0, int(several.sum()), SHINGLE_COLUMNS):
            part = slice(*np.searchsorted(which, [start, start + SHINGLE_COLUMNS]))
            holds = np.zeros((len(sizes), SHINGLE_COLUMNS), np.float32)
            holds[owner[part], which[part] - start] = 1
            shared += holds[rows] @ holds[columns].T
        shared = shared.astype(np.int64)
        linked = near & (shared * 100 >= (sizes[rows][:, None] + sizes[columns] - shared) * percent)
        return joins(linked, component[rows], component[columns])

    return cells.groupBy("family", "i", "j").applyInArrow(confirm, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    Documents are linked when their sets' intersection holds at least `percent` of the union; component_id is
    the smallest id that links lead to, and the document of that id is the one kept.
    """
    signed = reliable_checkpoint(signatures(docs))
    classes = reliable_checkpoint(
        signed.filter("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
            F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        )
    )
    members = classes.select("rep", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("rep").alias("centre"), F.max("rep").alias("last")).filter("centre <> last")
    members = reliable_checkpoint(members.join(centres.drop("last"), "band"))
    stars = members.filter("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct()
    groups = connected(confirmed(reliable_checkpoint(stars), docs, percent))

    def label(rows: DataFrame, of: str, to: str) -> DataFrame:
        named = rows.join(groups.select(F.col("node").alias(of), F.col("component").alias("_to")), of, "left")
        return named.withColumn(to, F.coalesce("_to", of)).drop("_to")

    staged = label(label(members, "centre", "_centre").drop("centre").withColumnRenamed("_centre", "centre"), "rep", "component")
    sketches = classes.select("rep", "sketch")
    related = reliable_checkpoint(families(staged.join(sketches, "rep"), percent))
    sets = full_sets(related.select(F.col("rep").alias("doc_id")), docs).withColumnRenamed("doc_id", "rep")
    more = joined_groups(label(related, "rep", "component").join(sketches, "rep").join(sets, "rep"), percent)
    # an id that stands for several texts links them
    texts = signed.filter("doc_id IS NOT NULL AND digest IS NOT NULL").select("doc_id", "digest")
    repeated = texts.groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).filter("x <> y").select("doc_id")
    shared = texts.join(checked_broadcast(repeated), "doc_id").join(classes.select("digest", "rep"), "digest")
    groups = connected(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more).union(shared.select("doc_id", "rep"))
    )

    named = classes.select("digest", "rep", "copies").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.filter("copies > 1 OR component IS NOT NULL").select("digest", F.coalesce("component", "rep").alias("_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return salted_join(signed.select("doc_id", "n_shingles", "digest"), named, ["digest"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of docs that are the first of their group, unchanged."""
    copies = near_duplicates(docs, percent).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(checked_broadcast(copies), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, at a similarity of 85 % or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 85)
