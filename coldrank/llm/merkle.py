"""A Merkle manifest of a table: one hash for each row, a root for all, and a proof for each row.

Rows form one tree for each value of a column (their subroots form the last tree).
Every node hashes a run of up to eight neighbours of the level below. A builder task
takes an aligned run of 512 leaves and writes its nodes to a log in the order in which
they are completed, children before parents (postorder). The subtrees to the left of a
node are full, so their sizes, and with them the position of any node in the log, follow
from its place by arithmetic: a proof reads the siblings of a row by position, without
links and without a search. The roots of the builders are the leaves of the next tier,
which is 512 times smaller, until each tree has one root.

The log is a table of one row for each builder. No task holds more than one such run, so
neither a large tree nor the whole table has to fit anywhere.

Results for odd rows: null values hash as '-', and differ from empty texts; a null tree
value is a tree of its own, the first; rows without an id come first in their tree;
rows that share an id are ordered by their hashes, and equal rows are leaves of their
own; an empty table has no root and gives an empty result. Other columns don't matter.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldrank.llm.common import read_table
from coldrank.operators.ranking import dense_index
from coldrank.session import checked_broadcast, reliable_checkpoint

RUN = 8
# Levels that a builder adds above its leaves, so it takes 512 of them.
LEVELS = 3
PATH = "array<struct<place: int, others: string>>"


def position(level: int, place: int, leaves: int) -> int:
    """Where the node at `place` of a level (0: leaves) stands in the postorder log of a tree with so many leaves."""
    last = min((place + 1) * RUN**level, leaves) - 1
    # before the node: the leaves up to its last one, the nodes that they completed, and its own descendants above them
    before, full = last, last // RUN
    while full:
        before, full = before + full, full // RUN
    return before + level


def siblings(place: int, leaves: int, levels: int) -> list[tuple[int, list[int]]]:
    """For each level above a leaf: its place in its run, and where the others of the run stand in the log."""
    path = []
    for level in range(levels):
        nodes = -(-leaves // RUN**level)
        first = place - place % RUN
        run = range(first, min(first + RUN, nodes))
        path.append((place - first, [position(level, i, leaves) for i in run if i != place]))
        place //= RUN
    return path


def height(leaves: int) -> int:
    """Levels above the leaves of a whole tree."""
    level = 0
    while RUN**level < leaves:
        level += 1
    return level


def append_nodes(digests: list[str], levels: int) -> list[str]:
    """The log of one builder: its leaves, and each node as soon as its last child is written."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, digest: str, at_end: bool) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and (len(waiting[level]) == RUN or at_end):
            parent = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level].clear()
            add(level + 1, parent, at_end)

    for i, digest in enumerate(digests):
        add(0, digest, i + 1 == len(digests))
    return log


def build(leaves: DataFrame, levels: int) -> DataFrame:
    """The log of one tier, from (tree, place, digest): (tree, builder, leaves, whole, nodes), the root last in nodes."""
    sizes = leaves.groupBy("tree").agg((F.max("place") < RUN**levels).alias("whole"))
    rows = leaves.join(checked_broadcast(sizes), "tree").withColumn("builder", F.floor(F.col("place") / RUN**levels))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        n, whole = rows.num_rows, rows.column("whole")[0].as_py()
        log = append_nodes(rows.column("digest").to_pylist(), height(n) if whole else levels)
        return pa.table(
            [rows.column("tree")[:1], rows.column("builder")[:1], pa.array([n]), pa.array([whole]), pa.array([log], pa.list_(pa.string()))],
            ["tree", "builder", "leaves", "whole", "nodes"],
        )

    schema = "tree string, builder long, leaves long, whole boolean, nodes array<string>"
    rows = rows.select("tree", "builder", "whole", "place", "digest")
    return reliable_checkpoint(rows.groupBy("tree", "builder").applyInArrow(run, schema))


def tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The logs of all tiers, from (tree, place, digest), places counted from 0 in each tree."""
    logs = [build(leaves, levels)]
    while not (larger := logs[-1].filter("NOT whole")).isEmpty():
        roots = larger.select("tree", F.col("builder").alias("place"), F.element_at("nodes", -1).alias("digest"))
        logs.append(build(roots, levels))
    return logs


def extract(rows: DataFrame, log: DataFrame, levels: int) -> DataFrame:
    """rows (tree, place, ...) with (path, roots): their siblings, read from the log by position, and what the log's row has above."""
    columns = rows.columns

    def run(rows: pa.Table, logs: pa.Table) -> pa.Table:
        paths, roots = [], []
        if rows.num_rows:
            n, whole, nodes, above, roots = (logs.column(c)[0].as_py() for c in ("leaves", "whole", "nodes", "path", "roots"))
            for place in rows.column("place").to_pylist():
                steps = siblings(place % RUN**levels, n, height(n) if whole else levels)
                paths.append([{"place": at, "others": "".join([nodes[p] for p in others])} for at, others in steps] + above)
        kind = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
        added = [pa.array(paths, kind), pa.array([roots] * len(paths), pa.list_(pa.string()))]
        return pa.table([*(rows.column(c) for c in columns), *added], [*columns, "path", "roots"])

    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(f"path {PATH}, roots array<string>").fields])
    rows = rows.withColumn("builder", F.floor(F.col("place") / RUN**levels))
    return rows.groupBy("tree", "builder").cogroup(log.groupBy("tree", "builder")).applyInArrow(run, schema)


def descend(rows: DataFrame, logs: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """rows (tree, place, ...) with (path, roots), given those of the root of each tree (tree, path, roots)."""
    known = None
    for tier in reversed(range(len(logs))):
        log = logs[tier].filter("whole").join(checked_broadcast(above), "tree")
        if known is not None:
            log = log.unionByName(logs[tier].filter("NOT whole").join(known.withColumnRenamed("place", "builder"), ["tree", "builder"]))
        nodes = logs[tier - 1].filter("NOT whole").select("tree", F.col("builder").alias("place")) if tier else rows
        known = extract(nodes, log, levels)
        known = reliable_checkpoint(known) if tier else known
    return known


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""

    def step(below: Column, at: Column) -> Column:
        cut = at["place"] * 64
        run = F.concat(F.substring(at["others"], F.lit(1), cut), below, F.substring(at["others"], cut + 1, F.length(at["others"])))
        return F.sha2(run.cast("binary"), 256)

    return F.aggregate(path, leaf, step)


def field(value: Column) -> Column:
    """A value as it goes into a leaf: its length in bytes and the value, or '-' for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: list[Column]) -> Column:
    """The hash of a row."""
    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


def manifest(rows: DataFrame, tree: Column, order: Column, levels: int = LEVELS) -> DataFrame:
    """rows with a column leaf, plus (subroot, root, path), for one tree for each value of `tree`, in the order of `order`.

    The columns that this adds, and tree, place, builder and roots, replace columns of rows that have their names.
    """
    rows = rows.drop("subroot", "root", "path", "roots", "place", "builder")
    # nulls sort first, and texts by their bytes
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("")))
    placed = dense_index(named, ["tree", order.asc_nulls_first(), "leaf"], "place")
    starts = reliable_checkpoint(placed.groupBy("tree").agg(F.min("place").alias("_start")))
    placed = placed.join(checked_broadcast(starts), "tree").withColumn("place", F.col("place") - F.col("_start")).drop("_start")
    placed = reliable_checkpoint(placed)
    logs = tiers(placed.select("tree", "place", F.col("leaf").alias("digest")), levels)
    subroots = [log.filter("whole").select(F.col("tree").alias("of"), F.element_at("nodes", -1).alias("digest")) for log in logs]
    top = dense_index(reduce(DataFrame.union, subroots), ["of"], "place").withColumn("tree", F.lit(""))
    top = reliable_checkpoint(top)
    top_logs = tiers(top, levels)
    root = top_logs[-1].select("tree", F.array().cast(PATH).alias("path"), F.array(F.element_at("nodes", -1)).alias("roots"))
    above = descend(top, top_logs, root, levels).select(F.col("of").alias("tree"), "path", F.concat(F.array("digest"), "roots").alias("roots"))
    found = descend(placed, logs, reliable_checkpoint(above), levels)
    return found.withColumns({"subroot": F.get("roots", F.lit(0)), "root": F.get("roots", F.lit(1))}).drop("tree", "place", "roots")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices texts that were lower-cased in a third of them."""
    docs = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, leaf([*values, lowered]))
    rows = docs.select("doc_id", "lang", leaf([*values, F.col("text")]).alias("leaf"), tampered.alias("tampered"))
    found = manifest(rows, F.col("lang"), F.col("doc_id")).withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("path")))
    others = F.array_join(F.transform("path", lambda step: step["others"]), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(others.cast("binary"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
