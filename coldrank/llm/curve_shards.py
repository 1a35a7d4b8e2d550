"""Cut a table into shards along a Hilbert curve, so that files can be pruned by several columns.

Each column is quantised by its own quantiles (strings by those of their distinct whole values), the cells of a row are turned
into its position on a Hilbert curve, and the rows, sorted by that position, are
cut into runs of equal row counts. Neighbours on the curve are neighbours in
every dimension, so each shard covers a small range of each column and a filter
on any of them skips most shards.

Only the columns of the layout, a size and a checksum take part in the sort. All
of it is column expressions; the texts are never shuffled by place().
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import read_table
from coldrank.operators.ranking import dense_index

CELL_BITS = 5
SHARDS = 40
ROW_BYTES = 16


def _gray(i: int) -> int:
    return i ^ (i >> 1)


def _ones(i: int) -> int:
    """The number of set bits at the low end of i."""
    return (~i & (i + 1)).bit_length() - 1


def curve_tables(dims: int) -> tuple[list[int], list[int]]:
    """How the curve runs through the 2^dims halves of a cube: digits and next states.

    A state is an entry corner and a direction, numbered corner * dims +
    direction. Both lists are indexed by state * 2^dims + half: the place of that
    half among the halves, and the state in which the curve runs through it.
    """
    corners = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (corners - 1)

    digits, states = [], []
    for state in range(corners * dims):
        entry, direction = divmod(state, dims)
        for half in range(corners):
            gray = turn(half ^ entry, dims - direction - 1)
            place = gray
            shift = 1
            while shift < dims:
                place ^= place >> shift
                shift *= 2
            enter = 0 if place == 0 else _gray(2 * ((place - 1) // 2))
            along = 0 if place == 0 else _ones(place - 1 if place % 2 == 0 else place) % dims
            digits.append(place)
            states.append((entry ^ turn(enter, direction + 1)) * dims + (direction + along + 1) % dims)
    return digits, states


def curve_index(cells: list[Column], bits: int = CELL_BITS) -> Column:
    """The position on the Hilbert curve of a cell, given its coordinates of `bits` bits each."""
    dims = len(cells)
    corners = 1 << dims
    digits, states = (F.lit(table) for table in curve_tables(dims))

    def step(so_far: Column, level: Column) -> Column:
        half = F.lit(0)
        for i, cell in enumerate(cells):
            bit = F.floor(cell / F.pow(F.lit(2), level)).cast("int").bitwiseAND(F.lit(1))
            half = half + bit * F.lit(1 << i)
        at = so_far["state"] * corners + half
        return F.struct(
            (so_far["index"] * corners + F.get(digits, at)).alias("index"), F.get(states, at).alias("state")
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.lit(list(range(bits - 1, -1, -1))), start, step, lambda end: end["index"])


def _cuts(rows: DataFrame, by: list[str], cells: int) -> dict[str, list]:
    """For each column, the cells - 1 values that divide its range, in order; none for a column of nulls.

    Numbers are divided into equal counts of rows. Strings are divided into equal counts of distinct values by a
    distributed sort of those, so values that begin alike are told apart, however long the common start.
    """
    kinds = dict(rows.dtypes)
    numbers = [c for c in by if kinds[c] != "string"]
    cuts = dict.fromkeys(by, [])
    if numbers:
        steps = [i / cells for i in range(1, cells)]
        found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), steps, 10_000).alias(f"q{i}") for i, c in enumerate(numbers)]).first()
        cuts |= {c: cut or [] for c, cut in zip(numbers, found, strict=True)}
    for c in by:
        if kinds[c] == "string":
            values = dense_index(rows.select(F.col(c).alias("value")).filter("value IS NOT NULL").distinct(), ["value"], "at")
            n = values.count()
            wanted = [-(-i * n // cells) - 1 for i in range(1, cells)]  # the last value of each cell
            chosen = {r["at"]: r["value"] for r in values.filter(F.col("at").isin(wanted)).collect()}  # fewer than cells
            cuts[c] = [chosen[at] for at in wanted] if n else []
    return cuts


def place(rows: DataFrame, by: list[str], shards: int = SHARDS, tie: tuple[str, ...] = (), bits: int = CELL_BITS) -> DataFrame:
    """Add curve, shard and slot to every row.

    The shards are runs of the order by (curve, tie); their row counts differ by
    one at most, and slot numbers a shard's rows from 0. Equal rows, rows with
    nulls (a null lies in the first cell) and an empty table need no special
    care. The quantiles, 2^bits - 1 for each column, are all that the driver sees.
    Columns of rows that are named curve, shard or slot are replaced; all others are kept.
    """

    def cell(column: str, cuts: list) -> Column:
        below = F.filter(F.lit(cuts), lambda cut: cut < F.col(column))
        return F.coalesce(F.size(below), F.lit(0)) if cuts else F.lit(0)

    cells = [cell(column, cuts) for column, cuts in _cuts(rows, by, 1 << bits).items()]
    staged = rows.withColumns({f"_cell{i}": F.greatest(cell, F.lit(0)) for i, cell in enumerate(cells)})
    staged = staged.withColumn("curve", curve_index([F.col(f"_cell{i}") for i in range(len(by))], bits))
    staged = staged.drop(*[f"_cell{i}" for i in range(len(by))])
    ordered = dense_index(staged, ["curve", *tie], "_curve_at")
    total = max(ordered.count(), 1)
    shard = F.expr(f"int((_curve_at * {shards}) div {total})")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).withColumn("slot", F.col("_curve_at") - first).drop("_curve_at")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order, so that file statistics prune well."""
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, laid out by size, language, source and id."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source",
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    placed = place(docs, ["size", "lang", "source", "doc_id"], tie=("doc_id", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
