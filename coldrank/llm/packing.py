"""Pack tokenised documents into as few fixed-length training sequences as possible.

tokenize() turns texts into pieces of at most `capacity` tokens; only longer
documents are cut. What then counts is how many pieces there are of each length,
at most `capacity` numbers however large the corpus is. plan() solves the
configuration linear program over this histogram: which fillings of a sequence,
and how many of each, hold all pieces. Multiplicative weights put a price on each
length, a knapsack dynamic program finds the filling worth most, and lengths that
it covers get cheaper. The fractional counts are rounded down, and best-fit
places what is left over. place() numbers the pieces of each length across the
cluster and reads their places off the plan.

A null or empty text is one piece that holds only the end token. Repeated rows
are packed once each. An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from coldrank.llm.common import read_table
from coldrank.session import reliable_checkpoint

CAPACITY = 1024
END_TOKEN = 2
ROUNDS = 400
# Pieces of one length that are numbered in one task.
GROUP_ROWS = 20_000
# Encoded words that a task remembers.
MEMORY = 200_000

# Pre-tokenisation of the byte-level vocabulary, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space other than a single blank between two words, where words can't be encoded by themselves.
IRREGULAR = re.compile(r"\s\x20|\x20\s|^\x20|\x20$")


class Tokenizer:
    """Encodes texts to little-endian 32-bit ids.

    Tokens that were added to the vocabulary stand in the JSON file beside the ranks. A text is cut at them,
    and each is one id.

    A blank before a word always begins a new token, so words are encoded one by
    one and remembered, which is several times faster on running text.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.memory: dict[str, bytes] = {}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
            self.added = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in json.load(file)["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None

    def _encoded(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        parts = self.cuts.split(text) if self.cuts else [text]
        # every second part is an added token
        return b"".join(self.added[part] if i % 2 else self._plain_ids(part) for i, part in enumerate(parts))

    def _plain_ids(self, text: str) -> bytes:
        if not text:
            return b""
        if IRREGULAR.search(text):
            return self._encoded(text)
        first, *rest = text.split(" ")
        memory = self.memory
        if len(memory) > MEMORY:
            memory.clear()
        out = [self._encoded(first)]
        for word in rest:
            ids = memory.get(word)
            if ids is None:
                ids = memory[word] = self._encoded(" " + word)
            out.append(ids)
        return b"".join(out)


def tokenize(docs: DataFrame, ranks: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """The pieces of every row: (doc_id, piece, start, length, ids_crc32) and the ids if kept.

    `ranks` names the vocabulary file; every executor can read it and the JSON file beside it. The first
    piece of a cut document is the short one; the others are full.
    """
    fields = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches):
        tokenizer = Tokenizer(ranks)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][: 5 + keep_ids]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.ids(text.as_py() or "") + end
                total = len(ids) // 4
                stop = total % capacity or capacity
                start = 0
                for piece in range(-(-total // capacity)):
                    part = ids[4 * start : 4 * stop]
                    row = (doc_id, piece, start, stop - start, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if keep_ids else row)
                    start, stop = stop, stop + capacity
                if len(rows) >= 2_000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields)


Filling = dict[int, int]  # length: pieces of it in one sequence


def _best_filling(worth: np.ndarray, capacity: int) -> Filling:
    """The filling of one sequence with the highest worth; worth[i] is that of a piece of length i, 0 for absent ones."""
    lengths = np.flatnonzero(worth)
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, side="right")]
        best[room] = best[room - 1]
        if len(fits):
            values = best[room - fits] + worth[fits]
            at = int(values.argmax())
            if values[at] > best[room] + 1e-15:
                best[room], last[room] = values[at], fits[at]
    filling: Filling = {}
    room = capacity
    while room > 0:
        if last[room]:
            filling[int(last[room])] = filling.get(int(last[room]), 0) + 1
            room -= int(last[room])
        else:
            room -= 1
    return filling


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Best-fit for what is left of each length, longest first; equal fillings are counted, not listed."""
    left = {length: n for length, n in left.items() if n}
    out: list[tuple[int, Filling]] = []
    while left:
        room, filling = capacity, {}
        while fits := [length for length in left if length <= room and left[length] > filling.get(length, 0)]:
            longest = max(fits)
            n = min(room // longest, left[longest] - filling.get(longest, 0))
            filling[longest] = filling.get(longest, 0) + n
            room -= n * longest
        times = min(left[length] // n for length, n in filling.items())
        out.append((times, filling))
        for length, n in filling.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
    return out


def plan(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> list[tuple[int, Filling]]:
    """Fillings and how many sequences get each, for as many pieces of each length as the histogram says.

    Its work depends on the number of different lengths, not on the number of pieces.
    """
    full = histogram.get(capacity, 0)
    counts = np.zeros(capacity + 1)
    for length, n in histogram.items():
        if length < capacity:
            counts[length] = n
    whole: list[tuple[int, Filling]] = [(full, {capacity: 1})] if full else []
    if not counts.any():
        return whole
    # weights fall where a length is covered; a step covers the scarcest share of what the filling holds
    covered, used = np.zeros(capacity + 1), {}
    present = counts > 0
    lower = max(1.0, float(counts @ np.arange(capacity + 1)) / capacity)
    for _ in range(rounds):
        lead = covered[present] / counts[present]
        price = np.zeros(capacity + 1)
        price[present] = np.exp(-(lead - lead.min()) * 40) / counts[present]
        # a length's worth also holds its share of the room, which keeps sequences full
        price[present] = price[present] / price.max() + 1e-3 * np.flatnonzero(present) / capacity
        filling = _best_filling(price, capacity)
        step = min(lower / rounds * 4, min(counts[length] / n for length, n in filling.items()))
        key = tuple(sorted(filling.items()))
        used[key] = used.get(key, 0.0) + step
        for length, n in filling.items():
            covered[length] += step * n
        if (covered >= counts)[present].all():
            break
    # round down what doesn't overfill any length, the most used first
    left = {int(length): int(counts[length]) for length in np.flatnonzero(present)}
    for key, times in sorted(used.items(), key=lambda x: -x[1]):
        times = min(int(times), *(left[length] // n for length, n in key))
        if times > 0:
            whole.append((times, dict(key)))
            for length, n in key:
                left[length] -= times * n
    return whole + _best_fit(left, capacity)


def _numbered(pieces: DataFrame) -> DataFrame:
    """pieces with n_th, their number among those of the same length, from 0.

    Lengths with many pieces are numbered in groups drawn by a hash, each in its own task.
    """
    sizes = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("_n"))  # a row per length
    parts = F.ceil(F.col("_n") / GROUP_ROWS).cast("int")
    staged = pieces.join(F.broadcast(sizes.select("length", parts.alias("_parts"))), "length")
    staged = staged.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("_parts")).cast("int")).drop("_parts")
    group = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    staged = staged.withColumn("_in_part", F.row_number().over(group) - 1)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = staged.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    firsts = firsts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return staged.join(firsts, ["length", "_part"]).withColumn("n_th", F.col("_in_part") + F.col("_before")).drop("_part", "_in_part", "_before")


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every piece."""
    histogram = {int(r[0]): int(r[1]) for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    taken = dict.fromkeys(histogram, 0)
    sequence = 0
    for times, filling in plan(histogram, capacity):
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            spans.setdefault(length, []).append((taken[length], sequence, n, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    tables = {length: np.array(rows, np.int64).T for length, rows in spans.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(tables)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            length, n_th = (np.asarray(batch.column(c), np.int64) for c in ("length", "n_th"))
            sequence_id, offset = np.empty_like(length), np.empty_like(length)
            for size in np.unique(length):
                mine = length == size
                first, sequence, each, start = shared.value[int(size)]
                row = np.searchsorted(first, n_th[mine], side="right") - 1
                at = n_th[mine] - first[row]
                sequence_id[mine] = sequence[row] + at // each[row]
                offset[mine] = start[row] + at % each[row] * size
            rest = [c for c in batch.schema.names if c != "n_th"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(sequence_id), pa.array(offset)], [*rest, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    numbered = _numbered(pieces).select(*pieces.columns, "n_th")
    return numbered.mapInArrow(run, schema)


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack(docs: DataFrame, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all rows of docs (doc_id, text) and their places in the sequences."""
    pieces = reliable_checkpoint(tokenize(docs, ranks, capacity, keep_ids=False))
    return place(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary())
