"""Remove passages that an earlier document holds already, byte by byte.

A byte goes if it lies in a string of LENGTH bytes that also starts in a document
with a smaller id. Texts are parsed like this to find those strings without
comparing every position with every other:

1. A rolling hash picks triggers, so that every string of LENGTH bytes holds one: its
   substring of GRAM bytes with the smallest hash. The strings that share a trigger
   lie side by side and make up a phrase; neighbouring phrases overlap by LENGTH - 1
   bytes, so each string lies in one phrase. Equal strings have equal triggers.
2. The dictionary holds each distinct phrase with the first document that has it. In
   any later document, all strings of that phrase are repeated.
3. Different phrases with the same trigger, at the edges of a repeated passage, may
   share some of their strings. Only those phrases are taken apart, each once, and
   their strings are put in order to find equal ones and the first document of each.

Most text occurs once and is dealt with by its triggers alone, one for every 16 bytes or so.

Results for odd rows: null texts are empty and short ones keep all bytes; a row without
an id keeps all its text and is no source for others; rows that share an id count as one
document. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import read_table, text_bytes, text_slices
from coldrank.llm.near_duplicates import _MULTIPLIER, _mixed, _powers
from coldrank.session import checked_broadcast

LENGTH = 50
GRAM = 20
# The most strings that share one trigger, and the bytes they cover.
WIDTH = LENGTH - GRAM + 1
PHRASE_BYTES = WIDTH + LENGTH - 1
# Phrases that are taken apart at once.
PHRASE_ROWS = 16_384
# Text whose phrases meet in one task.
PART_BYTES = 16 << 20

_LOW = np.uint64((1 << 32) - 1)
_48 = np.uint64((1 << 48) - 1)


class Parse:
    """The phrases of the texts of an Arrow column, in order."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = text_bytes(texts)
        self.data = data
        n = len(data)
        powers, inverse = _powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 1 << 64), n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        self.inverse = inverse
        valid = np.zeros(n, bool)
        for start, stop in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True):
            valid[start : max(start, stop - LENGTH + 1)] = True
        at = np.flatnonzero(valid)  # where strings start
        if not len(at):
            self.first = self.last = self.text = np.zeros(0, np.int64)
            self.trigger = self.phrase = np.zeros(0, np.uint64)
            return
        grams = (self.sums[GRAM:] - self.sums[:-GRAM]) * inverse[: n - GRAM + 1]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # the smallest hash of the grams from each position on, with its place in the low half: the first one wins ties
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < WIDTH:
            step = min(reach, WIDTH - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least[at] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=-1))
        self.first, self.last = at[new], at[np.append(new[1:], len(at)) - 1]
        self.text = np.searchsorted(self.offsets, self.first, side="right") - 1
        self.trigger = _mixed(grams[place[new]]) & _48
        self.phrase = _mixed(self.hashes(self.first, self.last + LENGTH) + (self.last - self.first).astype(np.uint64)) & _48

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def phrase_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """The bytes of each chosen phrase, filled up with zeros to PHRASE_BYTES."""
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(self.data, (0, PHRASE_BYTES)), PHRASE_BYTES)
        found = windows[self.first[chosen]]
        found[np.arange(PHRASE_BYTES) >= (self.last - self.first)[chosen, None] + LENGTH] = 0
        return found


def _string_hashes(phrases: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each string of some phrases (rows of PHRASE_BYTES bytes), phrase by phrase; sizes counts their strings."""
    powers, inverse = _powers(_MULTIPLIER, PHRASE_BYTES), _powers(pow(_MULTIPLIER, -1, 1 << 64), PHRASE_BYTES)
    found = [np.zeros(0, np.uint64)]
    for row in range(0, len(phrases), PHRASE_ROWS):
        sums = np.zeros((len(phrases[row : row + PHRASE_ROWS]), PHRASE_BYTES + 1), np.uint64)
        np.cumsum((phrases[row : row + PHRASE_ROWS].astype(np.uint64) + np.uint64(1)) * powers[:-1], axis=1, out=sums[:, 1:])
        strings = _mixed((sums[:, LENGTH:] - sums[:, :WIDTH]) * inverse[:WIDTH])
        found.append(strings[np.arange(WIDTH) < sizes[row : row + PHRASE_ROWS, None]])
    return np.concatenate(found)


def _names(trigger: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """One 64-bit name for each phrase."""
    return _mixed(trigger * np.uint64(_MULTIPLIER) + phrase)


def _merged(spans: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans (start, stop) with those of one text that touch made one, and their texts."""
    order = np.lexsort((spans[:, 0], text))
    text = text[order].astype(np.int64)
    start, stop = (spans[order] + (text << 32)[:, None]).T
    reach = np.maximum.accumulate(stop) if len(stop) else stop
    new = np.ones(len(text), bool)
    new[1:] = start[1:] > reach[:-1]
    at = np.flatnonzero(new)
    ends = reach[np.append(at[1:], len(text)) - 1] if len(at) else reach
    return np.column_stack([start[at], ends]) - (text[at] << 32)[:, None], text[at]


def _packed(part: np.ndarray, text: np.ndarray, owners: np.ndarray, values: np.ndarray) -> list[tuple[int, bytes]]:
    """For each part that occurs one block with its values (rows of 16-bit numbers) and, once per text, whose they are.

    text, the row in `owners` of each value, is in order.
    """
    order = np.argsort(part, kind="stable")
    part, text, values = part[order], text[order], values[order]
    cuts = [*np.flatnonzero(_changes(part)).tolist(), len(part)] if len(part) else [0]
    blocks = []
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        rows, counts = np.unique(text[start:stop], return_counts=True)
        head = [len(rows).to_bytes(8, "little"), owners[rows].tobytes(), counts.astype(np.uint32).tobytes()]
        blocks.append((int(part[start]), b"".join([*head, values[start:stop].tobytes()])))
    return blocks


def _unpacked(blocks: list[bytes], owner_width: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The owner of each value, and the values, of some blocks."""
    owners, values = [np.zeros((0, owner_width), np.int64)], [np.zeros((0, width), np.uint16)]
    for block in blocks:
        n = int.from_bytes(block[:8], "little")
        at = 8 + 8 * owner_width * n
        rows = np.frombuffer(block, np.int64, owner_width * n, 8).reshape(-1, owner_width)
        owners.append(np.repeat(rows, np.frombuffer(block, np.uint32, n, at), axis=0))
        values.append(np.frombuffer(block, np.uint16, -1, at + 4 * n).reshape(-1, width))
    return np.concatenate(owners), np.concatenate(values)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True for each row that differs from the one before in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _by_owner(owners: np.ndarray, data: np.ndarray) -> list[tuple[tuple[int, ...], bytes]]:
    """The rows of data of each owner, as bytes."""
    if not len(owners):
        return []
    order = np.lexsort(owners.T)
    owners, data = owners[order], data[order]
    starts = np.flatnonzero(_changes(*owners.T)).tolist()
    return [(tuple(owners[a].tolist()), data[a:b].tobytes()) for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    of = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.Table.from_arrays([pa.array(c, of[t]) for c, t in zip(columns, types, strict=True)], names)


PHRASES = "doc_id bigint, data binary, repeated boolean"


def _dictionary(docs: DataFrame, parts: int) -> DataFrame:
    """(doc_id, data, repeated): the names of the phrases of each document that matter.

    Repeated phrases occur in an earlier document. The others are the first of their kind, but share their
    trigger with another phrase.
    """

    def parse(batches):
        for batch in text_slices(batches):
            parsed = Parse(batch.column("text"))
            ids = np.asarray(batch.column("doc_id"))
            # a phrase leaves the slice once, for its first document; a passage in most documents stays small
            order = np.lexsort((ids[parsed.text], parsed.phrase, parsed.trigger))
            text, trigger, phrase = parsed.text[order], parsed.trigger[order], parsed.phrase[order]
            new = _changes(trigger, phrase)
            later = ids[text] > ids[text[new]][np.cumsum(new) - 1]
            found = _by_owner(ids[text[later], None], _names(trigger[later], phrase[later]))
            chosen = np.sort(order[new])
            trigger, phrase = parsed.trigger[chosen], parsed.phrase[chosen]
            values = np.column_stack([trigger, phrase]).view(np.uint16).reshape(-1, 2, 4)[:, :, :3].reshape(-1, 6)
            blocks = _packed(trigger % np.uint64(parts), parsed.text[chosen], ids[:, None], values)
            rows = [(doc % parts, doc, names, True) for (doc,), names in found]
            rows += [(i, None, block, None) for i, block in blocks]
            yield from _table(rows, f"part int, {PHRASES}").to_batches()

    def gather(table: pa.Table) -> pa.Table:
        packed = pc.is_null(table.column("doc_id"))
        owners, values = _unpacked(table.filter(packed).column("data").to_pylist(), 1, 6)
        wide = np.zeros((len(values), 2, 4), np.uint16)
        wide[:, :, :3] = values.reshape(-1, 2, 3)
        trigger, phrase = wide.reshape(-1, 8).view(np.uint64).T
        order = np.argsort(trigger, kind="stable")  # only triggers that occur twice matter
        new = _changes(trigger[order])
        order = order[~(new & np.append(new[1:], True))]
        order = order[np.lexsort((owners[order, 0], phrase[order], trigger[order]))]
        doc, trigger, phrase = owners[order, 0], trigger[order], phrase[order]
        new, other = _changes(trigger, phrase), _changes(trigger)
        names, later = _names(trigger, phrase), doc > doc[new][np.cumsum(new) - 1]
        kinds = np.bincount(np.cumsum(other) - 1, new)[np.cumsum(other) - 1]
        rows = [
            (doc_id, found, repeated) for repeated, chosen in ((True, later), (False, new & (kinds > 1)))
            for (doc_id,), found in _by_owner(doc[chosen, None], names[chosen])
        ]
        passed = table.filter(pc.invert(packed)).select(["doc_id", "data", "repeated"])
        return pa.concat_tables([passed, _table(rows, PHRASES)])

    parsed = docs.select("doc_id", "text").mapInArrow(parse, f"part int, {PHRASES}")
    return parsed.groupBy("part").applyInArrow(gather, PHRASES)


SPANS = "doc_id bigint, text_key bigint, data binary"


def _strings(docs: DataFrame, phrases: DataFrame, parts: int) -> DataFrame:
    """(doc_id, text_key, data): the byte spans, pairs of 64-bit numbers, of strings that an earlier document has."""

    def look_up(batches):
        for batch in text_slices(batches):
            parsed = Parse(batch.column("text"))
            names = _names(parsed.trigger, parsed.phrase)
            cuts = np.searchsorted(parsed.text, np.arange(batch.num_rows + 1)).tolist()
            repeated, shared = np.zeros(len(names), bool), np.zeros(len(names), bool)
            for mask, column in ((repeated, "repeated"), (shared, "shared")):
                for start, stop, wanted in zip(cuts[:-1], cuts[1:], batch.column(column).to_pylist(), strict=True):
                    if wanted:
                        mask[start:stop] = np.isin(names[start:stop], np.frombuffer(b"".join(wanted), np.uint64))
            shared &= ~repeated
            owners = np.column_stack([np.asarray(batch.column(c)) for c in ("doc_id", "text_key")])
            text = parsed.text[repeated]
            spans = np.column_stack([parsed.first[repeated], parsed.last[repeated] + LENGTH]) - parsed.offsets[text, None]
            spans, text = _merged(spans, text)
            rows = [(doc % parts, doc, key, data) for (doc, key), data in _by_owner(owners[text], spans)]
            # the phrases to take apart travel as text, to where all phrases with their trigger go
            text, start = parsed.text[shared], parsed.first[shared]
            head = np.column_stack([start - parsed.offsets[text], parsed.last[shared] - start + 1]).view(np.uint16)
            values = np.column_stack([head[:, [0, 1, 4]], parsed.phrase_bytes(shared).view(np.uint16)])
            rows += [(i, None, None, block) for i, block in _packed(parsed.trigger[shared] % np.uint64(parts), text, owners, values)]
            yield from _table(rows, f"part int, {SPANS}").to_batches()

    def gather(table: pa.Table) -> pa.Table:
        packed = pc.is_null(table.column("doc_id"))
        owners, values = _unpacked(table.filter(packed).column("data").to_pylist(), 2, 3 + PHRASE_BYTES // 2)
        sizes = values[:, 2].astype(np.int64)
        string = _string_hashes(np.ascontiguousarray(values[:, 3:]).view(np.uint8), sizes)
        first = values[:, 0] + (values[:, 1].astype(np.int64) << 16) - np.cumsum(sizes) + sizes
        start, owners = np.repeat(first, sizes) + np.arange(len(string)), np.repeat(owners, sizes, axis=0)
        order = np.lexsort((owners[:, 0], string))
        doc, new = owners[order, 0], _changes(string[order])
        found = np.sort(order[doc > doc[new][np.cumsum(new) - 1]])
        # neighbouring strings of a phrase make one span
        phrase = np.repeat(np.arange(len(sizes)), sizes)[found]
        begins = np.flatnonzero(_changes(found - np.arange(len(found)), phrase)) if len(found) else found
        last = found[np.append(begins[1:], len(found)) - 1] if len(found) else found
        spans = np.column_stack([start[found[begins]], start[last] + LENGTH])
        rows = [(*owner, data) for owner, data in _by_owner(owners[found[begins]], spans)]
        passed = table.filter(pc.invert(packed)).select(["doc_id", "text_key", "data"])
        return pa.concat_tables([passed, _table(rows, SPANS)])

    def names(repeated: bool):
        return F.collect_list(F.when(F.col("repeated") == repeated, F.col("data")))

    wanted = phrases.groupBy("doc_id").agg(names(True).alias("repeated"), names(False).alias("shared"))
    found = docs.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(look_up, f"part int, {SPANS}")
    return found.groupBy("part").applyInArrow(gather, SPANS)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans): byte spans of each text that an earlier document holds; they may touch or overlap."""
    docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // PART_BYTES + 1)
    found = _strings(docs, _dictionary(docs, parts), parts)
    return found.groupBy("doc_id", "text_key").agg(F.collect_list("data").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of docs (doc_id, text); kept holds the bytes left."""

    def run(batches):
        for batch in batches:
            sizes, removed, counts, texts = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                text, spans = text or b"", np.frombuffer(b"".join(spans or ()), np.int64).reshape(-1, 2)
                spans, _ = _merged(spans, np.zeros(len(spans), np.int64))
                ends = [0, *spans.ravel().tolist(), len(text)]
                sizes.append(len(text))
                removed.append(int((spans[:, 1] - spans[:, 0]).sum()))
                counts.append(len(spans))
                texts.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts)), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    spans = checked_broadcast(repeated_spans(docs))
    joined = docs.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones hold, and the digest of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
