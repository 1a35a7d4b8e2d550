"""Find secrets in texts, also behind layers of URL, Unicode, base64 and compressed encodings.

Each text starts a worklist. Every layer on it is scanned with the patterns and
searched for encodings; what they decode to is a new layer, until none is left.
Layers are decoded one at a time and inner ones first, so memory holds one block for
each level, however much a text unpacks to. A layer that was seen before at the same
place of the text is not taken again, so texts that decode to themselves end. Secrets found in a layer are mapped back to
the characters of the text that encode them.

A document is handled in one task from its own row alone: nothing is shuffled.
Null texts are empty. Extra columns of the input pass through redact() unchanged.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Escapes of escapes (%2541, \u0041) are resolved at once, so depth costs no further passes.
PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE = re.compile(r"\\(?:u005[cC])*u([0-9A-Fa-f]{4})")
# Single characters: \x3d, \u{3d}, &#61; and &#x3d;
REFERENCE = re.compile(r"(?:\\x(?=[0-9A-Fa-f]{2})|\\u\{(?=[0-9A-Fa-f]{1,6}\})|&#[xX](?=[0-9A-Fa-f]{1,6};))([0-9A-Fa-f]{1,6})[};]?|&#([0-9]{1,7});")
# The shortest secret, an assignment of 12 characters, has 16 in base64.
# Encoders wrap long runs: more lines may follow, the last of any length. A line of dashes ends a PEM block.
LINE = re.compile(r"[A-Za-z0-9+/_-]++={0,2}+")
BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*+(?!--)[A-Za-z0-9+/_-]{16,}+)*+(?:\r?\n[\x20\t]*+(?!--)[A-Za-z0-9+/_-]{1,15}+)?+={0,2}+"
)
# What a wrapped run has before a line end, unless the run ends there.
FULL_LINE = re.compile(rb"[A-Za-z0-9+/_-]{16}\r?\Z")
URL_SAFE = str.maketrans("-_", "+/")

# How base64 of compressed data begins.
PACKED = re.compile("H4sI|eJ|eN|eA|eF|Qlpo")

# Compressed layers are unpacked and scanned in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
# Compressed bytes that are unpacked at once.
STEP_BYTES = 16 << 10

Span = tuple[int, int, int]  # start, place in KINDS, end


def base_spans(text: str) -> list[Span]:
    """The secrets in plain sight, sorted by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class _Layer:
    """A decoded text and how its characters lie in the layer it came from."""

    def __init__(self, text: str, parent: _Layer | None, pieces: list[tuple[int, int, int]], whole: tuple[int, int] | None):
        # pieces: (first character here, first character there, characters there for each one here), by first character
        self.text, self.parent, self.pieces, self.whole = text, parent, pieces, whole

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that start..end was decoded from."""
        layer = self
        while layer.parent is not None:
            if layer.whole:
                start, end = layer.whole
            else:
                start, end = layer._there(start)[0], layer._there(end - 1)[1]
            layer = layer.parent
        return start, end

    def _there(self, at: int) -> tuple[int, int]:
        here, there, each = self.pieces[bisect_right(self.pieces, (at, float("inf"), 0)) - 1]
        return (there, there + each) if each != 1 else (there + at - here, there + at - here + 1)


def _unescaped(layer: _Layer, pattern: re.Pattern, byte_wise: bool) -> _Layer | None:
    """The layer with one kind of escapes replaced, or None if it has none that decode."""
    out: list[str] = []
    pieces: list[tuple[int, int, int]] = []
    here = there = 0
    text = layer.text

    def plain(to: int) -> None:
        nonlocal here, there
        if to > there:
            pieces.append((here, there, 1))
            out.append(text[there:to])
            here += to - there
            there = to

    units: list[re.Match] = []

    def flush() -> None:
        nonlocal here, there
        if not units:
            return
        if byte_wise:
            decoded = bytes(int(m[1], 16) for m in units).decode("utf-8", "surrogateescape")
        else:
            pairs = b"".join(int(m[1], 16).to_bytes(2, "big") for m in units)
            decoded = pairs.decode("utf-16-be", "surrogatepass")
        used = 0
        for char in decoded:
            size = 1 if "\udc80" <= char <= "\udcff" else len(char.encode("utf-8", "surrogatepass")) if byte_wise else 1 + (char > "￿")
            first, last = units[used], units[used + size - 1]
            used += size
            if "\ud800" <= char <= "\udfff":  # not text: the escapes stay as they are
                plain(last.end())
                continue
            plain(first.start())
            pieces.append((here, first.start(), last.end() - first.start()))
            out.append(char)
            here += 1
            there = last.end()
        units.clear()

    for m in pattern.finditer(text):
        if units and units[-1].end() != m.start():
            flush()
        units.append(m)
    flush()
    if not pieces:
        return None
    plain(len(text))
    return _Layer("".join(out), layer, pieces, None)


def _referenced(layer: _Layer) -> _Layer | None:
    """The layer with references to single characters replaced, or None if it has none."""
    out: list[str] = []
    pieces: list[tuple[int, int, int]] = []
    here = there = 0
    for m in REFERENCE.finditer(layer.text):
        # \x has two digits, whatever follows them
        digits, end = (m[1][:2], m.start() + 4) if m[0][1] == "x" else (m[1], m.end())
        code = int(digits, 16) if digits else int(m[2])
        if code > 0x10FFFF or 0xD800 <= code < 0xE000:
            continue
        if m.start() > there:
            pieces.append((here, there, 1))
            out.append(layer.text[there : m.start()])
            here += m.start() - there
        pieces.append((here, m.start(), end - m.start()))
        out.append(chr(code))
        here, there = here + 1, end
    if not out:
        return None
    if there < len(layer.text):
        pieces.append((here, there, 1))
        out.append(layer.text[there:])
    return _Layer("".join(out), layer, pieces, None)


def _looks_packed(data: bytes) -> bool:
    return data[:3] == b"BZh" or data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) >= 7 and int.from_bytes(data[:2], "big") % 31 == 0)


def _members(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """What the gzip, zlib or bzip2 members at the start of data hold, in parts, each with b"".

    The last pair has the data from the first member on that is broken, cut off or only looks like one.
    """
    at = 0
    while _looks_packed(data[at : at + 7]):
        if data[at : at + 3] == b"BZh":
            start, packed = at, bz2.BZ2Decompressor()
            try:
                yield packed.decompress(data[at:], BLOCK_BYTES), b""
                while not packed.eof and not packed.needs_input:
                    yield packed.decompress(b"", BLOCK_BYTES), b""
            except OSError:
                pass
            if not packed.eof:
                yield b"", data[start:]
                return
            at = len(data) - len(packed.unused_data)
            continue
        engine, start = zlib.decompressobj(wbits=47), at
        while not engine.eof:
            step, before = data[at : at + STEP_BYTES], engine.copy()
            try:
                part = engine.decompress(step, BLOCK_BYTES)
            except zlib.error:
                # byte by byte, to have all that comes before the fault
                for i in range(len(step)):
                    try:
                        yield before.decompress(step[i : i + 1]), b""
                    except zlib.error:
                        break
                yield b"", data[start:]
                return
            if not part and not step and not engine.eof:
                yield b"", data[start:]
                return
            at += len(step) - len(engine.unused_data or engine.unconsumed_tail)
            yield part, b""
    yield b"", data[at:]


def _last_line_end(data: bytearray, start: int) -> int:
    """Where the last line after start ends that no wrapped base64 run goes on from, or 0."""
    end = len(data)
    while (end := data.rfind(b"\n", start, end)) >= 0:
        if not FULL_LINE.search(data[max(end - 17, 0) : end]):
            return end + 1
    return 0


def _blocks(data: bytes, seen: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """data, or what it holds if it is compressed, however often that is nested (but for data that hold themselves).

    Secrets never cross a line end, and of encodings only wrapped base64 does, so large layers come in blocks of
    whole lines that end outside such runs. Broken data
    give what could be unpacked before the fault, and themselves, as text can begin like compressed data.
    """
    if not _looks_packed(data):
        yield data
        return
    kept, rest, first, tried = bytearray(), b"", True, 0
    for part, rest in _members(data):
        kept += part
        if len(kept) < BLOCK_BYTES or (first and kept[:1] in (b"\x1f", b"\x78")):  # compressed again, perhaps: that needs all of it
            continue
        cut = _last_line_end(kept, tried)
        if cut:
            first = False
            yield bytes(kept[:cut])
            del kept[:cut]
        tried = len(kept)
    last = bytes(kept)
    if not first:
        yield last
    elif last and last not in seen:
        yield from _blocks(last, seen | {data})
    if rest:
        yield rest


def _runs(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """The base64 runs of a text and their spans: those of single lines, and those wrapped at one width."""
    for m in BASE64.finditer(text):
        if "\n" not in m[0]:
            yield m[0], m.span()
            continue
        lines = list(LINE.finditer(text, *m.span()))
        widths = [x.end() - x.start() for x in lines]
        for line in lines:
            if len(line[0].rstrip("=")) >= 16:
                yield line[0], line.span()
        first = 0
        while first < len(lines) - 1:
            stop = first + 1
            while stop < len(lines) and widths[stop] == widths[first]:
                stop += 1
            full = stop
            if stop < len(lines) and widths[stop] < widths[first]:
                # a word of the text that follows seldom fills the last group of four
                word = text[lines[stop].end() : lines[stop].end() + 1] in (" ", "\t") and sum(widths[first : stop + 1]) % 4
                stop += not word
            if stop - first > 1:
                yield "".join(x[0] for x in lines[first:stop]), (lines[first].start(), lines[stop - 1].end())
            first = full  # a shorter line may also begin the next run


def _unpacked(layer: _Layer) -> Iterator[_Layer]:
    """What the base64 runs of a layer hold. Bytes that are no text are replaced, so they hide nothing beside them."""
    for run, (first, last) in _runs(layer.text):
        yield from _decoded_run(run, layer, (first, last))
        # other characters of the alphabet may stand before the code: it starts in one of four places in a group,
        # and compressed data have to be met at their first character
        starts = {1, 2, 3} | ({m.end() for m in re.finditer("[/_-]", run[:-16])} if "\n" not in layer.text[first:last] else set())
        for start in sorted(starts):
            if start < 4 or PACKED.match(run, start):
                yield from _decoded_run(run[start:], layer, (first + start, last))


def _decoded_run(run: str, layer: _Layer, span: tuple[int, int]) -> Iterator[_Layer]:
    run = run.rstrip("=")
    if len(run) % 4 == 1:
        run = run[:-1]
    try:
        data = binascii.a2b_base64(run.translate(URL_SAFE) + "=" * (-len(run) % 4))
    except binascii.Error:
        return
    for block in _blocks(data):
        if block:
            text = block.decode("utf-8", "replace")
            yield _Layer(text, layer, [], span)
            if "\0" in text:  # letters of two bytes each
                yield _Layer(text.replace("\0", ""), layer, [], span)


def _inner(layer: _Layer) -> Iterator[_Layer]:
    """All layers that a layer decodes to, each made when it is asked for."""
    yield from _unpacked(layer)
    if "%" in layer.text and (plain := _unescaped(layer, PERCENT, True)):
        yield plain
        if "+" in plain.text:  # a blank in forms
            yield _Layer(plain.text.replace("+", " "), plain, [(0, 0, 1)], None)
    if "\\u" in layer.text and (plain := _unescaped(layer, UNICODE, False)):
        yield plain
    if ("\\" in layer.text or "&#" in layer.text) and (plain := _referenced(layer)):
        yield plain


def all_spans(text: str, base: list[Span] | None = None) -> list[Span]:
    """The secrets of a text and of every layer decoded from it, as spans of the text."""
    found = set(base_spans(text) if base is None else base)
    root = _Layer(text, None, [], None)
    todo, seen = [_inner(root)], {_name(root)}
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
        elif (name := _name(layer)) not in seen:  # the same secret can be encoded at several places
            seen.add(name)
            for start, kind, end in base_spans(layer.text):
                start, end = layer.origin(start, end)
                found.add((start, kind, end))
            todo.append(_inner(layer))
    return sorted(found)


def _name(layer: _Layer) -> tuple[bytes, tuple[int, int]]:
    """A digest of a layer's text, and where it lies in the original."""
    digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
    return digest, layer.origin(0, max(len(layer.text), 1))


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str) -> str:
    """The text with a placeholder for each secret; overlapping secrets share one."""
    out, at = [], 0
    runs: list[list[int]] = []
    for start, kind, end in all_spans(text):
        if runs and start < runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end, kind])
    for start, end, kind in runs:
        out += [text[at:start], f"<{KINDS[kind]}-secret>"]
        at = end
    return "".join(out) + text[at:] if runs else text


SCAN_SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"


def scan(docs: DataFrame) -> DataFrame:
    """Per row: secrets in plain sight by kind and their digest, and the spans of all secrets.

    Positions are code points of the text, ends exclusive.
    """

    def run(batches):
        for batch in batches:
            rows: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                base = base_spans(text)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                for column, value in zip(rows, [doc_id, *counts, digest, written(all_spans(text, base))], strict=True):
                    column.append(value)
            types = [pa.int64()] * 4 + [pa.string()] * 2
            names = [x.split()[0] for x in SCAN_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCAN_SCHEMA)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with placeholders for their secrets; null texts stay null."""

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            clean = [x if x is None else redacted(x) for x in (value.as_py() for value in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return scan(read_table(spark, data_dir, "documents"))
