"""Write pages to WARC archives and give every record a place of its own in them.

write_streams() writes each partition's records as one gzip stream, the form in which
many tools deliver WARC files: small, but nothing can be read without inflating all
that comes before it. normalise() inflates such a stream once, from start to end,
compresses every record as a gzip member of its own, and writes an index with the
place of each member. read_records() then fetches any records by their index rows.

A page whose payload equals that of a page with a smaller id becomes a revisit record,
which names that page and holds no payload.

Results for odd rows: a null html is an empty payload; a null url leaves its field out;
a page without an id is a revisit if another page has its payload; rows that share the
smallest id and the payload are all responses. An empty table gives no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import read_table
from coldrank.session import checked_broadcast, shared_path

BREAK = "\r\n\r\n"  # ends a record's header, and the record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads below this size are written again instead of being referred to.
LEAST_REVISIT_BYTES = 0

INDEX = "page_id string, archive string, offset bigint, length bigint"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a binary column; five hex digits make four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_origins(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add digest, and as origin the page that a revisit refers to (null for responses)."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    first = pages.filter(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    # few payloads occur twice: without a shuffle of the pages while those fit into a broadcast, else with one
    shared = checked_broadcast(first.filter("n > 1 AND first IS NOT NULL").drop("n"))
    return pages.join(shared, "digest", "left").withColumn(
        "origin", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    ).drop("first")


def write_streams(pages: DataFrame, path: str, least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each page (page_id, url, html), one gzip stream per partition."""
    revisit = F.col("origin").isNotNull()

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("origin").cast("string"), F.lit(">"))),
        field("WARC-Profile", F.when(revisit, PROFILE)),
        field("X-Payload-Length", F.col("size").cast("string")),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    )
    content = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    records = with_origins(pages, least_bytes).select(F.concat(header, F.lit(BREAK), content).alias("value"))
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def split_records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and bytes of each record of a stream that was cut at every BREAK.

    Payloads may hold breaks themselves, so records end where their length says.
    """
    gap, held, size, needed = BREAK.encode(), [], 0, 1
    for part in parts:
        held += [part, gap]
        size += len(part) + len(gap)
        while size >= needed:
            data = b"".join(held).lstrip(b"\r\n")  # a record starts here; line ends before it mean nothing
            held, size, needed = [data], len(data), 1
            end = data.find(gap) + len(gap)
            if end < len(gap):
                needed = size + 1
                break
            fields = _fields(data[:end])
            needed = end + int(fields["content-length"]) + len(gap)
            if size >= needed:
                yield fields, data[:needed]
                held, size, needed = [data[needed:]], size - needed, 1


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def normalise(spark: SparkSession, streams: str, path: str) -> DataFrame:
    """Rewrite the gzip streams of a folder with one member per record; returns their index, stored below path.

    A stream is read by one task, in pieces, and never held whole. A task that runs again writes a new archive,
    and the index names only those of tasks that ended well.
    """
    lines = spark.read.option("lineSep", BREAK).text(streams)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary"))

    def run(batches):
        rows = ((file, value) for batch in batches for file, value in zip(
            batch.column("file").to_pylist(), (v.as_py() for v in batch.column("value")), strict=True))
        row = next(rows, None)
        while row:
            current, index, at = row[0], [], 0

            def parts():
                nonlocal row
                while row and row[0] == current:
                    yield row[1]
                    row = next(rows, None)

            archive = f"{path}/{uuid.uuid4().hex}.warc.gz"
            store, place = _opened(archive)
            store.create_dir(place.rpartition("/")[0])
            with store.open_output_stream(place, compression=None) as out:
                for fields, record in split_records(parts()):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    index.append((fields["warc-record-id"][len("<urn:page:") : -1] or None, archive, at, len(member)))
                    at += len(member)
                    if len(index) == 10_000:
                        yield _index_batch(index)
                        index = []
            if index:
                yield _index_batch(index)

    lines.mapInArrow(run, INDEX).write.parquet(f"{path}/index")
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["page_id", "archive", "offset", "length"])


def read_records(index: DataFrame) -> DataFrame:
    """What the records of index rows say: page, size and digest of the full payload, type, and the page referred to.

    The digest of a response is computed from the payload that was read.
    """

    def run(batches):
        name, source = None, None
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    if source:
                        source.close()
                    name = row["archive"]
                    store, place = _opened(name)
                    source = store.open_input_file(place)
                source.seek(row["offset"])
                header, _, payload = gzip.decompress(source.read(row["length"])).partition(BREAK.encode())
                fields = _fields(header)
                digest, size, origin = fields["warc-payload-digest"][5:], int(fields["x-payload-length"]), None
                if fields["warc-type"] == "revisit":
                    origin = int(fields["warc-refers-to"][len("<urn:page:") : -1])
                else:
                    payload = payload[: -len(BREAK)]
                    digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                rows.append((row["page_id"] and int(row["page_id"]), size, digest, fields["warc-type"], origin))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = [field.split()[0] for field in RECORDS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        if source:
            source.close()

    # each task reads a run of neighbours
    return index.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(run, RECORDS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read all records back."""
    folder = shared_path(spark, "archives", uuid.uuid4().hex)
    write_streams(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    return read_records(normalise(spark, f"{folder}/streams", f"{folder}/records"))
