"""Write web pages to WARC archives and read them back as a table of chunks.

A record never has to fit in memory as one value when it is read: its payload
arrives as rows of record identifier and chunk number, each with the digest of
the payload up to there.  The last chunk of a record has the whole digest.

Archives are written by the tasks of a Spark job to a folder that all executors
share.  Names are unique to an attempt, and only the files of attempts that
succeeded are listed in the table of archives, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import new_work_dir, staged


CHUNK_BYTES = 1 << 20
#: An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Payloads of fewer bytes are always stored.
MIN_REVISIT_BYTES = 0
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int64()),
    ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_()),
])


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def records_of_pages(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """What to write for each row of page_id, url and html.

    Of equal payloads, the page with the smallest page_id is stored and the
    others refer to it.  A repeated row refers to its own page.  Pages
    without an id cannot be referred to and are stored.  A null html is empty.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    found = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = rows.select("page_id", "digest").join(found, "digest").where("page_id >= first").distinct()
    nth = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    stored = F.col("first").isNull() | ((F.col("page_id") == F.col("first")) & (F.col("nth") == 1))
    return rows.join(repeats, ["page_id", "digest"], "left").withColumn("nth", nth).select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("none:"), F.hex("digest")))).alias("record_id"),
        F.when(~stored, F.concat(F.lit("urn:page:"), "first")).alias("refers_to"),
        "url", "digest", "payload",
    )


def _heading(record_id: str, refers_to: str | None, url: str | None, digest: bytes, size: int) -> bytes:
    """The WARC and HTTP headers of a record; a revisit has no more than these."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base32_digest(digest)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    lines.append(f"Content-Length: {len(http) + (0 if refers_to else size)}")
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records to compressed archives in ``folder``; returns the table of their paths.

    ``folder`` is a path or URI that pyarrow can write from every executor.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        sink, path, written, count = None, "", 0, 0
        for batch in batches:
            for record_id, refers_to, url, digest, payload in zip(*batch.columns):
                if sink is None:
                    path, written, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = files.open_output_stream(path, compression=None)
                body = memoryview(payload.as_buffer())
                heading = _heading(record_id.as_py(), refers_to.as_py(), url.as_py(), digest.as_py(), len(body))
                with gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0) as member:
                    member.write(heading)
                    for at in range(0, 0 if refers_to.is_valid else len(body), CHUNK_BYTES):
                        member.write(body[at : at + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
                written, count = written + len(body), count + 1
                if written >= ARCHIVE_BYTES:
                    sink.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
                    sink = None
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return staged(records.select("record_id", "refers_to", "url", "digest", "payload").mapInArrow(write, "path string, records long"), "archives")


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def chunks_of(stream) -> Iterator[tuple]:
    """Rows of the chunk table for the records of one open archive."""
    while version := stream.readline():
        if not version.strip():
            continue
        record = _headers(stream)
        stream.readline()
        http = _headers(stream)
        name = record["warc-record-id"].strip("<>")
        size = int(http["content-length"])
        if record["warc-type"] == "revisit":
            digest = record["warc-payload-digest"].removeprefix("sha1:")
            yield name, "revisit", record["warc-refers-to"].strip("<>"), 0, b"", size, digest, True
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(CHUNK_BYTES, size - done))
            if len(data) < min(CHUNK_BYTES, size - done):
                raise ValueError(f"record {name} ends after {done + len(data)} of {size} bytes")
            digest.update(data)
            done += len(data)
            yield name, "response", None, chunk, data, done, base32_digest(digest.digest()), done == size
            chunk += 1
            if done == size:
                break


def read_chunks(archives: DataFrame) -> DataFrame:
    """The payloads of all records as chunks.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and
    including the chunk; for a revisit, they are those of the record it refers to.
    """

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CHUNKS.types)], schema=_CHUNKS)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column(0).to_pylist():
                files, place = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in chunks_of(stream):
                        rows.append(row)
                        size += len(row[4])
                        if size >= 8 * CHUNK_BYTES or len(rows) >= 5000:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    types = "record_id string, record_type string, refers_to string, chunk long, data binary, payload_bytes long, payload_digest string, is_last boolean"
    return archives.select("path").mapInArrow(read, types)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives, and report each record with its payload's size and digest."""
    records = records_of_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    archives = write_archives(records, new_work_dir(spark, "warc"))
    one_each = archives.repartition(max(1, archives.count()), "path")
    page = lambda name: F.expr(f"try_cast(substring({name}, 10) as bigint)")
    return read_chunks(one_each).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
