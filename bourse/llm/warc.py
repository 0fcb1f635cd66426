"""WARC archives of web pages: write captures as records, read and assemble them.

A capture is three records: the response with the page, the request that
fetched it and metadata.  Request and metadata name the response in their
``WARC-Concurrent-To`` field.  Reading joins the three again and gives one
nested row per capture.

Of captures with equal payloads of at least ``least_bytes`` bytes only the one
with the largest page id stores the payload; the others are ``revisit`` records
that refer to it.  A NULL page counts as empty, a NULL address is written as an
empty one, NULL ids are smallest, and repeated rows are captures of their own.

Archives are Spark text output: every file holds whole records, ``max_captures``
captures at most, gzip-compressed as one stream.  Readers take a file at a time.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.plans.stages import Workspace
from bourse.sources.files import read_table

MAX_CAPTURES = 20_000
_END = "\r\n\r\n"  # what ends a record's header, and after its content the record


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(kind: str, page_id: int | None, row: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{page_id}/{row}')}>"


def _record(kind: str, name: str, content: bytes, fields: dict[str, str]) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}",
             *[f"{k}: {v}" for k, v in fields.items()], f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + _END.encode() + content


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each capture's three records, joined by record ends."""
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            payload = page["payload"] or b""
            address = " ".join((page["url"] or "").split())
            name = _record_id("response", page["page_id"], page["row"])
            about = {"WARC-Target-URI": address, "WARC-Date": "1970-01-01T00:00:00Z",
                     "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{_END}".encode()
            first = page["first"]
            if first is None or (first["page_id"], first["row"]) == (page["page_id"], page["row"]):
                response = _record("response", name, head + payload, about)
            else:
                about["WARC-Refers-To"] = _record_id("response", first["page_id"], first["row"])
                response = _record("revisit", name, head, about)
            beside = {"WARC-Concurrent-To": name, "WARC-Target-URI": address, "WARC-Date": about["WARC-Date"]}
            request = _record("request", _record_id("request", page["page_id"], page["row"]),
                              f"GET {address} HTTP/1.1{_END}".encode(), beside)
            known = b"" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n".encode()
            metadata = _record("metadata", _record_id("metadata", page["page_id"], page["row"]), known, beside)
            out.append(_END.encode().join([response, request, metadata]))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, max_captures: int = MAX_CAPTURES,
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write every row of ``pages`` as a capture to archives in the new ``folder``."""
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"),
        F.monotonically_increasing_id().alias("row"))
    # One small row per payload that occurs more than once, so a payload that
    # many pages share is counted before anything is shuffled.
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.sha1("payload").alias("same")).agg(
            F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("captures"))
        .where("captures > 1").select("same", "first")
    )
    joined = rows.join(repeated, (F.sha1("payload") == F.col("same")) & (F.octet_length("payload") >= least_bytes), "left")
    (
        joined.select("page_id", "url", "payload", "row", "first")
        .mapInArrow(_records, "value binary").select(F.col("value").cast("string"))
        .write.option("lineSep", _END).option("compression", "gzip")
        .option("maxRecordsPerFile", max_captures).text(folder)
    )


_RECORDS = "id string, kind string, beside string, refers string, url string, digest string, bytes bigint, content binary"
_FIELDS = {"id": "warc-record-id", "kind": "warc-type", "beside": "warc-concurrent-to", "refers": "warc-refers-to",
           "url": "warc-target-uri"}


def _parse(with_payload: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                data = io.BytesIO(file.as_py())
                stream = gzip.GzipFile(fileobj=data) if data.getbuffer()[:2] == b"\x1f\x8b" else data
                yield from _batches(io.BufferedReader(stream), with_payload)

    return parse


def _batches(stream: io.BufferedReader, with_payload: bool, size: int = 1000) -> Iterator[pa.RecordBatch]:
    types = pa.schema([(n, pa.int64() if n == "bytes" else pa.binary() if n == "content" else pa.string())
                       for n in [f.split()[0] for f in _RECORDS.split(", ")]])
    rows = []
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = _header(iter(stream.readline, b""))
        content = stream.read(int(fields["content-length"]))
        row = {n: fields.get(f) for n, f in _FIELDS.items()} | {"digest": None, "bytes": None, "content": content}
        if row["kind"] in ("response", "revisit"):
            head, _, payload = content.partition(_END.encode())
            stored = row["kind"] == "response"
            row["bytes"] = len(payload) if stored else int(_header(iter(head.split(b"\r\n")[1:]))["content-length"])
            row["digest"] = payload_digest(payload) if stored else fields["warc-payload-digest"].removeprefix("sha1:")
            row["content"] = payload if stored and with_payload else None
        rows.append(row)
        if len(rows) == size:
            yield pa.RecordBatch.from_pylist(rows, types)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, types)


def _header(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_captures(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per capture: ``url`` and nested ``response``, ``request`` and ``metadata``.

    A capture without a request or metadata record has NULL there.  The
    response of a revisit has the id of the response that it ``refers`` to.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse(with_payload), _RECORDS)
    responses = records.where(F.col("kind").isin("response", "revisit")).select(
        F.col("id").alias("capture"), "url",
        F.struct("id", "kind", "refers", "digest", "bytes", F.col("content").alias("payload")).alias("response"))

    def beside(kind: str) -> DataFrame:
        return records.where(F.col("kind") == kind).select(
            F.col("beside").alias("capture"), F.struct("id", F.col("content").cast("string").alias("content")).alias(kind))

    return responses.join(beside("request"), "capture", "left").join(beside("metadata"), "capture", "left").drop("capture")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages table to archives, read them back and report each capture."""
    workspace = Workspace(spark, "warc")
    archives = f"{workspace.folder}/archives"
    write_archives(read_table(spark, folder, "pages"), archives)
    captures = workspace.save(read_captures(spark, archives, with_payload=False).select(
        F.regexp_extract("metadata.content", r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "response.id", "response.bytes", "response.digest", "response.kind", "response.refers"), "captures")
    originals = captures.where("kind = 'response'").select(F.col("id").alias("refers"), F.col("page_id").alias("refers_to"))
    return captures.join(originals, "refers", "left").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), "refers_to")
