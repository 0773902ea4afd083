"""Web archives: write pages as WARC 1.1 records, read them back, assemble captures.

Each capture is three records: the request, the response (or a revisit, when an equal
payload is stored already), and metadata. The request and the metadata name the response
in ``WARC-Concurrent-To``; reading joins the three through it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlake.llm.common import broadcast_if_small, cut

END = "\r\n\r\n"
# An archive file holds at most so many captures, and fewer when pages are so large that they could
# pass its size before compression; Spark reads files of up to 2 GB.
CAPTURES_PER_FILE, FILE_BYTES = 10_000, 1 << 30


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hex digits are four digits of base 32."""
    hexed = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str | Column, headers: dict[str, Column], block: Column) -> Column:
    """A record as text, without its closing line ends; headers with a null value are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_warc(pages: DataFrame, folder: str, captured_at: str, min_payload: int = 0) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) into new gzip files in ``folder``.

    Of rows with equal payloads of at least ``min_payload`` bytes, those with the largest
    ``page_id`` hold the payload and the others refer to it. A null html is an empty
    payload. A referring record names the other's URI and date, as any reader expects. Spark's committer writes the files, so a lost executor leaves no partial file.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", base32_sha1(F.col("html").cast("binary")))
    stored = (rows.where(F.octet_length("html") >= min_payload).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.max_by("url", "page_id").alias("first_url"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(broadcast_if_small(cut(stored)), "digest", "left").select(
        "*", *[F.uuid().alias(name) for name in ("id", "request_id", "metadata_id")])
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    uri_of = lambda url: F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.lit("urn:unknown"))
    uri = uri_of("url")
    response_id, request_id, metadata_id = [F.concat(F.lit("<urn:uuid:"), F.col(name), F.lit(">")) for name in ("id", "request_id", "metadata_id")]
    common = {"WARC-Date": F.lit(captured_at), "WARC-Target-URI": uri}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    response = record(F.when(revisit, "revisit").otherwise("response"), common | {
        "WARC-Record-ID": response_id, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To-Target-URI": F.when(revisit, uri_of("first_url")), "WARC-Refers-To-Date": F.when(revisit, F.lit(captured_at)),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }, F.when(revisit, http).otherwise(F.concat(http, "html")))
    request = record("request", common | {
        "WARC-Record-ID": request_id, "WARC-Concurrent-To": response_id,
        "Content-Type": F.lit("application/http; msgtype=request"),
    }, F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{END}")))
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                         F.concat(F.lit("payload-length: "), F.octet_length("html").cast("string")),
                         F.when(revisit, F.concat(F.lit("refers-to-page: "), F.col("first").cast("string"))))
    metadata = record("metadata", common | {
        "WARC-Record-ID": metadata_id, "WARC-Concurrent-To": response_id,
        "Content-Type": F.lit("application/warc-fields"),
    }, fields)
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    captures = max(1, min(CAPTURES_PER_FILE, FILE_BYTES // (largest + 1)))
    rows.select(F.concat_ws(END, request, response, metadata).alias("value")).write.mode("errorifexists").options(
        lineSep=END, compression="gzip", maxRecordsPerFile=captures).text(folder)


RECORDS = ("id string, type string, capture string, uri string, digest string, payload_length long, "
           "payload binary, fields map<string,string>")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one gzip archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, file.read(int(headers["content-length"]))


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``.

    ``capture`` is the id of the response that a record belongs to. ``digest`` and
    ``payload_length`` of a response come from the payload itself. Without ``payloads``,
    that column is null and stays out of shuffles.
    """

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind, own = headers["warc-type"], headers["warc-record-id"]
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        length, payload, fields = None, None, None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "metadata":
            pairs = (line.partition(": ") for line in block.decode("utf-8", "replace").split("\r\n") if line)
            fields = [(name, value) for name, _, value in pairs]
        return (own, kind, headers.get("warc-concurrent-to", own), headers.get("warc-target-uri"), digest, length,
                payload if payloads else None, fields)

    types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_records(content.as_py()):
                    rows.append(row(headers, block))
                    size += len(block)
                    if len(rows) == 1000 or size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its id and the structs ``request``, ``response`` and ``metadata``.

    Records meet through the response that they are concurrent to, in one shuffle. A record
    that is missing is a null struct. Columns that later steps don't read are left out of it.
    """
    def part(kinds: tuple[str, ...], columns: tuple[str, ...]) -> list[Column]:
        return [F.first(F.when(F.col("type").isin(*kinds), F.col(c)), ignorenulls=True).alias(f"{kinds[0]}_{c}") for c in columns]

    parts = {"request": (("request",), ("id", "uri")),
             "response": (("response", "revisit"), ("id", "type", "uri", "digest", "payload_length", "payload")),
             "metadata": (("metadata",), ("id", "fields"))}
    joined = records.groupBy("capture").agg(*[c for kinds, columns in parts.values() for c in part(kinds, columns)])
    return joined.select("capture", *[
        F.when(F.col(f"{name}_id").isNotNull(), F.struct(*[F.col(f"{name}_{c}").alias(c) for c in columns])).alias(name)
        for name, (_, columns) in parts.items()])
