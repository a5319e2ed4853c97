"""Web pages as WARC archives that store each payload once.

A crawl meets the same page under many addresses. The first record of a payload is a
response with the whole page; all others are revisit records, which hold headers and
point at that response. Only narrow headers are grouped by payload. The pages
themselves move once, into archives of similar size.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Between two records stand two line ends.
RECORD_END = "\r\n\r\n"
ARCHIVE_BYTES = 64 << 20
BATCH_BYTES = 16 << 20


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a text's UTF-8 bytes, as WARC headers give it."""
    hexadecimal = F.sha1(payload.cast("binary"))
    letters = []
    for start in range(1, 41, 10):
        # Ten hexadecimal digits are eight of base 32.
        number = F.conv(F.substring(hexadecimal, start, 10), 16, 10).cast("long")
        letters += [F.substring(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31).cast("int") + 1, F.lit(1))
                    for shift in range(35, -1, -5)]
    return F.concat(*letters)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` (page_id, payload_digest, payload_check, payload_bytes) with refers_to: the
    smallest page_id with the same payload, null for that page itself.

    Payloads below ``min_bytes`` refer to nothing. payload_check is a second digest,
    so that two pages made to share one SHA-1 stay apart.
    """
    payload = ["payload_digest", "payload_check", "payload_bytes"]
    # Payloads met once need no join; of the others one row each is left.
    originals = (headers.where(F.col("payload_bytes") >= min_bytes).groupBy(*payload)
                 .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
                 .where("pages > 1").drop("pages"))
    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return headers.join(originals, payload, "left").withColumn("refers_to", original).drop("original")


def _header(name: str, value: Column) -> Column:
    """One header line, none for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    """A record's identifier, which follows from its page so that revisits can name it."""
    digits = F.md5(F.concat(F.lit("page "), page_id.cast("string")).cast("binary"))
    groups = [F.substring(digits, start, size) for start, size in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def warc_record(written_at: str) -> Column:
    """The text of a page's record, from page_id, url, html, payload_digest, payload_bytes and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # A line end or blank in an address would end its header.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Date", F.lit(written_at)),
        _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("Page-ID", F.col("page_id").cast("string")),
        _header("Refers-To-Page-ID", F.col("refers_to").cast("string")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, written_at: str = "2027-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped WARC files under ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty payload and a null
    url gives no address. Rows without page_id are responses unless an equal page has one. Rows
    that repeat a page_id and its payload are alike: all responses or all revisits.
    Files hold as many pages as have some ``archive_bytes`` on average, before compression.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("payload_digest"),
                           F.octet_length(html).cast("long").alias("payload_bytes"))
    headers = materialize(records.select("page_id", "payload_digest", "payload_bytes",
                                         F.sha2(F.col("html").cast("binary"), 256).alias("payload_check")), "page-headers")
    revisits = resolve_revisits(headers, min_bytes).where("refers_to IS NOT NULL")
    pages_each = headers.agg(F.greatest(F.lit(1), F.floor(archive_bytes / F.avg(F.col("payload_bytes") + 1)))).first()[0] or 1
    place = ["page", "payload_digest"]
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
    revisits = revisits.select(page, "payload_digest", "refers_to").distinct()
    # The narrow side is looked up by hash, so the pages need no sorting.
    (records.select("*", page).join(revisits.hint("shuffle_hash"), place, "left")
     .select(warc_record(written_at).alias("record")).write.option("maxRecordsPerFile", pages_each)
     .option("lineSep", RECORD_END).option("compression", "gzip").text(folder))


def parse_records(archive: io.BufferedIOBase):
    """Headers and block of each record of an open WARC file, read by their stated lengths."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b": ")
            headers[name.decode()] = value.decode("utf-8", "replace")
        block = archive.read(int(headers["Content-Length"]))
        archive.read(len(RECORD_END))
        yield headers, block


ARCHIVED = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                      ("intact", pa.bool_())])


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload, intact of every record under ``folder``.

    payload is null for revisits, and for all records without ``payloads``. intact says
    whether a response's payload has the digest and length that its headers state.
    """
    def described(headers: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        stored = headers["WARC-Type"] == "response"
        page, original = (headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
        return {"page_id": page and int(page), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
                "refers_to": original and int(original), "payload_digest": digest, "payload_bytes": stated,
                "payload": payload if stored and payloads else None,
                "intact": (len(payload) == stated and b32encode(hashlib.sha1(payload).digest()).decode() == digest) if stored else None}

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in parse_records(io.BufferedReader(gzip.open(pa.BufferReader(content.as_buffer())))):
                    rows.append(described(headers, block))
                    held += len(block) + 200
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARCHIVED)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, ARCHIVED)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                                  "payload_bytes long, payload binary, intact boolean")
