"""WARC archives: pages written as records by Spark's text writer, and read back from their segments.

Writing: payloads that occur more than once are stored once; the others are ``revisit`` records. A
response is an HTTP message with chunked transfer framing. Messages longer than a segment are cut
into a first record and ``continuation`` records.

Reading: continuation records are grouped by the identifier of their first record, put in order of
their segment number and joined; the result counts only if no segment is missing and the length
equals the stated total. Then the chunked framing is taken off.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD_END = CRLF * 2
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
# With the segment length this bounds an archive file to 64 MB before compression, as a reading task holds one file.
RECORDS_PER_FILE = 2_000
# Shorter payloads are always stored: a revisit record would save nothing.
LEAST_SHARED_BYTES = 100

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError where it is cut short."""
    out, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        at = end + 2
        if size == 0:
            return b"".join(out)
        if framed[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        out.append(framed[at : at + size])
        at += size + 2


def header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the smallest id with the same payload, null on that page itself."""
    keyed = pages.withColumn("digest", F.sha2("payload", 256))
    shared = (
        keyed.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
    )
    joined = keyed.join(shared, F.col("digest") == F.col("_digest"), "left")
    later = F.col("_first").isNotNull() & ~F.col("id").eqNullSafe(F.col("_first"))
    return joined.withColumn("refers_to", F.when(later, F.col("_first"))).drop("_digest", "_first", "_copies")


def write_archives(df: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per row of ``df`` to gzipped WARC files in ``folder``.

    Of equal payloads of at least 100 bytes the one with the smallest id is the response; rows that
    share that id are all responses, and a null id never is the smallest. Null html is an empty
    payload. Other columns are not written.
    """
    pages = df.select(
        F.col(id).cast("bigint").alias("id"),
        F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    )

    @F.pandas_udf("array<binary>")
    def segments(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for payloads in batches:
            messages = (HTTP_HEAD + chunked(bytes(p)) for p in payloads)
            yield pd.Series([[m[i : i + SEGMENT_BYTES] for i in range(0, len(m), SEGMENT_BYTES)] for m in messages])

    repeat = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF), header("Content-Length", F.octet_length("payload")), F.lit(CRLF))
    rows = (
        with_first_copy(pages)
        .withColumn("name", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("#"), F.monotonically_increasing_id(), F.lit(">")))
        .withColumn("parts", F.when(F.col("refers_to").isNotNull(), F.array(repeat.cast("binary"))).otherwise(segments("payload")))
        .withColumns({"n": F.size("parts"), "total": F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + F.octet_length(p))})
        .select("url", "digest", "refers_to", "name", "n", "total", F.posexplode("parts").alias("k", "part"))
    )
    first, cut = F.col("k") == 0, F.col("n") > 1
    part_name = F.concat(F.expr("left(name, length(name) - 1)"), F.lit("."), F.col("k") + 1, F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1" + CRLF),
        header("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")),
        header("WARC-Record-ID", F.when(first, F.col("name")).otherwise(part_name)),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), F.col("digest")))),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        header("WARC-Segment-Number", F.when(cut, F.col("k") + 1)),
        header("WARC-Segment-Origin-ID", F.when(~first, F.col("name"))),
        header("WARC-Segment-Total-Length", F.when(cut & (F.col("k") == F.col("n") - 1), F.col("total"))),
        header("Content-Type", F.when(first, "application/http; msgtype=response")),
        header("Content-Length", F.octet_length("part")),
        F.lit(CRLF),
    )
    # The writer puts the end of a record behind each row; a cast keeps the segment's bytes as they are.
    records = rows.select(F.concat(head, F.col("part").cast("string")).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]
        at += len(RECORD_END)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the gzipped archives of ``folder``: ``fields`` and ``block``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                found = list(parse_records(gzip.decompress(content)))
                for i in range(0, len(found), 200):
                    yield pd.DataFrame(found[i : i + 200], columns=["fields", "block"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInPandas(parse, "fields map<string,string>, block binary")


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: ``fields`` of the first segment, the joined ``block``, and whether it is ``complete``.

    Only segmented records are shuffled. A record that misses a segment, or whose length differs
    from the stated total, has a null block and is not complete. A segment found twice counts once.
    """
    number = F.col("fields")["warc-segment-number"]
    whole = records.where(number.isNull()).withColumn("complete", F.lit(True))
    parts = records.where(number.isNotNull()).select(
        F.coalesce(F.col("fields")["warc-segment-origin-id"], F.col("fields")["warc-record-id"]).alias("origin"),
        number.cast("int").alias("number"),
        F.col("fields")["warc-segment-total-length"].cast("bigint").alias("total"),
        "fields",
        "block",
    )
    grouped = parts.groupBy("origin").agg(
        F.min_by("fields", "number").alias("fields"),
        F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("segments"),
    )
    joined = F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")
    numbers = F.transform("segments", lambda s: s["number"])
    complete = (numbers == F.sequence(F.lit(1), F.size("segments"))) & (F.octet_length("block") == F.col("total"))
    tested = grouped.withColumn("block", joined).withColumn("complete", F.coalesce(complete, F.lit(False)))
    return whole.unionByName(tested.select("fields", F.when(F.col("complete"), F.col("block")).alias("block"), "complete"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of the archives in ``folder``.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits and for
    incomplete records), ``payload_bytes``, ``payload_digest`` (computed from the payload read; for
    revisits both are as recorded) and ``complete``.
    """

    @F.pandas_udf("payload binary, length bigint")
    def message(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(block: bytes | None) -> tuple[bytes | None, int | None]:
            if block is None:
                return None, None
            head, _, body = bytes(block).partition(b"\r\n\r\n")
            if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head):
                body = unchunked(body)
                return body, len(body)
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            return (body or None), int(length[1]) if length else len(body)

        for blocks in batches:
            yield pd.DataFrame([one(b) for b in blocks], columns=["payload", "length"]).astype({"length": "Int64"})

    fields = F.col("fields")
    page = lambda name: F.regexp_extract(fields[name], r"<urn:page:(-?\d*)", 1).try_cast("bigint")
    recorded = F.regexp_replace(fields["warc-payload-digest"], "^sha256:", "")
    return (
        reassemble(read_records(spark, folder))
        .withColumn("message", message("block"))
        .select(
            page("warc-record-id").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            page("warc-refers-to").alias("refers_to"),
            F.col("message.payload").alias("payload"),
            F.col("message.length").alias("payload_bytes"),
            F.coalesce(F.sha2("message.payload", 256), recorded).alias("payload_digest"),
            "complete",
        )
    )
