"""Web pages written to WARC archives and read back in bounded pieces.

A payload is a table of chunks, named by record and chunk number. Each chunk
becomes one archive record: the first a response (or a revisit, if a later page
has the same payload), the others its continuations. The reader hands out the
same table, with the length and digest of each payload up to each chunk, and
never holds more than a chunk.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import work_dir
from rillflow.sources.tables import table_path

#: Ends headers and records. Archive files are text whose lines end so.
BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK

CHUNK = "page_id long, record_type string, refers_to long, chunk long, is_last boolean, payload binary, payload_bytes long, payload_digest string"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: each 5 hex digits are 4 characters."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html) with payload, digest, size and refers_to: the
    largest page_id with an equal payload, if that is another page and the
    payload has at least `least_bytes` bytes. Null html is an empty payload."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    pages = pages.withColumn("size", F.octet_length("payload"))
    thin = pages.where(F.col("size") >= least_bytes).select("page_id", "digest")
    latest = thin.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    repeats = thin.join(latest, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    repeats = repeats.distinct().toDF("_digest", "_page_id", "refers_to")
    same = (F.col("digest") == F.col("_digest")) & F.col("page_id").eqNullSafe(F.col("_page_id"))
    return pages.join(repeats, same, "left").drop("_digest", "_page_id")


def write_archive(records: DataFrame, path: str, chunk_chars: int = 1 << 20) -> None:
    """Write page_records to gzip-compressed WARC files in the new folder `path`."""
    kept = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    count = F.greatest(F.ceil(F.length("payload") / chunk_chars), F.lit(1)).cast("int")
    chunks = records.withColumn("payload", kept).withColumn("chunks", count)
    chunks = chunks.select("*", F.explode(F.sequence(F.lit(1), "chunks")).alias("chunk"))
    part = F.substring("payload", (F.col("chunk") - 1) * chunk_chars + 1, F.lit(chunk_chars))
    first, revisit = F.col("chunk") == 1, F.col("refers_to").isNotNull()
    block = F.when(first & ~revisit, F.concat(F.lit(HTTP), part)).when(revisit, "").otherwise(part)
    chunks = chunks.withColumn("block", block)
    name = lambda page, chunk: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), chunk, F.lit(">"))
    field = lambda key, value: F.concat(F.lit(f"\r\n{key}: "), value.cast("string"))
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").when(first, "response").otherwise("continuation"),
        field("WARC-Record-ID", name("page_id", F.col("chunk").cast("string"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        F.when(first, field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", name("refers_to", F.lit("1"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("X-Payload-Length", F.col("size")),
        )),
        F.when(F.col("chunks") > 1, F.concat(field("WARC-Segment-Number", F.col("chunk")), field("X-Segment-Count", F.col("chunks")))),
        F.when(~first, field("WARC-Segment-Origin-ID", name("page_id", F.lit("1")))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block")),
    )
    lines = chunks.select(F.concat(header, F.lit(BREAK), "block"))
    lines.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


class Stream:
    """Bytes of archive files, from the text lines that Spark reads."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest, self.end = lines, b"", BREAK.encode()

    def header(self) -> str | None:
        """The next header, or None at the end."""
        while self.end not in (head := self.rest.lstrip(b"\r\n")):
            line = next(self.lines, None)
            if line is None:
                return None
            self.rest = head + line + self.end
        head, _, self.rest = head.partition(self.end)
        return head.decode()

    def take(self, size: int) -> bytes:
        """The next bytes, joined once however many lines they come in."""
        parts, held = [self.rest], len(self.rest)
        while held < size and (line := next(self.lines, None)) is not None:
            parts += [line, self.end]
            held += len(line) + len(self.end)
        whole = b"".join(parts)
        self.rest = whole[size:]
        return whole[:size]


def chunk_rows(lines: Iterator[bytes]) -> Iterator[tuple]:
    """The chunk table of the archive's records, in order, as tuples of CHUNK's columns."""
    stream = Stream(lines)
    digest, total = hashlib.sha1(), 0
    while (head := stream.header()) is not None:
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        kind, block = fields["WARC-Type"], stream.take(int(fields["Content-Length"]))
        page, _, chunk = fields["WARC-Record-ID"].removeprefix("<urn:page:").rstrip(">").rpartition(":")
        page_id, chunk = int(page) if page else None, int(chunk)
        if kind == "revisit":
            refers_to = int(fields["WARC-Refers-To"].removeprefix("<urn:page:").rpartition(":")[0])
            known = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            yield page_id, kind, refers_to, chunk, True, b"", int(fields["X-Payload-Length"]), known
            continue
        if kind == "response":
            digest, total = hashlib.sha1(), 0
            block = block[block.index(stream.end) + len(stream.end) :]
        digest.update(block)
        total += len(block)
        so_far = base64.b32encode(digest.digest()).decode()
        yield page_id, "response", None, chunk, chunk == int(fields.get("X-Segment-Count", 1)), block, total, so_far


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table (CHUNK) of the archives in a folder. Digest and length are those
    of the payload so far, so the row with `is_last` has them for the whole payload."""
    names = [field.split()[0] for field in CHUNK.split(", ")]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]
        rows, size = [], 0
        for row in chunk_rows(line for b in batches for line in b.column(0).to_pylist()):
            rows.append(row)
            size += len(row[5])
            if size > 4 << 20 or len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # Compressed files are not split, so that each is read in order by one task.
    lines = spark.read.option("lineSep", BREAK).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(chunks, CHUNK)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and report, from the archives, its payload's size and digest and whether it revisits another."""
    path = work_dir(spark, "warc")
    write_archive(page_records(spark.read.parquet(table_path(root, "pages"))), path)
    last = read_archive(spark, path).where("is_last")
    return last.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
