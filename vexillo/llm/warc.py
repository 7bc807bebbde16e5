"""WARC archives of captured pages: writing, reading back, and one ordered index over all of them."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vexillo.llm.loser_tree import merge_runs
from vexillo.operators.lookup import broadcast_if_small
from vexillo.session import checkpoint_dir

BREAK = "\r\n"
#: Pages per archive file, which bounds the file that one task reads.
PAGES_PER_ARCHIVE = 5_000
#: Index entries merged in one task, on average.
ENTRIES_PER_RANGE = 200_000
#: Repeated payloads that are sent to every executor; a longer list is joined by shuffling.
MAX_BROADCAST_REPEATS = 200_000

INDEX = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32: each 5 hexadecimal digits give 4 characters."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", captured: Column | None = None
) -> None:
    """Writes every page as a WARC record into new archive files in ``folder``.

    Of equal payloads, the page with the largest key becomes a response and
    the others revisit it, with headers only. A null payload is empty. Pages
    without a capture time get one second per key after the start of 2026.
    Keys are whole numbers; pages that share key and payload are all responses
    or all revisits. The folder must not exist yet.
    """
    checkpoint_dir(pages.sparkSession)
    captured = F.timestamp_seconds(F.lit(1_767_225_600) + F.col(key)) if captured is None else captured
    body = F.coalesce(F.col(payload), F.lit(""))
    utc = F.to_utc_timestamp(F.coalesce(captured, F.timestamp_seconds(F.lit(1_767_225_600))), F.current_timezone())
    when = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # Characters that would break a header line are percent-encoded.
    target = F.regexp_replace(F.coalesce(F.col(url), F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    records = pages.select(F.col(key).alias("id"), body.alias("body"), when.alias("date"), target.alias("target"))
    records = records.withColumn("digest", base32_sha1(F.col("body")))
    repeats = records.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeats = repeats.select(F.col("digest").alias("_digest"), "original").checkpoint()
    records = records.join(broadcast_if_small(repeats, MAX_BROADCAST_REPEATS), F.col("digest") == F.col("_digest"), "left")

    revisit = F.col("original") > F.col("id")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=UTF-8{BREAK}Content-Length: "),
        F.octet_length("body"),
        F.lit(BREAK * 2),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    refers = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{BREAK}WARC-Refers-To: <urn:page:"),
        F.col("original"),
        F.lit(f">{BREAK}"),
    )
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{BREAK}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">{BREAK}WARC-Date: "), F.col("date"),
        F.lit(f"{BREAK}WARC-Target-URI: "), F.col("target"),
        F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(BREAK),
        F.when(revisit, refers).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}Content-Length: "), F.octet_length(block),
        F.lit(BREAK * 2),
    )
    # A record ends with two line breaks, which is how the text writer ends a row.
    lines = records.select(F.concat(header, block).alias("value")).write.option("lineSep", BREAK * 2)
    lines.option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split(BREAK)
    return dict(line.split(": ", 1) for line in lines[1:] if ": " in line)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def url_key(url: str) -> str:
    """The host's labels in reverse order, then the rest, so that pages of one domain sort together."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def read_records(archive: memoryview, name: str) -> Iterator[tuple]:
    """Index entries of the records in one archive, in file order; a damaged payload raises an error."""
    view, at = bytes(archive), 0
    while at < len(view):
        body = view.index(b"\r\n\r\n", at) + 4
        warc = _fields(view[at:body])
        end = body + int(warc["Content-Length"])
        payload = view.index(b"\r\n\r\n", body, end) + 4
        http = _fields(view[body:payload])
        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http["Content-Length"])
        if warc["WARC-Type"] == "response":
            content = view[payload:end]
            found = base64.b32encode(hashlib.sha1(content).digest()).decode()
            if (len(content), found) != (size, digest):
                raise ValueError(f"{name}: the payload at byte {at} does not match its header")
        yield (
            url_key(warc["WARC-Target-URI"]), warc["WARC-Date"], _page(warc["WARC-Record-ID"]), warc["WARC-Type"],
            _page(warc.get("WARC-Refers-To")), size, digest, name, at,
        )
        at = end + 4


def _order(entry: tuple) -> tuple:
    url, date, page = entry[:3]
    return url, date, -1 if page is None else page


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, ordered by URL key and capture time.

    Each archive gives a locally sorted run. The runs are cut into key ranges,
    and in every range their parts are merged by a loser tree. A busy URL is
    spread over ranges by time.
    """
    checkpoint_dir(spark)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                name = path.as_py().rsplit("/", 1)[-1]
                entries = sorted(read_records(memoryview(content.as_buffer()), name), key=_order)
                yield _batch(entries, range(len(entries)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    entries = files.mapInArrow(runs, f"{INDEX}, place long").checkpoint()
    ranges = -(-entries.count() // ENTRIES_PER_RANGE) or 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns[:-1]), strict=True):
                parts.setdefault(entry[7], []).append(entry)
        merged = list(merge_runs(list(parts.values()), key=_order))
        yield _batch(merged)

    ranged = entries.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "offset")
    return ranged.sortWithinPartitions("archive", "place").mapInArrow(merge, INDEX)


def _batch(entries: list[tuple], places: range | None = None) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [part.split(" ")[0] for part in INDEX.split(", ")]
    columns = list(zip(*entries, strict=True)) or [()] * len(types)
    arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    if places is not None:
        arrays, names = [*arrays, pa.array(places, pa.int64())], [*names, "place"]
    return pa.RecordBatch.from_arrays(arrays, names=names)
