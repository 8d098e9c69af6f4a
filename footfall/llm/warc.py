"""Write pages to WARC archives, and read archives of any size in parallel without an index."""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.llm.corpus import clean_text
from footfall.llm.tasks import (
    Columns,
    create_file,
    map_partitions,
    create_output_folder,
    open_file,
)
from footfall.llm.warc_records import (
    BLANK_LINE,
    Record,
    base32,
    encode_record,
    parse_headers,
    parse_number,
    read_records_in_range,
)
from footfall.operators.lookups import bloom_semi_join
from footfall.operators.skew import hot_keys_from_counts, salted_join
from footfall.sources.storage import stage

SPLIT_BYTES = 64 * 2**20
DAMAGED = "damaged"

RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, url string, page_id bigint, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, http_header string, "
    "headers map<string, string>"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * 2**20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int = 3,
) -> int:
    """Archive the `page_id`, `url` and `html` of every row in a new folder, and return the number of records.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is stored as a
    response, and the others as revisit records that refer to it. Each task writes one file.

    Null html becomes an empty payload, and the header for a null id or URL is omitted. A page without an id is never
    a revisit target. Duplicate rows are all written, and all rows with the lowest id are responses. Characters that
    are invalid in a URL are percent-encoded. Other columns are ignored, and empty input produces no WARC files.
    """
    target = create_output_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("bigint"),
        clean_text("url").alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", F.sha1("payload"))

    eligible_df = df.where(F.length("payload") >= min_revisit_bytes)
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    ).alias("first")
    duplicates = stage(
        eligible_df.groupBy("digest")
        .agg(first_page, F.count("*").alias("count"))
        .where("count > 1")
    )
    keyed_df = df.withColumn("page", F.xxhash64("page_id", "url"))
    joined_df = salted_join(
        keyed_df,
        duplicates,
        "digest",
        "page",
        hot_keys_from_counts(duplicates, "digest"),
        "left",
    )
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")
    )
    records = joined_df.select(
        *df.columns,
        original["page_id"].alias("first_id"),
        original["url"].alias("first_url"),
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts = map_partitions(
        records, partial(_write_file, str(target), date, gzip_level), "records bigint"
    )
    total_records = record_counts.agg(F.sum("records")).first()[0] or 0
    (target / "_SUCCESS").write_text("")
    return total_records


def read_warc(
    spark: SparkSession,
    location: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the `.warc.gz` files at `location` into one row per record, with schema `RECORD_SCHEMA`.

    Files are split into ranges of `split_bytes`. Each task scans its range for gzip members, validates them, and
    reads the records that start in that range; the result does not depend on the split size.

    The payload of an HTTP record is its raw body. Its size and base32 SHA-1 are computed, except for revisits,
    where they come from the headers. Corrupt data fails the job or, if `strict` is false, becomes a row of type
    'damaged' that spans the bytes up to the next verifiable record.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(location).select("path", "length").where("length > 0")
    ranges = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        total_bytes // max(split_bytes, SPLIT_BYTES),
        2 * spark.sparkContext.defaultParallelism,
    )
    partitioned_df = ranges.repartitionByRange(n_partitions, "path", "start")
    return map_partitions(
        partitioned_df, partial(_read_ranges, split_bytes, strict), RECORD_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return the `page_id`, `url` and `html` of every response and revisit record from `read_warc`.

    A revisit gets the payload of a response with the same digest, or null html if there is none. Only revisited
    payloads are shuffled. Invalid UTF-8 bytes are replaced with U+FFFD, and duplicate records are preserved.
    """
    responses = records.where("record_type = 'response'")
    revisits = stage(
        records.where("record_type = 'revisit'").select(
            "page_id", "url", "payload_digest", "offset"
        )
    )
    digest_counts = stage(revisits.groupBy("payload_digest").count())
    matched_df = bloom_semi_join(
        responses.select("payload_digest", "payload"),
        digest_counts.select("payload_digest"),
    )
    payloads = matched_df.dropDuplicates(["payload_digest"])
    hot_keys = hot_keys_from_counts(digest_counts, "payload_digest")
    resolved_revisits = salted_join(
        revisits, payloads, "payload_digest", "offset", hot_keys, "left"
    )
    page_columns = [
        "page_id",
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    ]
    return responses.select(*page_columns).union(
        resolved_revisits.select(*page_columns)
    )


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, filename),
        "WARC-Date": date,
    }
    warcinfo_headers |= {
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with create_file(folder, filename) as file:
        file.write(
            encode_record(
                warcinfo_headers,
                b"software: footfall\r\nformat: WARC File Format 1.1\r\n",
                level,
            )
        )
        for count, page in enumerate(chain([first_page], pages), 1):
            file.write(encode_record(*_build_page_record(page, date), level))
    yield [[count]]


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(page['digest']))}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if page["first_id"] is None:
        return headers, http_header + page["payload"]
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, page["first_id"], page["first_url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["first_id"],
    }
    return headers | revisit_headers, http_header


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str) -> str | None:
    return quote(url, safe=punctuation) or None


def _read_ranges(
    split_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path, size, start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with open_file(path) as file:
            for record in read_records_in_range(
                file, size, start, min(start + split_bytes, size)
            ):
                if strict and not record.headers:
                    raise CheckFailed(
                        f"{path} is damaged from byte {record.offset} to {record.end}"
                    )
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    yield list(zip(*rows))


def _record_to_row(path: str, record: Record) -> tuple:
    headers = record.headers
    record_type = record.headers.get("warc-type", DAMAGED)
    http_header, payload = b"", record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if record_type in ("revisit", DAMAGED):
        size = parse_number(parse_headers(http_header).get("content-length"))
        digest = headers.get("warc-payload-digest", "").partition("sha1:")[2] or None
        payload = None
    else:
        size = len(payload)
        digest = base32(hashlib.sha1(payload).digest())
    return (
        path,
        record.offset,
        record.end - record.offset,
        record_type,
        headers.get("warc-record-id"),
        headers.get("warc-target-uri"),
        parse_number(headers.get("page-id")),
        parse_number(headers.get("refers-to-page-id")),
        size,
        digest,
        payload,
        http_header.decode(errors="replace") or None,
        list(headers.items()),
    )
