import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from footfall.errors import CheckFailed
from footfall.llm.plain_sql import ARCHIVE_RECORDS
from footfall.llm.queries import archived_pages
from footfall.llm.warc import read_warc, restore_pages, write_warc
from footfall.llm.warc_records import encode_record, read_records_in_range
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2025"},
        block,
        level,
    )


def read_in_splits(archive: bytes, split_bytes: int) -> list[bytes | None]:
    """Read the archive split by split and return each record's content block, or None for a corrupt record."""
    size, file = len(archive), io.BytesIO(archive)
    splits = (
        read_records_in_range(file, size, start, min(start + split_bytes, size))
        for start in range(0, size, split_bytes)
    )
    return [
        record.block if record.headers else None
        for records in splits
        for record in records
    ]


@pytest.mark.parametrize("split", [1, 2, 97, 4096, 70_000, 10**9])
def test_each_record_is_read_once_for_any_split_size_with_nested_archives(split):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(150))
    blocks = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        make_gzip_member(b"inner"),
        gzip.compress(b"WARC/1.1\r\n\r\n"),
        b"last",
    ]
    assert (
        read_in_splits(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [3, 50, 1000, 10**9])
def test_corruption_is_reported_once_without_losing_valid_records(split):
    # Synthetic corruption: leading garbage bytes and a truncated record.
    archive = (
        make_gzip_member(b"a")
        + make_gzip_member(b"b")
        + make_gzip_member(b"lost")[:-9]
        + make_gzip_member(b"c")
        + make_gzip_member(b"d")
    )
    assert read_in_splits(archive, split) == [b"a", b"b", None, b"c", b"d"]
    assert read_in_splits(b"junk" + make_gzip_member(b"a"), split) == [None, b"a"]


def test_strict_read_fails_on_corrupt_record(spark, tmp_path):
    (tmp_path / "cut off.warc.gz").write_bytes(
        make_gzip_member(b"a") + make_gzip_member(b"b")[:-1]
    )
    permissive_df = read_warc(spark, str(tmp_path), strict=False)
    assert [row.record_type for row in permissive_df.collect()] == [
        "resource",
        "damaged",
    ]
    with pytest.raises(PythonException, match="damaged from byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_rows_round_trip_with_small_splits(spark, tmp_path):
    long_text = random_text(random.Random(2), 300_000)
    rows = [
        (5, None, None),
        (4, "http://a/é b\r\nX: y", ""),
        (None, "", ""),
        (None, "u", "alone"),
        (-1, "u", long_text),
    ]
    rows += [(7, "u", "ü\r\n\r\nWARC/1.1")] * 2 + [
        (page_id, "u", "hot") for page_id in range(100, 1300)
    ]
    assert write_warc(
        with_conflicting_columns(make_frame(spark, rows, SCHEMA)),
        str(tmp_path),
        CAPTURE_TIME,
    ) == len(rows)

    def make_expected_record(page_id, html):
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if other_id and (other_html or "") == (html or "")
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(
                ("response", None, payload)
                if page_id == canonical_id
                else ("revisit", canonical_id, None)
            ),
        )

    records_df = read_warc(spark, str(tmp_path), split_bytes=5000).where(
        "record_type != 'warcinfo'"
    )
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted(actual_df) == sort_rows(
        make_expected_record(page_id, html) for page_id, _, html in rows
    )
    records_by_page = {row.page_id: row for row in records_df.collect()}
    assert records_by_page[5].headers["warc-refers-to"] == records_by_page[4].record_id
    assert records_by_page[4].url == "http://a/%C3%A9%20b%0D%0AX:%20y"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n") == len(
        rows
    ) + len(list(tmp_path.glob("*.warc.gz")))


def test_restore_pages_resolves_revisit_payloads(spark, tmp_path):
    rows = [
        (1, "a", "ü"),
        (2, "b", "ü"),
        (2, "b", "ü"),
        (None, None, "ü"),
        (3, "c", ""),
        (4, "d", ""),
    ]
    rows += [(5, "e", "one"), *((page_id, "u", "hot") for page_id in range(100, 1300))]
    write_warc(make_frame(spark, rows, SCHEMA), str(tmp_path), CAPTURE_TIME)
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted(restore_pages(records_df)) == sort_rows(rows)
    assert collect_sorted(restore_pages(records_df.where("page_id IN (4, 5)"))) == [
        (4, "d", None),
        (5, "e", "one"),
    ]
    assert restore_pages(records_df.limit(0)).collect() == []


def test_small_payloads_are_not_deduplicated_and_archives_are_not_overwritten(
    spark, tmp_path
):
    pages_df = make_frame(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=4)
    assert collect_sorted(
        read_warc(spark, str(tmp_path))
        .where("record_type = 'revisit'")
        .select("page_id")
    ) == [(4,)]
    with pytest.raises(CheckFailed):
        write_warc(pages_df, str(tmp_path), CAPTURE_TIME)


def test_empty_input(spark, tmp_path):
    assert write_warc(make_frame(spark, [], SCHEMA), str(tmp_path), CAPTURE_TIME) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir), run_duckdb_sql(ARCHIVE_RECORDS, sample_dir)
    )
