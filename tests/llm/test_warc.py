"""Round-trip tests for WARC archives. All pages and the archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from skytally.llm import queries, warc, warc_format
from tests.llm.corpus import id_order, table, row_counts

FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\né"
)
PAGES = [
    *((n, f"http://example.org/{n}", "<p>same</p>") for n in range(50, 10, -1)),
    (1, "http://example.org/é\r\nPage-ID: 7", FAKE_WARC_RECORD),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.org/twice", "twice"),
    (4, "http://example.org/twice", "twice"),
    (None, "http://example.org/no-id", FAKE_WARC_RECORD),
    (-5, "http://example.org/long", "long " * 500_000),
]


def make_pages_df(spark, rows=PAGES):
    return table(spark, "page_id long, url string, html string", rows)


def expected_records(rows, min_bytes=0):
    original_ids, expected = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: id_order(row[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in original_ids and len(payload) >= min_bytes:
            expected[
                page_id, len(payload), digest, "revisit", original_ids[payload], payload
            ] += 1
        else:
            expected[page_id, len(payload), digest, "response", None, payload] += 1
            original_ids[payload] = page_id
    return expected


def read_resolved_records(spark, archive_dir):
    resolved_df = warc.resolve_revisits(
        warc.read_archives(warc.list_archive_paths(spark, str(archive_dir)))
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return row_counts(resolved_df, *columns)


def make_paths_df(spark, *paths):
    return spark.createDataFrame([(str(path),) for path in paths], "path string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    captures_df = warc.pages_to_captures(
        make_pages_df(spark), datetime(2025, 3, 3, tzinfo=UTC)
    )
    warc.write_archives(captures_df, str(archive_dir), archive_bytes=4000)
    return archive_dir


def test_pages_round_trip_and_duplicates_refer_to_smallest_id(spark, folder):
    assert read_resolved_records(spark, folder) == expected_records(PAGES)


def test_record_ids_are_unique_and_revisits_refer_to_originals(folder):
    archives = [gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")]
    records = [
        record
        for data in archives
        for record in warc_format.parse_records(io.BytesIO(data))
    ]
    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    assert len(archives) > 3 and len(headers_by_id) == len(PAGES) + len(archives)
    assert sum(data.count(b"<p>same</p>") for data in archives) == 1
    for headers in headers_by_id.values():
        if headers["warc-type"] == "revisit":
            original = headers_by_id[headers["warc-refers-to"]]
            assert original["warc-payload-digest"] == headers["warc-payload-digest"]
            assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]
            assert headers["warc-refers-to-date"] == "2025-03-03T00:00:00Z"


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path, rows):
    warc.write_archives(
        warc.pages_to_captures(make_pages_df(spark, rows)), str(tmp_path), min_bytes=6
    )
    assert read_resolved_records(spark, tmp_path) == expected_records(rows, min_bytes=6)


def write_digest_only_archive(path, payload):
    """Write an uncompressed archive with one revisit that identifies its original only by digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "warc-type": "revisit",
        "WARC-Payload-Digest": f"\r\n sha1:{digest}",
        "Page-ID": 0,
    }
    request = warc_format.format_record(
        {"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n"
    )
    Path(path).write_bytes(request + warc_format.format_record(headers, b""))
    return path


def test_deduplicates_archives_across_crawls(spark, folder, tmp_path):
    other_path = write_digest_only_archive(tmp_path / "other.warc", b"<p>same</p>")
    warc.deduplicate_archives(
        make_paths_df(spark, other_path, *folder.glob("*.warc.gz")), f"{tmp_path}/both"
    )
    assert read_resolved_records(spark, tmp_path / "both") == expected_records(
        [*PAGES, (0, "", "<p>same</p>")]
    )


def test_revisit_with_missing_original_raises(spark, tmp_path):
    paths_df = make_paths_df(
        spark, write_digest_only_archive(tmp_path / "other.warc", b"elsewhere")
    )
    with pytest.raises(ValueError, match="no archive holds"):
        warc.deduplicate_archives(paths_df, f"{tmp_path}/out")


@pytest.mark.parametrize("length", [3, 20, -10])
def test_truncated_archive_raises(length):
    record = warc_format.format_record({"WARC-Type": "response"}, b"x" * 50)
    with pytest.raises(ValueError):
        list(warc_format.parse_records(io.BytesIO(record[:length])))


def test_archive_query_lists_records_without_payloads(spark, tmp_path):
    make_pages_df(spark).write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter(record[:-1] for record in expected_records(PAGES).elements())
    assert row_counts(queries.archive_pages(spark, str(tmp_path))) == expected
