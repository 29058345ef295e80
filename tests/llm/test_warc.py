import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    SCHEMAS,
    sort_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, collect_sorted_rows
from viewmill.llm import warc
from viewmill.llm.capture_index import find_captures, url_key, write_index
from viewmill.llm.queries import archive_pages
from viewmill.llm.warc import (
    format_record,
    parse_record,
    read_captures,
    scan_archives,
    write_archives,
)
from viewmill.session import session_options

CAPTURED_AT = datetime(2025, 3, 17, tzinfo=UTC)

HOSTS = [
    "example.org",
    "news.example.org",
    "example.org:8080",
    "examples.org",
    "example.net",
]
PAGES = [
    *(
        (
            page_id,
            f"https://{HOSTS[page_id % 5]}/{page_id}",
            generate_text(page_id % 70),
        )
        for page_id in range(100)
    ),
    *(
        (page_id, "https://example.com/", "the same page")
        for page_id in range(100, 200)
    ),
]

# Synthetic pages, including text that mimics WARC record headers and delimiters.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "http://bücher.example/日本?" + "q" * 5_000, generate_text(4, 200_000)),
    (5, "http://example.org/", "ü\0🙂"),
    (5, "http://example.org/", "ü\0🙂"),
    (-6, "http://example.org/", "twice"),
    (60, "http://[::1]:80", "twice"),
    (None, "not a url", "twice"),
    (None, None, "without an id"),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sort_rows(pages):
        payload = (html or "").encode()
        type_and_original_id = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_original_id,
            )
        )
    return sort_rows(records)


def split_gzip_members(data: bytes) -> list[tuple[int, bytes]]:
    """Return the byte offset and decompressed content of each gzip member."""
    members, remaining = [], data
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append((len(data) - len(remaining), decompressor.decompress(remaining)))
        remaining = decompressor.unused_data
    return members


@pytest.fixture
def archive(spark, tmp_path):
    """Write many small WARC files and a multi-part index with four lines per block."""
    pages_df = with_conflicting_columns(create_df(spark, PAGES, SCHEMAS["pages"]))
    captures_df = write_archives(
        pages_df,
        str(tmp_path / "web archives"),
        captured_at=CAPTURED_AT,
        file_bytes=5_000,
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_index(captures_df, str(tmp_path / "index"), block_lines=4)
    return tmp_path


def lookup_page_ids(spark, archive, match_type: str, *requests: tuple) -> list[int]:
    captures_df = find_captures(
        create_df(spark, requests, "url string, page_id long"),
        str(archive / "index"),
        match_type,
    )
    return [
        page_id for (page_id,) in collect_sorted_rows(captures_df.select("page_id"))
    ]


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://user@WWW.News.Example.com:443/Path/?b=2&a=1#top",
            "com,example,news)/path?a=1&b=2",
        ),
        ("http://example.com:8080", "com,example:8080)/"),
        ("example.com:8080/a b", "com,example:8080)/a%20b"),
        ("http://192.0.2.1/é", "192.0.2.1)/%c3%a9"),
        (None, ")/"),
    ],
)
def test_url_key_reverses_host_and_canonicalizes_url(url, key):
    assert url_key(url) == key


def test_archives_contain_valid_warc_records_and_deduplicate_payloads(archive):
    files = list((archive / "web archives").iterdir())
    assert len(files) > 10 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records = [
        parse_record(content)
        for file in files
        for _, content in split_gzip_members(file.read_bytes())
    ]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(files) + len(PAGES)
    assert (
        sum(headers["WARC-Type"] == "response" for headers in headers_by_id.values())
        == 71
    )
    for headers, block in records:
        assert headers["WARC-Date"] == "2025-03-17T00:00:00Z"
        if headers["WARC-Type"] == "revisit":
            assert (
                headers_by_id[headers["WARC-Refers-To"]]["WARC-Payload-Digest"]
                == headers["WARC-Payload-Digest"]
            )
            assert block.endswith(b"\r\n\r\n")


def test_finds_captures_by_page_url_or_domain_across_blocks_and_parts(spark, archive):
    assert len(list((archive / "index/blocks").iterdir())) > 3
    hot_key_request = ("http://www.example.com", 150)
    assert lookup_page_ids(
        spark,
        archive,
        "page",
        hot_key_request,
        hot_key_request,
        ("https://example.com/", 15),
        ("zzz", 1),
        ("", 1),
    ) == [150]
    assert lookup_page_ids(
        spark, archive, "url", hot_key_request, ("https://example.org/5", None)
    ) == [5, *range(100, 200)]
    assert lookup_page_ids(spark, archive, "domain", ("example.org", None)) == [
        n for n in range(100) if n % 5 < 3
    ]


def test_lookup_reads_only_candidate_blocks(spark, archive):
    for file in (archive / "index/blocks").iterdir():
        data = bytearray(file.read_bytes())
        for offset, content in split_gzip_members(bytes(data)):
            if content.startswith((b"com,", b"net,")):
                data[offset] = 0
        file.write_bytes(data)
    assert lookup_page_ids(
        spark, archive, "url", ("https://examples.org/53", None)
    ) == [53]


def test_read_captures_resolves_revisits_and_detects_truncation(spark, archive):
    captures_df = find_captures(
        create_df(spark, PAGES, SCHEMAS["pages"]), str(archive / "index")
    )
    records_df = read_captures(captures_df, str(archive / "web archives"))
    assert collect_sorted_rows(records_df.select("page_id", "url", "payload")) == [
        (*page[:2], page[2].encode()) for page in PAGES
    ]
    file = next((archive / "web archives").iterdir())
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(PythonException):
        read_captures(captures_df, str(archive / "web archives")).collect()


def test_write_is_idempotent_and_skips_revisits_for_small_payloads(spark, tmp_path):
    pages_df = create_df(spark, PAGES, SCHEMAS["pages"])
    listings = []
    for _ in range(2):
        captures_df = write_archives(
            pages_df, str(tmp_path), min_revisit_bytes=14, captured_at=CAPTURED_AT
        )
        listings.append(sorted(tmp_path.iterdir()))
    assert listings[0] == listings[1]
    assert collect_sorted_rows(
        captures_df.filter("original is not null").select("page_id")
    ) == list(zip(range(70, 100)))


def test_shared_payload_is_fetched_once_for_all_revisits(spark, archive):
    captures_df = find_captures(
        create_df(spark, [("example.com",)], "url string"), str(archive / "index")
    )
    batches = (
        captures_df.select("record.*", "original")
        .orderBy("file")
        .toArrow()
        .to_batches()
    )
    with patch.object(warc, "read_member", wraps=warc.read_member) as read_member_spy:
        records = list(warc.read_records(batches, (archive / "web archives").as_uri()))
    assert [record["payload"] for record in records] == [b"the same page"] * 100
    assert read_member_spy.call_count == 101


@pytest.mark.parametrize(
    "pages",
    [[*PAGES, *EDGE_CASE_PAGES, (7, " a.org/ ", "x")], []],
    ids=["odd", "empty"],
)
def test_scan_archives_returns_written_captures(spark, tmp_path, pages):
    archive_dir = str(tmp_path / "web archives")
    written_captures = write_archives(
        create_df(spark, pages, SCHEMAS["pages"]), archive_dir, file_bytes=5_000
    ).collect()
    assert sorted(map(str, scan_archives(spark, archive_dir).collect())) == sorted(
        map(str, written_captures)
    )
    assert len(written_captures) == len(pages)


def test_indexes_and_reads_external_crawler_archive(spark, tmp_path):
    # Synthetic crawl whose last revisit refers to a missing response record.
    records = [
        ("request", "a", None),
        ("response", "a", None),
        ("revisit", "b", "<1>"),
        ("revisit", "c", "<9>"),
    ]
    warc_bytes = b""
    for record_id, (record_type, host, refers_to) in enumerate(records):
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Target-URI": f"http://{host}.example/",
        }
        block = b"HTTP/1.1 200 OK\r\n\r\n" + b"page" * (record_type == "response")
        warc_bytes += gzip.compress(
            format_record(headers | {"WARC-Refers-To": refers_to}, block)
        )
    archive_dir = tmp_path / "crawl"
    index_dir = str(tmp_path / "index")
    archive_dir.mkdir()
    (archive_dir / "day 1.warc.gz").write_bytes(warc_bytes)
    write_index(scan_archives(spark, str(archive_dir)), index_dir)

    def fetch_records(*urls: str) -> list[tuple]:
        captures_df = find_captures(
            create_df(spark, zip(urls), "url string"), index_dir
        )
        return collect_sorted_rows(
            read_captures(captures_df, str(archive_dir)).select(
                "page_id", "record_type", "payload"
            )
        )

    assert fetch_records("a.example", "b.example") == [
        (None, "response", b"page"),
        (None, "revisit", b"page"),
    ]
    with pytest.raises(PythonException, match="is missing"):
        fetch_records("c.example")
    (archive_dir / "day 2.warc.gz").write_bytes(warc_bytes[:-5])
    with pytest.raises(Exception, match="day 2.warc.gz is cut off"):
        scan_archives(spark, str(archive_dir))


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip(spark, tmp_path, pages):
    assert collect_sorted_rows(
        archive_pages(spark, write_table(tmp_path, "pages", pages))
    ) == expected_records(pages)


def test_sample_pages_round_trip(spark, sample_dir):
    expected = expected_records(
        read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert collect_sorted_rows(archive_pages(spark, sample_dir)) == expected
