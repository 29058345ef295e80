"""Write web pages to WARC 1.1 archives, scan archives, and read individual records by byte range.

Each record is a separate gzip member. Payloads are deduplicated: one response record stores the payload, and
duplicate captures are revisit records that reference it. ``capture_index`` locates the records to read.
"""

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.llm.capture_index import capture_key, escape_url
from viewmill.llm.files import (
    GzipMemberWriter,
    rows_to_batches,
    open_file,
    read_member,
    group_rows_by,
    iter_rows,
    scan_gzip_members,
)
from viewmill.llm.tables import get_shuffle_partitions, checkpoint
from viewmill.operators.joins import broadcast_if_small
from viewmill.paths import SharedPath

_RECORD_LOCATION_SCHEMA = (
    "key string, page_id long, record_id string, refers_to string, may_be_revisited boolean,"
    " file string, offset long, length long"
)
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"

# The standard WARC profile for revisits whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:unknown"
_BLANK_LINE = b"\r\n\r\n"

_RECORDS_PER_FILE = 50_000
_BYTES_PER_READER = 2**21

# Each reader caches this many revisited payloads to avoid refetching a common payload for every revisit.
_PAYLOAD_CACHE_SIZE = 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: dict, block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or headers.get("Content-Length") != str(
        len(rest) - len(_BLANK_LINE)
    ):
        raise ValueError("not a whole WARC record")
    return headers, rest[: -len(_BLANK_LINE)]


def _format_target_uri(url: str | None) -> str:
    return _NO_URL if url is None else escape_url(url.strip())


def _get_target_url(headers: dict) -> str | None:
    return None if headers["WARC-Target-URI"] == _NO_URL else headers["WARC-Target-URI"]


def _parse_optional_int(text: str | int | None) -> int | None:
    return None if text is None else int(text)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(key_parts))}>"


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    original = page["first"]
    digest = payload_digest(page["payload"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original and (original["page_id"], original["url"]) != (
        page["page_id"],
        page["url"],
    ):
        payload = b""
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return headers, format_record(headers, http_headers.encode() + payload)


def _build_index_entry(
    headers: dict, offset: int, length: int, may_repeat: bool = True
) -> dict:
    """Build the index entry for a record. The caller adds the file name."""
    page_id = _parse_optional_int(headers.get("Page-ID"))
    return {
        "key": capture_key(_get_target_url(headers), page_id),
        "page_id": page_id,
        "record_id": headers["WARC-Record-ID"],
        "refers_to": headers.get("WARC-Refers-To"),
        "may_be_revisited": may_repeat and headers["WARC-Type"] == "response",
        "offset": offset,
        "length": length,
    }


def _resolve_captures(index_entries: DataFrame) -> DataFrame:
    """Return each record's location and, for a revisit, the location of its ``original`` response."""
    location = F.struct("file", "offset", "length")
    originals = index_entries.filter("may_be_revisited").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = checkpoint(originals.agg(F.min(location).alias("original")))
    captures = index_entries.select(
        "key", "page_id", "refers_to", location.alias("record")
    )
    revisits = captures.filter(F.isnotnull("refers_to")).join(
        originals, "refers_to", "left"
    )
    return revisits.unionByName(
        captures.filter(F.isnull("refers_to")), allowMissingColumns=True
    ).drop("refers_to")


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write archives sequentially, yielding each one's index entries after it is published."""
    for first_page in pages:
        writer, index_entries = GzipMemberWriter(folder), []
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(
                "warcinfo", first_page["page_id"], first_page["url"], date
            ),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        writer.append(
            format_record(
                warcinfo_headers,
                b"software: viewmill\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for page in chain([first_page], pages):
            headers, record = _build_page_record(page, date)
            index_entries.append(
                _build_index_entry(
                    headers,
                    *writer.append(record),
                    may_repeat=page["first"] is not None,
                )
            )
            if writer.size >= file_bytes or len(index_entries) >= _RECORDS_PER_FILE:
                break
        file_name = writer.publish(".warc.gz")
        yield from (entry | {"file": file_name} for entry in index_entries)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the captures for ``write_index``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` becomes the
    response and the others become revisits. Null ids sort last, and URLs break ties. Rows that match on all three
    columns each produce an identical record. A null ``html`` becomes an empty payload, and pages are never split
    across records. URLs are trimmed and percent-encoded as needed, and a null URL round-trips as null. Empty input
    writes no archive. Other columns are ignored.

    ``folder`` must be accessible to all executors. The archives are complete when this returns.
    """
    uri = SharedPath(pages.sparkSession, folder).make_folder().uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_payloads = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("pages"),
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first"),
        )
        .filter(F.col("pages") > 1)
        .select("content", F.struct("first.page_id", "first.url").alias("first"))
    )
    schema = StructType.fromDDL(_RECORD_LOCATION_SCHEMA)
    index_entries = checkpoint(
        pages.join(
            broadcast_if_small(checkpoint(duplicate_payloads)), "content", "left"
        )
        .sortWithinPartitions("page_id", "url", "content")
        .drop("content")
        .mapInArrow(
            lambda batches: rows_to_batches(
                _write_files(iter_rows(batches), uri, date, file_bytes), schema
            ),
            schema,
        )
    )
    return _resolve_captures(index_entries)


def _scan_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict]:
    for archive in iter_rows(batches):
        for offset, length, record in scan_gzip_members(folder, archive["file"]):
            headers, _ = parse_record(record)
            if headers["WARC-Type"] in ("response", "revisit"):
                yield _build_index_entry(headers, offset, length) | archive


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the ``*.warc.gz`` files in a folder and return their captures for ``write_index``.

    Use this to rebuild a lost index, or to index multiple runs or a crawler's archives, as long as each record is
    a gzip member. Each task streams its files, holding one record in memory at a time. Only responses and revisits
    are included. Records without a ``Page-ID`` have a null ``page_id``. A revisit whose response is not in the
    folder has a null ``original``. An empty folder returns no rows, and a corrupt archive fails the job.
    """
    uri = SharedPath(spark, folder).uri()
    schema = StructType.fromDDL(_RECORD_LOCATION_SCHEMA)
    # Spark assigns files to tasks by size. Only the path is selected, so it does not read their content.
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    file_names = files.select(F.substring_index("path", "/", -1).alias("file"))
    return _resolve_captures(
        checkpoint(
            file_names.mapInArrow(
                lambda batches: rows_to_batches(_scan_records(batches, uri), schema),
                schema,
            )
        )
    )


def _extract_payload(block: bytes) -> tuple[bytes, str]:
    payload = block.partition(_BLANK_LINE)[2]
    return payload, payload_digest(payload)


def _fetch_payload(
    folder: str, file: str, offset: int, length: int
) -> tuple[bytes, str]:
    with open_file(folder, file) as archive:
        return _extract_payload(parse_record(read_member(archive, offset, length))[1])


def read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict]:
    """Read one ``read_captures`` partition, given rows of ``file``, ``offset``, ``length`` and ``original``."""
    fetch_cached_payload = lru_cache(_PAYLOAD_CACHE_SIZE)(
        partial(_fetch_payload, folder)
    )
    for file_name, captures in group_rows_by("file", batches):
        with open_file(folder, file_name) as archive:
            for capture in captures:
                headers, block = parse_record(
                    read_member(archive, capture["offset"], capture["length"])
                )
                if headers["WARC-Type"] == "revisit" and not capture["original"]:
                    raise ValueError(
                        f"the response for the revisit at {capture['offset']} in {file_name} is missing"
                    )
                payload, digest = (
                    fetch_cached_payload(**capture["original"])
                    if capture["original"]
                    else _extract_payload(block)
                )
                algorithm, _, expected_digest = headers.get(
                    "WARC-Payload-Digest", ""
                ).partition(":")
                if algorithm == "sha1" and expected_digest != digest:
                    raise ValueError(
                        f"the payload at {capture['offset']} in {file_name} doesn't match its digest"
                    )
                yield {
                    "page_id": _parse_optional_int(headers.get("Page-ID")),
                    "url": _get_target_url(headers),
                    "record_type": headers["WARC-Type"],
                    "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
                    "payload_digest": digest,
                    "payload": payload,
                }


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record from the archives in ``folder``, using range reads in file order.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's response),
    ``payload_digest`` (SHA-1 in base32) and the full ``payload``, which for a revisit is read from its response.
    The job fails if a record is corrupt, doesn't match its declared SHA-1, or references a missing response.
    """
    uri = SharedPath(captures.sparkSession, folder).uri()
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    return (
        captures.select("record.*", "original")
        .repartition(
            get_shuffle_partitions(captures),
            "file",
            F.floor(F.col("offset") / _BYTES_PER_READER),
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda batches: rows_to_batches(read_records(batches, uri), schema), schema
        )
    )
