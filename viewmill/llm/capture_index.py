"""A two-level index for looking up page captures in web archives by URL.

Each capture is one line: its host-reversed URL, its page id, and its record location as JSON. The lower level
stores these lines in sorted, compressed blocks. The upper level is a sparse index of the first key of each
block. A lookup binary-searches the sparse index and then reads only the candidate blocks.

Both levels are range-partitioned by key into part files, each holding blocks followed by their sparse index. Only
the first key of each part is collected to the driver, and there is at most one part per shuffle partition.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.llm.files import (
    GzipMemberWriter,
    rows_to_batches,
    open_file,
    read_member,
    group_rows_by,
    iter_rows,
)
from viewmill.paths import SharedPath

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = f"page_id long, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"

_PART_SCHEMA = "first_key string, file string, offset long, length long"

_URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?=//))?(?://)?(?:[^/?#]*@)?"
    r"(?P<host>\[[^/?#\]]*\]|[^/?#:]*)(?P<port>:[0-9]*)?(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_VISIBLE_ASCII = bytes(range(0x21, 0x7F)).decode()
_KEY_UPPER_BOUND = "\x7f"


def escape_url(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so a URL fits in one space-delimited field."""
    return quote(url, _VISIBLE_ASCII)


def url_key(url: str | None) -> str:
    """A key under which a domain's pages sort together: ``com,example,news)/path?a=1&b=2``.

    Case, scheme, user, default port, a leading ``www``, a closing slash, the order of parameters and the fragment
    make no difference. Any text has a key, and null has that of the empty text.
    """
    parts = _URL_PATTERN.match(escape_url((url or "").strip()).lower())
    host = parts["host"].strip(".").removeprefix("www.")
    if not re.fullmatch(r"[0-9.]+|\[.*", host):
        host = ",".join(reversed(host.split(".")))
    port = (
        ""
        if parts["port"] in (None, ":", _DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'].rstrip('/') or '/'}{query}"


def capture_key(url: str | None, page_id: int | None) -> str:
    """Return the index line prefix for a page's capture."""
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


def _get_key_prefixes(request: dict, match: str) -> list[str]:
    if match == "page":
        return [capture_key(request["url"], request["page_id"])]
    if match == "url":
        return [f"{url_key(request['url'])} "]
    host = url_key(request["url"]).partition(")")[0]
    return [f"{host})", f"{host},", f"{host}:"]


def _find_candidate_range(first_keys: Sequence[str], prefix: str) -> range:
    """Return the indices of the parts or blocks that may contain ``prefix``, given their sorted first keys."""
    return range(
        max(0, bisect_left(first_keys, prefix) - 1),
        bisect_left(first_keys, prefix + _KEY_UPPER_BOUND),
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    rows = iter_rows(batches)
    writer = None
    sparse_index = []
    while block := list(islice(rows, block_lines)):
        writer = writer or GzipMemberWriter(folder)
        lines = "".join(f"{row['key']}{row['place']}\n" for row in block)
        sparse_index.append((block[0]["key"], *writer.append(lines.encode())))
    if writer:
        offset, length = writer.append(json.dumps(sparse_index).encode())
        row = {
            "first_key": sparse_index[0][0],
            "file": writer.publish(".cdx.gz"),
            "offset": offset,
            "length": length,
        }
        yield pa.RecordBatch.from_pylist([row])


def write_index(captures: DataFrame, folder: str, block_lines: int = 512) -> None:
    """Write an index of the ``captures`` returned by ``write_archives``. ``folder`` must not already contain one.

    Lines are range-partitioned and sorted by key and location, so even one URL's captures can span many parts.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be positive")
    root = SharedPath(captures.sparkSession, folder)
    write = partial(
        _write_part,
        folder=(root / "blocks").make_folder().uri(),
        block_lines=block_lines,
    )
    lines = captures.select(
        "key", F.to_json(F.struct("page_id", "record", "original")).alias("place")
    )
    parts = (
        lines.repartitionByRange("key", "place")
        .sortWithinPartitions("key", "place")
        .mapInArrow(write, _PART_SCHEMA)
    )
    parts.write.parquet(str(root / "parts"))


def _scan_index(
    batches: Iterator[pa.RecordBatch], folder: str, parts: list[dict]
) -> Iterator[dict]:
    """Yield the record location of each matching line. Prefixes arrive sorted, so a block is rarely read twice."""
    for part_id, requests in group_rows_by("part", batches):
        with open_file(folder, parts[part_id]["file"]) as file:
            sparse_index = json.loads(
                read_member(file, parts[part_id]["offset"], parts[part_id]["length"])
            )
            first_keys, cached_block, lines = (
                [key for key, _, _ in sparse_index],
                None,
                [],
            )
            for prefix in (request["prefix"] for request in requests):
                for block in _find_candidate_range(first_keys, prefix):
                    if block != cached_block:
                        cached_block, lines = (
                            block,
                            read_member(file, *sparse_index[block][1:])
                            .decode()
                            .splitlines(),
                        )
                    for line in lines[
                        bisect_left(lines, prefix) : bisect_left(
                            lines, prefix + _KEY_UPPER_BOUND
                        )
                    ]:
                        yield {"place": line.split(" ", 2)[2]}


def find_captures(requests: DataFrame, folder: str, match: str = "url") -> DataFrame:
    """Look up the ``url`` of each request in the index in ``folder``, and return the captures for ``read_captures``.

    ``match`` is ``url`` for all captures with that URL's key, ``page`` for only those with the request's
    ``page_id``, or ``domain`` for all captures of its host and subdomains. Requests are deduplicated; a capture is
    returned twice only if requests for a domain and its subdomain both match it. A null URL or id matches captures
    written with a null. Unmatched requests and an empty index produce no rows.
    """
    if match not in ("page", "url", "domain"):
        raise ValueError("match must be page, url or domain")
    spark = requests.sparkSession
    root = SharedPath(spark, folder)
    blocks_uri = (root / "blocks").uri()
    # Parts with the same first key are ordered by file name.
    parts = [
        row.asDict()
        for row in sorted(
            spark.read.schema(_PART_SCHEMA).parquet(str(root / "parts")).collect()
        )
    ]
    first_keys = [part["first_key"] for part in parts]
    route_schema = StructType.fromDDL("part long, prefix string")
    scan_schema = StructType.fromDDL("place string")

    def route_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = (
            prefix
            for request in iter_rows(batches)
            for prefix in _get_key_prefixes(request, match)
        )
        rows = (
            {"part": part, "prefix": prefix}
            for prefix in prefixes
            for part in _find_candidate_range(first_keys, prefix)
        )
        return rows_to_batches(rows, route_schema)

    return (
        requests.select("url", *["page_id"] * (match == "page"))
        .mapInArrow(route_requests, route_schema)
        .distinct()
        .repartition(max(1, len(parts)), "part")
        .sortWithinPartitions("part", "prefix")
        .mapInArrow(
            lambda batches: rows_to_batches(
                _scan_index(batches, blocks_uri, parts), scan_schema
            ),
            scan_schema,
        )
        .select(F.from_json("place", CAPTURE_SCHEMA).alias("capture"))
        .select("capture.*")
    )
