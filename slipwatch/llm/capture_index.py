"""A two-level index of web captures, sorted by SURT-style URL keys (host reversed).

Lines of ``key JSON`` are sorted into compressed blocks. A sparse directory holds the first and last
key of each block and is binary searched, so a lookup reads only the blocks it needs. Each task
writes one part of the key range with its own directory, and lookups are routed to the parts that
cover them. A URL or host with a large number of captures spans multiple parts.
"""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
)

from slipwatch.functions.columns import ColumnOrName
from slipwatch.llm.batches import Batches, rebatch_by_size
from slipwatch.llm.member_files import GzipMemberWriter, read_members
from slipwatch.llm.text import let, null_to_empty

CAPTURE_SCHEMA = "page_id bigint, url string, file string, offset bigint, length bigint"

_PART_SCHEMA = (
    "first string, last string, blocks string, directory string, directory_bytes bigint"
)

# Skips the optional scheme and user info, then captures host, port, path and query (no fragment).
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)

_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: ColumnOrName) -> Column:
    """Turn ``https://www.a.org/b?y=2&x=1#c`` into ``org,a)/b?x=1&y=2``, so sites sort together.

    Case, scheme, user, ``www``, ports 80 and 443, the order of parameters and the fragment are
    ignored. Any string has a key; that of a null or empty one is ``)/``.
    """

    def build_key(normalized: Column) -> Column:
        host, port, path, query = (
            regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
        )
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        return concat(
            array_join(reverse(array_remove(split(host, r"\."), "")), ","),
            regexp_replace(port, "^:(80|443)?$", ""),
            lit(")"),
            regexp_replace(path, "^$", "/"),
            regexp_replace(sorted_query, "^(?=.)", "?"),
        )

    return let(
        regexp_replace(lower(trim(null_to_empty(url))), r"[\x00-\x20]", "%20"),
        build_key,
    )


def write_index(captures: DataFrame, folder_uri: str, block_lines: int = 1000) -> None:
    """Index rows of ``CAPTURE_SCHEMA``. Writing the ``parts`` table commits the index."""

    def write_part(batches: Batches) -> Iterator[pa.RecordBatch]:
        block_writer, entries = None, []
        for block in rebatch_by_size(batches, block_lines):
            block_writer = block_writer or GzipMemberWriter(folder_uri, ".cdxj.gz")
            keys = block["key"].to_pylist()
            lines = map("{} {}\n".format, keys, block["capture"].to_pylist())
            entries.append(
                (keys[0], keys[-1], *block_writer.add("".join(lines).encode()))
            )
        if block_writer:
            directory_writer = GzipMemberWriter(folder_uri, ".directory.json.gz")
            directory_writer.add(json.dumps(entries).encode())
            part = {
                "first": entries[0][0],
                "last": entries[-1][1],
                "blocks": block_writer.finish(),
            }
            part |= {
                "directory": directory_writer.finish(),
                "directory_bytes": directory_writer.size,
            }
            yield pa.RecordBatch.from_pylist([part])

    sort_cols = ["key", "file", "offset"]
    keyed = captures.withColumn("key", url_key("url"))
    ordered = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    lines = ordered.select("key", to_json(struct(*captures.columns)).alias("capture"))
    lines.mapInArrow(write_part, _PART_SCHEMA).write.parquet(
        _parts_location(folder_uri)
    )


def find_captures(urls: DataFrame, folder_uri: str, match: str = "exact") -> DataFrame:
    """Look up the captures for each distinct key of ``url``, returning the key as ``asked``.

    ``match`` is ``exact``, ``prefix`` (all keys that start with it) or ``domain`` (its host and all
    subdomains). Only part metadata is collected to the driver: one row per task that wrote a part.
    """
    spark = urls.sparkSession
    part_metadata = spark.read.schema(_PART_SCHEMA).parquet(_parts_location(folder_uri))
    parts = spark.sparkContext.broadcast(sorted(map(tuple, part_metadata.collect())))

    def route_to_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routed = [
                {**key_range, "part": part_index}
                for key_range in batch.to_pylist()
                for part_index in _find_overlapping_entries(parts.value, key_range)
            ]
            if routed:
                yield pa.RecordBatch.from_pylist(routed)

    def search_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index, key_ranges in groupby(
                batch.to_pylist(), itemgetter("part")
            ):
                yield from _search_part(
                    folder_uri, parts.value[part_index], list(key_ranges)
                )

    key_ranges = _with_key_ranges(
        urls.select(url_key("url").alias("asked")).distinct(), match
    )
    routed = key_ranges.mapInArrow(
        route_to_parts, "asked string, low string, high string, part bigint"
    )
    ordered = routed.repartition("part").sortWithinPartitions("part", "low")
    matches = ordered.mapInArrow(search_parts, "asked string, capture string")
    return matches.select("asked", inline(array(from_json("capture", CAPTURE_SCHEMA))))


def _parts_location(folder_uri: str) -> str:
    return f"{unquote(folder_uri)}/parts"


def _with_key_ranges(keys: DataFrame, match: str) -> DataFrame:
    """Add the inclusive ``low`` and ``high`` bounds of each key range to scan."""
    lookup_key = col("asked")
    host = regexp_extract(lookup_key, "^[^:)]*", 0)
    lower_bounds = {
        "exact": [lookup_key],
        "prefix": [lookup_key],
        "domain": [concat(host, lit(delimiter)) for delimiter in "),:"],
    }
    if match not in lower_bounds:
        raise ValueError(f"match must be one of {list(lower_bounds)}")
    upper_bound = concat("low", lit("" if match == "exact" else _MAX_UNICODE_CHAR))
    return keys.withColumn("low", explode(array(*lower_bounds[match]))).withColumn(
        "high", upper_bound
    )


def _find_overlapping_entries(entries: Sequence[Sequence], key_range: dict) -> range:
    """Binary search sorted ``(first, last, ...)`` entries for those overlapping ``key_range``."""
    start = bisect_left(entries, key_range["low"], key=itemgetter(1))
    return range(start, bisect_right(entries, key_range["high"], key=itemgetter(0)))


def _search_part(
    folder_uri: str, part: tuple, key_ranges: list[dict]
) -> Iterator[pa.RecordBatch]:
    _, _, blocks_file, directory_file, directory_bytes = part
    (directory,) = map(
        json.loads, read_members(folder_uri, [(directory_file, 0, directory_bytes)])
    )
    ranges_by_block = defaultdict(list)
    for key_range in key_ranges:
        for block_index in _find_overlapping_entries(directory, key_range):
            ranges_by_block[blocks_file, *directory[block_index][2:]].append(key_range)
    for block_ranges, block in zip(
        ranges_by_block.values(), read_members(folder_uri, ranges_by_block), strict=True
    ):
        keys, captures = zip(
            *(line.split(" ", 1) for line in block.decode().split("\n")[:-1])
        )
        matches = [
            {"asked": key_range["asked"], "capture": captures[i]}
            for key_range in block_ranges
            for i in range(
                bisect_left(keys, key_range["low"]),
                bisect_right(keys, key_range["high"]),
            )
        ]
        if matches:
            yield pa.RecordBatch.from_pylist(matches)
