"""A two-level index that maps URLs to captures in a web archive.

The lower level consists of ``key date {capture}`` lines, sorted by key and stored in gzip blocks.
The upper level is a sparse block index with the first and last key of each block. The index is
range-partitioned into shards, each with its own block index, so shard size stays bounded as the
archive grows.

A lookup searches the shards' key ranges, then a block index, and reads only the blocks it needs.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    when,
)

from clickloom.llm.frames import broadcast_model
from clickloom.llm.kernels.records import (
    append_member,
    new_file,
    open_file,
    read_member,
)
from clickloom.llm.warc import CAPTURE_SCHEMA, map_rows, target_uri
from clickloom.runtime.session import get_shuffle_partitions
from clickloom.runtime.storage import qualify_path

# With the default shard size, this many shards index 2e12 captures.
MAX_SHARDS = 2**17
_EXTENT_SCHEMA = "first string, last string, shard string, offset long, length long"
_COMPRESSION_LEVEL = 6
# Regex groups: host without www, port, path and query.
_URL_PATTERN = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def _reverse_host(host: Column) -> Column:
    return array_join(reverse(array_remove(split(host, r"\."), "")), ",")


def url_key(url: Column) -> Column:
    """Return a SURT-style sort key that keeps a domain's pages together: ``org,example)/a?b=1``.

    The URL is lowercased, its scheme, user, www, default port and fragment are dropped, and its
    query parameters are sorted. A string that is not a URL is only lowercased.
    """
    lower_url = lower(url)
    host, port, path, query = (
        regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(nullif(query, lit("")), "&")), "&")
    key = concat(
        _reverse_host(host),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        concat_ws("?", substr(path, lit(2)), sorted_query),
    )
    return when(lower_url.rlike(_URL_PATTERN), key).otherwise(lower_url)


def write_index(
    captures_df: DataFrame,
    folder: str,
    block_lines: int = 1024,
    shard_blocks: int = 2**14,
) -> None:
    """Write the capture index for the archive in ``folder``, which must not already have one.

    The captures of one URL may span blocks and shards, so hot URLs don't cause skew. As with the
    archive's own files, a shard is visible only if it is in the manifest, ``<folder>/shards``.
    """
    spark = captures_df.sparkSession
    index_path = f"{qualify_path(spark, folder)}/index"

    def write_shards(rows: Iterator[dict]) -> Iterator[dict]:
        blocks = batched(rows, block_lines)
        for first_block in blocks:
            with new_file(index_path, ".cdx.gz") as (name, stream):

                def write_extent(first_key: str, last_key: str, content: str) -> dict:
                    offset, length = append_member(
                        stream, content.encode(), _COMPRESSION_LEVEL
                    )
                    return dict(
                        first=first_key,
                        last=last_key,
                        shard=name,
                        offset=offset,
                        length=length,
                    )

                block_index = [
                    write_extent(
                        block[0]["key"],
                        block[-1]["key"],
                        "".join(row["line"] for row in block),
                    )
                    for block in chain([first_block], islice(blocks, shard_blocks - 1))
                ]
                shard = write_extent(
                    block_index[0]["first"],
                    block_index[-1]["last"],
                    json.dumps(block_index),
                )
            yield shard

    sort_cols = ["key", "date", "file", "offset"]
    keyed_df = captures_df.select(
        url_key(col("url")).alias("key"), "url", *sort_cols[1:], "length"
    )
    capture_json = to_json(struct("url", "file", "offset", "length"))
    line = concat(concat_ws(" ", "key", "date", capture_json), lit("\n")).alias("line")
    lines_df = (
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key", line)
    )
    map_rows(lines_df, write_shards, _EXTENT_SCHEMA).write.parquet(f"{folder}/shards")


def _find_overlapping_extents(
    extents: Sequence[dict], low: str, high: str
) -> Sequence[dict]:
    """Return the extents that overlap ``low <= key < high``. The input must be sorted by key."""
    start = bisect_left(extents, low, key=itemgetter("last"))
    return extents[start : bisect_left(extents, high, key=itemgetter("first"))]


def _find_captures_in_ranges(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Return the captures within each distinct key range [low, high)."""
    spark = ranges_df.sparkSession
    index_path = f"{qualify_path(spark, folder)}/index"
    manifest_df = spark.read.schema(_EXTENT_SCHEMA).parquet(f"{folder}/shards")
    extents = (
        manifest_df.orderBy("first", "last").limit(MAX_SHARDS + 1).toArrow().to_pylist()
    )
    if len(extents) > MAX_SHARDS:
        raise ValueError(
            f"An index can have {MAX_SHARDS} shards; write it with larger ones."
        )
    broadcast_shards = broadcast_model(spark, extents)

    def read_extent(shard: str, offset: int, length: int) -> str:
        with open_file(f"{index_path}/{shard}") as file:
            return read_member(file, offset, length).decode()

    location_cols = ("shard", "offset", "length")

    def find_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        load_block_index = lru_cache(2)(
            lambda *extent: json.loads(read_extent(*extent))
        )
        for row in rows:
            for shard in _find_overlapping_extents(broadcast_shards.value, **row):
                for block in _find_overlapping_extents(
                    load_block_index(*itemgetter(*location_cols)(shard)), **row
                ):
                    yield row | block

    def search_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for block, ranges in groupby(rows, itemgetter(*location_cols)):
            lines = [
                line.split(" ", 2) for line in read_extent(*block).split("\n")[:-1]
            ]
            keys = [key for key, _, _ in lines]
            for row in ranges:
                matches = lines[
                    bisect_left(keys, row["low"]) : bisect_left(keys, row["high"])
                ]
                yield from (
                    json.loads(capture_json) | {"date": date}
                    for _, date, capture_json in matches
                )

    # Sort by key so a task loads each block index once, then group by block to read each one once.
    sorted_df = (
        ranges_df.distinct().repartitionByRange("low").sortWithinPartitions("low")
    )
    schema = "low string, high string, shard string, offset long, length long"
    blocks_df = map_rows(sorted_df, find_blocks, schema).repartition(
        get_shuffle_partitions(spark), *location_cols
    )
    return map_rows(
        blocks_df.sortWithinPartitions(*location_cols), search_blocks, CAPTURE_SCHEMA
    )


def find_captures_by_url(urls_df: DataFrame, folder: str) -> DataFrame:
    """Return the captures that match the key of any ``url``, once each.

    A null ``url`` matches pages that have no URL.
    """
    key = url_key(target_uri())
    # Keys contain no whitespace, so the range [key, key + " ") matches only the key itself.
    ranges_df = urls_df.select(key.alias("low")).withColumn(
        "high", concat("low", lit(" "))
    )
    return _find_captures_in_ranges(ranges_df, folder)


def find_captures_by_domain(domains_df: DataFrame, folder: str) -> DataFrame:
    """Return the captures of each distinct ``domain`` and its subdomains. Nulls match nothing."""
    host = _reverse_host(regexp_replace(lower("domain"), r"^www\d*\.", ""))
    # In a key, the host is followed by ")" for a path, "," for a subdomain or ":" for a port.
    ranges = [
        struct(
            concat(host, lit(delimiter)).alias("low"),
            concat(host, lit(chr(ord(delimiter) + 1))).alias("high"),
        )
        for delimiter in "),:"
    ]
    return _find_captures_in_ranges(
        domains_df.select(inline(array(*ranges))).dropna(), folder
    )
