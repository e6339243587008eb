"""Write web pages to WARC files with payload deduplication, and read the records back.

Tasks read and write files directly, on any file system that PyArrow supports. Each record is a
separate gzip member, so a *capture* (file, offset, length) is enough to fetch it.
"""

import gzip
import io
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.frames import SLICE_BYTES, skew_join, text_or_empty, utf8_bytes
from clickloom.llm.kernels.records import (
    append_member,
    build_warcinfo_record,
    new_file,
    open_file,
    build_page_record,
    parse_captures,
    read_member,
)
from clickloom.runtime.session import get_shuffle_partitions
from clickloom.runtime.storage import checkpoint_df, qualify_path

CAPTURE_SCHEMA = "url string, date string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " url string, payload binary"
)

_ROWS_PER_BATCH = 2048
# Captures that start in the same file chunk of this size are fetched by the same task.
_CHUNK_BYTES = 2**20


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches = (
            batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results, payload_bytes = [], 0
        for result in func(chain.from_iterable(row_batches)):
            results.append(result)
            payload_bytes += len(result.get("payload") or b"")
            if payload_bytes >= SLICE_BYTES or len(results) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, payload_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def target_uri() -> Column:
    """Return a header-safe ``url``, with whitespace as %20 and about:blank if null or empty."""
    escaped = regexp_replace(trim(text_or_empty("url")), r"[\x00-\x20]", "%20")
    return when(escaped != "", escaped).otherwise("about:blank")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag duplicate payloads as revisits.

    Returns rows of (page_id, url, payload, is_revisit, original_id, original_url).
    """
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        target_uri().alias("url"),
        utf8_bytes("html").alias("payload"),
        unhex(sha2(utf8_bytes("html"), 256)).alias("digest"),
    )
    original = F.max(struct("page_id", "url"))
    digest_counts = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            original["page_id"].alias("original_id"),
            original["url"].alias("original_url"),
            count("*").alias("n"),
        )
    )
    duplicates = checkpoint_df(digest_counts.where("n > 1"))
    is_revisit = expr(
        "n IS NOT NULL AND NOT (page_id <=> original_id AND url = original_url)"
    )
    joined = skew_join(hashed_pages, duplicates, "digest", "left", "n", "page_id")
    return joined.withColumn("is_revisit", is_revisit).drop("digest", "n")


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    gzip_level: int = 4,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new folder, and return the captures.

    The payload is the full html in UTF-8, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest (page_id, url) becomes the
    response record and the others become revisit records. Null ids sort lowest, and exact duplicate
    rows produce duplicate records. Other columns are ignored. Files roll over once they reach
    ``file_bytes``; empty input writes no WARC files.

    Only files listed in ``<folder>/captures`` belong to the archive. Spark commits that table, so
    orphan files from failed tasks are never read.
    """
    spark = pages.sparkSession
    warc_dir = f"{qualify_path(spark, folder)}/warc"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            with new_file(warc_dir, ".warc.gz") as (name, stream):
                append_member(stream, build_warcinfo_record(name, date), gzip_level)
                for page in chain([first_row], rows):
                    offset, length = append_member(
                        stream, build_page_record(page, date), gzip_level
                    )
                    yield dict(
                        url=page["url"],
                        date=date,
                        file=name,
                        offset=offset,
                        length=length,
                    )
                    if offset + length >= file_bytes:
                        break

    captures = map_rows(
        _mark_revisits(pages, min_revisit_bytes), write_partition, CAPTURE_SCHEMA
    )
    captures.write.parquet(f"{folder}/captures")
    return list_captures(spark, folder)


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's capture index."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/captures")


def fetch_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch each capture's record with a range read. ``payload`` is null for revisit records."""
    spark = captures.sparkSession
    warc_dir = f"{qualify_path(spark, folder)}/warc"

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for name, file_captures in groupby(rows, itemgetter("file")):
            with open_file(f"{warc_dir}/{name}") as file:
                for capture in file_captures:
                    content = read_member(file, capture["offset"], capture["length"])
                    yield from parse_captures(io.BytesIO(content))

    chunk_id = floor(col("offset") / _CHUNK_BYTES)
    byte_ranges = captures.select("file", "offset", "length")
    partitioned = byte_ranges.repartition(
        get_shuffle_partitions(spark), "file", chunk_id
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        fetch_partition,
        RECORD_SCHEMA,
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Read all response and revisit records from the gzipped WARC URIs in the ``path`` column.

    No index is required, so archives written by other tools also work. Each file is streamed.
    """

    def scan_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_file(row["path"]) as file, gzip.open(file) as stream:
                yield from parse_captures(stream)

    paths = (
        files.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(files.sparkSession), "path")
    )
    return map_rows(paths.distinct(), scan_partition, RECORD_SCHEMA)
