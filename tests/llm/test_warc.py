"""Tests for writing WARC archives, indexing their captures and reading records back."""

import base64
import gzip
import hashlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, format_string

from clickloom.llm.capture_index import (
    find_captures_by_domain,
    find_captures_by_url,
    url_key,
    write_index,
)
from clickloom.llm.kernels.records import parse_captures
from clickloom.llm.warc import fetch_records, list_captures, scan_files, write_archive
from clickloom.runtime.frames import create_local_df
from tests.llm.corpus import get_physical_plan, prose, rows_of, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HOSTS = ("www.example.org", "blog.example.org", "example.org:8080", "example-two.org")
PAGES = [
    *[
        (n, f"https://{HOSTS[n % 4]}/{n}", f"<p>{prose(n % 50)}</p>")
        for n in range(120)
    ],
    *[(n, "http://hot.example.com/", f"version {n}") for n in range(120, 180)],
    (180, None, None),
    (181, "", ""),
    # Simulated CRLF injection of a WARC header and a record.
    (
        182,
        "http://example.net/a b\r\nWARC-Type: revisit",
        "é\r\n\r\nWARC/1.1\r\n\r\n😀",
    ),
    (183, "no url at all ", "long " * 700_000),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    max_id_by_html = {html or "": page_id for page_id, _, html in sorted(pages)}
    records = []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        response_id = max_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return records


def summarize_records(records_df) -> list[tuple]:
    return [tuple(row.values())[:5] for row in rows_of(records_df, "page_id")]


def make_single_column_df(spark, column_name: str, *values):
    return create_local_df(
        spark, [(value,) for value in values], f"{column_name} string"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(
        create_local_df(spark, PAGES, PAGE_SCHEMA).coalesce(2), "payload", "is_revisit"
    )
    write_index(
        write_archive(pages_df, str(archive_dir), file_bytes=20_000),
        str(archive_dir),
        block_lines=7,
        shard_blocks=3,
    )
    return archive_dir


def test_all_pages_round_trip_through_index(spark, archive):
    records_df = fetch_records(
        find_captures_by_url(create_local_df(spark, PAGES, PAGE_SCHEMA), str(archive)),
        str(archive),
    )
    assert summarize_records(records_df) == expected_records(PAGES)
    for row, (_, _, html) in zip(rows_of(records_df, "page_id"), PAGES, strict=True):
        assert row["payload"] == (
            (html or "").encode() if row["record_type"] == "response" else None
        )


def test_url_requests_are_deduplicated_before_shuffle(spark, archive):
    requests_df = spark.range(50_000).select(
        format_string("http://hot.example.com/#%d", "id")
    )
    captures_df = find_captures_by_url(requests_df.toDF("url"), str(archive))
    assert "Aggregate" in get_physical_plan(captures_df).rpartition("Exchange")[2]
    assert captures_df.count() == 60


def test_files_are_standard_gzipped_warc(spark, archive):
    files = sorted((archive / "warc").iterdir())
    assert len(files) > 2
    assert summarize_records(
        scan_files(
            make_single_column_df(spark, "path", *[f"file:{file}" for file in files])
        )
    ) == expected_records(PAGES)
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    record_ids, referenced_ids = (
        re.findall(rb"WARC-%b: (<.*>)" % header, content)
        for header in (b"Record-ID", b"Refers-To")
    )
    assert (
        len(set(record_ids)) == len(PAGES) + len(files)
        and len(referenced_ids) == 71
        and set(referenced_ids) < set(record_ids)
    )
    with pytest.raises(ValueError, match="wrong length"):
        list(parse_captures(io.BytesIO(content[:-9])))


def test_lookups_by_url_and_by_domain(spark, archive):
    urls_df = make_single_column_df(
        spark,
        "url",
        "HTTP://example.org/4#top",
        "https://hot.example.com",
        "http://example.org/4x",
        "a",
        "zz",
    )
    url_counts = Counter(
        row.url for row in find_captures_by_url(urls_df, str(archive)).collect()
    )
    assert url_counts == {"https://www.example.org/4": 1, "http://hot.example.com/": 60}
    domains_df = make_single_column_df(
        spark, "domain", "example.org", "WWW.example.org", None
    )
    domain_urls = [
        row.url for row in find_captures_by_domain(domains_df, str(archive)).collect()
    ]
    assert sorted(domain_urls) == sorted(url for n, url, _ in PAGES[:120] if n % 4 < 3)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW2.Example.org:443/A/b?z=1&a=2#x": "org,example)/a/b?a=2&z=1",
        "http://a.b.example.org:81": "org,example,b,a:81)/",
        "http://example.org?q": "org,example)/?q",
        "about:blank": "about:blank",
    }
    assert (
        dict(
            make_single_column_df(spark, "url", *expected_keys)
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_archive_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (None, "u", "abc"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (3, "a", "abc"),
    ]
    captures_df = write_archive(
        create_local_df(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    records_df = fetch_records(captures_df, str(tmp_path)).select(
        "page_id", "record_type", "refers_to"
    )
    responses = [(page_id, "response", None) for page_id in (1, 2, 3, 3)]
    assert Counter(map(tuple, records_df.collect())) == Counter(
        [*responses, (None, "revisit", 3), (3, "revisit", 3)]
    )


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_index(
        write_archive(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path)),
        str(tmp_path),
    )
    assert list_captures(spark, str(tmp_path)).count() == 0
    assert (
        summarize_records(
            fetch_records(
                find_captures_by_url(
                    make_single_column_df(spark, "url", "a"), str(tmp_path)
                ),
                str(tmp_path),
            )
        )
        == []
    )
