"""Tests for WARC round trips and capture index lookups. The pages defined here are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql.functions import lit

from slipwatch.llm import queries
from slipwatch.llm.capture_index import url_key
from slipwatch.llm.corpus import CORPUS_SCHEMAS
from slipwatch.llm.warc_records import decode_record, encode_record
from slipwatch.llm.web_archive import WebArchive
from slipwatch.session import create_local_df
from tests.support.checks import assert_same_rows

EDGE_CASE_PAGES = [
    (3, "http://a.example/x", "<p>same</p>"),
    (0, "http://a.example/x", "<p>same</p>"),
    (0, "http://a.example/x", "<p>same</p>"),
    (None, "http://b.example/", "<p>same</p>"),
    (None, "http://b.example/alone", "no id"),
    (5, None, None),
    (6, "", ""),
    (
        7,
        "not a url\r\nWARC-Type: revisit   中文",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (8, "http://[::1]:8080/%zz?#", "é" * 2_000_000),
]


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, CORPUS_SCHEMAS["pages"]).withColumn(
        "payload", lit(1)
    )


def make_urls_df(spark, *urls):
    return create_local_df(spark, zip(urls), "url string")


def expected_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = {
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        }
        canonical_id = min(matching_ids - {None}, default=None)
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def test_sample_pages_round_trip(spark, sample_dir, sample_rows):
    expected = expected_records(sample_rows("pages", "page_id", "url", "html"))
    assert_same_rows(
        queries.archived_pages(spark, sample_dir), [row[:5] for row in expected]
    )


@pytest.mark.parametrize(
    "rows, min_bytes", [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 11), ([], 0)]
)
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, rows, min_bytes):
    archive = WebArchive(spark, str(tmp_path / "an archive"))
    archive.write(make_pages_df(spark, rows), min_bytes, file_bytes=500, block_lines=2)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    records_df = archive.fetch(make_pages_df(spark, rows)).select(columns)
    assert_same_rows(records_df, expected_records(rows, min_bytes))
    with pytest.raises(FileExistsError):
        archive.write(make_pages_df(spark, rows))


def test_warc_files_can_be_read_sequentially_without_index(spark, tmp_path):
    WebArchive(spark, str(tmp_path)).write(make_pages_df(spark, EDGE_CASE_PAGES))
    records = []
    for path in (tmp_path / "warc").iterdir():
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                header = b"".join(iter(stream.readline, b"\r\n")).decode()
                records.append(dict(re.findall(r"(.*?): (.*)\r\n", header)))
                stream.read(int(records[-1]["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"
    response_ids = {
        header["WARC-Record-ID"]
        for header in records
        if header["WARC-Type"] == "response"
    }
    referenced_ids = [
        header["WARC-Refers-To"]
        for header in records
        if header["WARC-Type"] == "revisit"
    ]
    assert (
        len(records) == len(EDGE_CASE_PAGES)
        and len(referenced_ids) == 3
        and set(referenced_ids) <= response_ids
    )


def test_exact_prefix_and_domain_lookups_span_index_blocks_and_parts(
    spark, tmp_path, as_if_large
):
    hosts = ["a.example", "m.a.example", "ab.example", "a.example:81"]
    rows = [(n, f"http://{hosts[n % 4]}/{n}", f"page {n}") for n in range(200)]
    rows += [(n, "http://hot.example/", f"page {n}") for n in range(200, 350)]
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_pages_df(spark, rows), block_lines=7)

    def lookup_page_ids(*urls, match="exact"):
        captures_df = archive.captures(make_urls_df(spark, *urls), match)
        return sorted(row.page_id for row in captures_df.collect())

    assert lookup_page_ids(
        "https://WWW.a.example/8#top", "a.example/8", "a.example/9", "zz.example"
    ) == [8]
    assert lookup_page_ids("http://hot.example") == list(range(200, 350))
    assert lookup_page_ids("http://a.example/4", match="prefix") == [4, 40, 44, 48]
    assert lookup_page_ids("a.example", match="domain") == [
        n for n in range(200) if n % 4 != 2
    ]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@www.A.org:443/B?y=2&x=1#c": "org,a)/b?x=1&y=2",
        "http://m.a.org:8080": "org,a,m:8080)/",
        "a.org/two words": "org,a)/two%20words",
        None: ")/",
    }
    assert_same_rows(
        make_urls_df(spark, *expected_keys).select("url", url_key("url")),
        expected_keys.items(),
    )


def test_rejects_corrupt_payload():
    record = encode_record(
        {"page_id": 1, "url": None}, b"whole", None, "2024-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        decode_record(record.replace(b"whole", b"holes"))
