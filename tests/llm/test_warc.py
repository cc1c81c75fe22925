import base64
import gzip
import hashlib
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tabspark.llm.capture_index import url_key
from tabspark.llm.gzip_members import to_pyarrow_uri
from tabspark.llm.jobs import archive_round_trip
from tabspark.llm.warc import WebArchive
from tests.helpers import collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    sort_rows,
    read_rows,
    table,
    with_conflicting_columns,
)

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
PAGES = [
    (1, "http://example.com/a", "<p>same"),
    (9, "https://www.example.com/b", "<p>same"),
    (None, "", "<p>same"),
    (2, None, None),
    (3, "http://blog.example.com/", ""),
    (4, "http://example.community/", LONG_TEXT),
    (5, "http://x.example/a b\r\nWARC-Type: forged", "é𝒳\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "no url at all", "twice"),
    (6, "no url at all", "twice"),
    *((100 + n, "http://hot.example/", f"version {n % 25}") for n in range(40)),
    *((200 + n, f"http://host{n % 7}.example/{n}", f"page {n}") for n in range(40)),
]


def expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def summary(records):
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sort_rows(collect_rows(records.select(columns)))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WebArchive(spark, tmp_path_factory.mktemp("web archive"))
    pages = with_conflicting_columns(table(spark, PAGES, SCHEMA))
    archive.write(
        pages, captured_at=datetime(2024, 2, 3, 4, 5, 6, tzinfo=UTC), block_lines=4
    )
    return archive


def test_all_pages_round_trip(spark, archive):
    records = archive.fetch(table(spark, PAGES, SCHEMA))
    assert summary(records) == sort_rows(expected_records(PAGES))
    payloads = {page_id: html or "" for page_id, _, html in PAGES}
    assert all(
        payloads[row.page_id] == row.html
        for row in records.filter("record_type = 'response'").collect()
    )


def test_output_files_are_valid_warc(archive):
    headers = []
    for file in Path(archive.folder, "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                header = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                stream.read(int(header["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert header["WARC-Date"] == "2024-02-03T04:05:06Z"
                headers.append(header)
    responses = {
        header["WARC-Record-ID"]: header
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert headers[0]["WARC-Type"] == "warcinfo"
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(PAGES)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_url_lookup_spans_blocks_and_shards(spark, archive):
    urls = spark.createDataFrame(
        [("HTTP://www.hot.example:80#x",), ("http://absent.example/",)], "url string"
    )
    assert sorted(row.page_id for row in archive.fetch(urls).collect()) == list(
        range(100, 140)
    )


def test_domain_lookup_returns_only_domain_and_subdomains(archive):
    assert sorted(
        row.page_id
        for row in archive.read(archive.index.find_domain("example.com")).collect()
    ) == [1, 3, 9]


def test_lookup_reads_only_matching_block_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    archive = WebArchive(spark, tmp_path)
    pages = table(spark, PAGES, SCHEMA)
    archive.write(pages, min_revisit_bytes=8, block_lines=4)
    assert summary(archive.fetch(pages)) == sort_rows(expected_records(PAGES, 8))
    for block_index_path in tmp_path.glob("index/blocks/*.json.gz"):
        for first_key, last_key, file_name, offset, length in json.loads(
            gzip.decompress(block_index_path.read_bytes())
        ):
            if not first_key <= "example,host3)/10" <= last_key:
                # Deliberately corrupt the blocks that the lookup should not read.
                with block_index_path.with_name(file_name).open("r+b") as shard_file:
                    shard_file.seek(offset)
                    shard_file.write(b"x" * length)
    assert [
        row.html for row in archive.fetch(pages.filter("page_id = 210")).collect()
    ] == ["page 10"]


def test_url_key_reverses_host_and_normalises_url(spark):
    expected_keys = {
        "https://user@www.Example.org:443/A/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "about:blank": ")/about:blank",
    }
    assert list(
        spark.range(1).select(*(url_key(lit(url)) for url in expected_keys)).first()
    ) == list(expected_keys.values())


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(table(spark, [], SCHEMA))
    assert archive.fetch(table(spark, PAGES[:2], SCHEMA)).collect() == []
    with pytest.raises(FileExistsError):
        archive.write(table(spark, PAGES[:2], SCHEMA))


def test_job_round_trips_all_pages(spark, tiny_dir):
    pages = read_rows(tiny_dir, "pages", *SCHEMA.names)
    assert summary(archive_round_trip(spark, tiny_dir)) == sort_rows(
        expected_records(pages)
    )


def test_to_pyarrow_uri_converts_hadoop_s3_schemes():
    assert (
        to_pyarrow_uri("s3a://bucket/crawl")
        == to_pyarrow_uri("s3n://bucket/crawl")
        == "s3://bucket/crawl"
    )
    assert to_pyarrow_uri("hdfs://host:8020/crawl") == "hdfs://host:8020/crawl"
