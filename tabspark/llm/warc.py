"""Write web pages to WARC 1.1 files (ISO 28500) with payload deduplication, and read them through a capture index."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    str_to_map,
    struct,
    substring,
    substring_index,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabspark import storage
from tabspark.functions.sql import quote
from tabspark.llm.batches import BATCH_BYTES, configure_session
from tabspark.llm.capture_index import (
    BLOCK_LINES,
    CAPTURE_SCHEMA,
    CaptureIndex,
    escape_url,
)
from tabspark.llm.columns import content_hash, join_by_content_hash, clean_text
from tabspark.llm.gzip_members import (
    MemberLocation,
    MemberReader,
    MemberWriter,
    folder_uri,
)

DEFAULT_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_PARTS_SCHEMA = pa.schema(
    {"warc_head": pa.string(), "http_head": pa.string(), "payload": pa.binary()}
)
_DOUBLE_CRLF = b"\r\n\r\n"


class WebArchive:
    """A WARC archive in ``folder``, with compressed records under ``warc`` and the capture index under ``index``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.uri = folder_uri(spark, f"{self.folder}/warc")
        self.index = CaptureIndex(spark, f"{self.folder}/index")

    def write(
        self,
        pages_df: DataFrame,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write and index one record per page, with its UTF-8 encoded HTML as the payload. The key must be an integer.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest key, then URL,
        becomes the response record, and the others become revisit records. Only digests are shuffled to find them.

        Null HTML becomes an empty payload, a null or empty URL becomes ``DEFAULT_URL``, and null keys sort lowest.
        Duplicate rows produce identical records. Payloads are never truncated, and other columns are ignored. Empty
        input produces an empty archive. Raises ``FileExistsError`` if the folder already contains a complete archive.
        """
        if storage.is_complete(self.spark, self.index.shard_table):
            raise FileExistsError(f"{self.folder} holds an archive already")
        configure_session(self.spark)
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        page = struct(
            col(quote(key)).cast("long").alias("id"), _target_uri(url).alias("url")
        )
        cleaned_df = pages_df.select(page.alias("page"), clean_text(html).alias("html"))
        records_df = _build_records(
            join_by_content_hash(
                cleaned_df,
                "html",
                _find_canonical_responses(cleaned_df, min_revisit_bytes),
                "equal",
            ),
            date,
        )
        captures_df = storage.pin_columnar(
            records_df.mapInArrow(
                partial(_write_records, self.uri, date), CAPTURE_SCHEMA
            )
        )
        self.index.write(
            captures_df.withColumn("timestamp", lit(f"{capture_time:%Y%m%d%H%M%S}")),
            block_lines,
        )

    def fetch(self, urls_df: DataFrame, url: str = "url") -> DataFrame:
        """Return each record whose index key matches any of the URLs once, with the same schema as ``read``."""
        return self.read(self.index.find(urls_df.select(_target_uri(url).alias("url"))))

    def read(self, captures_df: DataFrame) -> DataFrame:
        """Read the records for the given index entries, using one byte-range read per record.

        Columns: page_id, url, record_type, payload_bytes and payload_digest (both of the full payload), refers_to and
        refers_to_url (the response a revisit points to), and html (responses only). A digest mismatch raises an error.
        """
        configure_session(self.spark)
        locations_df = captures_df.select(*MemberLocation._fields).sortWithinPartitions(
            "file", "offset"
        )
        parts_df = locations_df.mapInArrow(
            partial(_read_records, self.uri), from_arrow_schema(_RECORD_PARTS_SCHEMA)
        )
        parsed_df = parts_df.select(
            *map(_fields, ("warc_head", "http_head")),
            "payload",
            F.sha1("payload").alias("sha1"),
        )
        warc_headers = col("warc_head")
        http_headers = col("http_head")
        is_response = warc_headers["WARC-Type"] == "response"
        digest = substring_index(warc_headers["WARC-Payload-Digest"], ":", -1)
        digest_error = raise_error(
            concat(lit("wrong payload in record "), warc_headers["WARC-Record-ID"])
        )
        return parsed_df.select(
            warc_headers["Page-ID"].cast("long").alias("page_id"),
            warc_headers["WARC-Target-URI"].alias("url"),
            warc_headers["WARC-Type"].alias("record_type"),
            http_headers["Content-Length"].cast("long").alias("payload_bytes"),
            when(is_response & (_hex_to_base32(col("sha1")) != digest), digest_error)
            .otherwise(digest)
            .alias("payload_digest"),
            warc_headers["Refers-To-Page-ID"].cast("long").alias("refers_to"),
            warc_headers["WARC-Refers-To-Target-URI"].alias("refers_to_url"),
            when(is_response, col("payload").cast("string")).alias("html"),
        )


def _target_uri(url: str) -> Column:
    return coalesce(nullif(escape_url(clean_text(url)), lit("")), lit(DEFAULT_URL))


def _find_canonical_responses(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page for each duplicated payload: the one whose response record stores it."""
    return (
        pages_df.where(octet_length("html") >= min_bytes)
        .groupBy(content_hash(col("html")).alias("address"))
        .agg(F.max("page").alias("response"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def _build_records(pages_df: DataFrame, date: str) -> DataFrame:
    page = col("page")
    response = col("response")
    payload = col("html").cast("binary")
    is_revisit = response.isNotNull()
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length(payload),
    }
    blocks_df = pages_df.select(
        page,
        "html",
        when(col("equal.response") != page, col("equal.response")).alias("response"),
        F.sha1(payload).alias("sha1"),
    ).select(
        page,
        response,
        _hex_to_base32(col("sha1")).alias("payload_digest"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        concat(
            _build_header("HTTP/1.1 200 OK", http_headers),
            when(is_revisit, b"").otherwise(payload),
        ).alias("block"),
    )
    warc_headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(response)),
        "WARC-Refers-To-Target-URI": response.url,
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": page.id,
        "Refers-To-Page-ID": response.id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    record = concat(_build_header("WARC/1.1", warc_headers), "block", lit(_DOUBLE_CRLF))
    return blocks_df.select(
        page.url.alias("url"), "record_type", "payload_digest", record.alias("record")
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a header block to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(start_line), *lines).cast("binary"), lit(_DOUBLE_CRLF)
    )


def _fields(head: str) -> Column:
    return str_to_map(head, lit("\r\n"), lit(": ")).alias(head)


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's ID and task retries write the same IDs."""
    name_hash = md5(concat_ws(" ", page.id, page.url, "payload_digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten hex digits at a time."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _build_warcinfo_record(date: str, name: str) -> bytes:
    block = "software: tabspark\r\nformat: WARC File Format 1.1\r\n"
    header = (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid.uuid4().urn}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Filename: {name}\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(block)}"
    )
    return header.encode() + _DOUBLE_CRLF + block.encode() + _DOUBLE_CRLF


def _write_records(
    uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberWriter(uri, ".warc.gz", partial(_build_warcinfo_record, date)) as writer:
        for batch in batches:
            locations = [
                writer.append(record) for record in batch["record"].to_pylist()
            ]
            metadata = {
                name: batch[name] for name in batch.schema.names if name != "record"
            }
            yield pa.record_batch(
                metadata | dict(zip(MemberLocation._fields, map(list, zip(*locations))))
            )


def _read_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with MemberReader(uri) as reader:
        for batch in batches:
            records, n_bytes = [], 0
            for row_number, location in enumerate(zip(*batch.to_pydict().values()), 1):
                record = reader.read(*location)
                records.append(record.removesuffix(_DOUBLE_CRLF).split(_DOUBLE_CRLF, 2))
                n_bytes += len(record)
                if n_bytes >= BATCH_BYTES or row_number == len(batch):
                    yield pa.record_batch(
                        list(map(list, zip(*records))), schema=_RECORD_PARTS_SCHEMA
                    )
                    records, n_bytes = [], 0
