"""A two-level index from URLs to archived records, in the ZipNum layout used by web archives.

Captures are sorted by their reversed-host key and written as CDXJ lines in compressed blocks. A sparse directory has
one entry per block. A lookup binary-searches the directory, reads only the matching blocks, and binary-searches their
lines. Each range partition writes one shard with its own directory, so no task ever needs the whole directory.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract,
    replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabspark.llm.batches import make_arrow_udf, configure_session
from tabspark.llm.gzip_members import MemberReader, MemberWriter, folder_uri

BLOCK_LINES = 3000

# Each task looks up and then reads the records of one shard.
SHARD_LINES = 100 * BLOCK_LINES

CAPTURE_SCHEMA = "url string, record_type string, payload_digest string, file string, offset long, length long"

# Shard entries use the same schema as block entries, but point to the shard's directory.
_DIRECTORY_ENTRY_SCHEMA = pa.schema(
    {
        "first_key": pa.string(),
        "last_key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

# Captures the host (without a leading www), port, path and query of a lowercase URL.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]/]*\]|[^/?#:]*)(:\d*)?)?([^?#]*)(?:\?([^#]*))?"


def escape_url(url: Column) -> Column:
    """Percent-encode the whitespace in a URL that would break a header or an index line."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def url_key(url: Column) -> Column:
    """The key under which a URL is filed: ``https://www.Example.org/a/?y=1&x=2#top`` is ``org,example)/a?x=2&y=1``."""
    host, port, path, query = (
        regexp_extract(lower(escape_url(url)), _URL_PATTERN, group)
        for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
        rtrim(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")), lit("?")
        ),
    )


class CaptureIndex:
    """A capture index stored in ``folder``. It is committed once its shard table is fully written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.shard_table = f"{folder}/shards"
        self.uri = folder_uri(spark, f"{folder}/blocks")

    def write(self, captures: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Index rows that have a ``timestamp`` and the columns of ``CAPTURE_SCHEMA``.

        Key ties are broken by timestamp and archive location, so a hot host or URL simply spans many blocks and shards.
        """
        configure_session(self.spark)
        details = to_json(
            struct("url", "record_type", "payload_digest", "file", "offset", "length")
        )
        keyed = captures.withColumn("key", url_key(col("url")))
        sort_cols = ["key", "timestamp", "file", "offset"]
        n_shards = max(
            math.ceil(captures.count() / SHARD_LINES),
            self.spark.sparkContext.defaultParallelism,
        )
        sorted_df = keyed.repartitionByRange(n_shards, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        lines = sorted_df.select(concat_ws(" ", "key", "timestamp", details))
        write_shard = partial(_write_shard, self.uri, block_lines)
        lines.mapInArrow(
            write_shard, from_arrow_schema(_DIRECTORY_ENTRY_SCHEMA)
        ).write.parquet(self.shard_table)

    def find(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key matches any ``url``. Duplicate lookup keys are removed first."""
        keys = urls.select(url_key(col("url")).alias("low")).distinct()
        return self._between(keys.withColumn("high", col("low")))

    def find_domain(self, domain: str) -> DataFrame:
        """Return the captures of a domain and its subdomains on default ports. Reversed hosts make this one range scan."""
        host = ",".join(reversed(domain.lower().split(".")))
        low = lit(f"{host})").alias("low")
        high = lit(f"{host}-").alias("high")
        return self._between(self.spark.range(1).select(low, high))

    def _between(self, ranges: DataFrame) -> DataFrame:
        """Return the captures with keys from ``low`` to ``high``. Each range is routed to every shard it overlaps."""
        entries = self.spark.read.parquet(self.shard_table).collect()
        shards = self.spark.sparkContext.broadcast(sorted(map(tuple, entries)))

        def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
            shard_ids = (
                _find_overlapping_entries(shards.value, low, high)
                for low, high in zip(lows.to_pylist(), highs.to_pylist())
            )
            return pa.array(map(list, shard_ids), pa.list_(pa.int32()))

        route_udf = make_arrow_udf(
            self.spark, find_overlapping_shards, pa.list_(pa.int32())
        )
        routed = ranges.withColumn("shards", route_udf("low", "high"))
        shard_ranges = routed.select(explode("shards").alias("shard"), "low", "high")
        sorted_df = shard_ranges.repartitionById(
            max(len(entries), 1), "shard"
        ).sortWithinPartitions("shard", "low")
        lines = sorted_df.mapInArrow(
            partial(_search_shards, self.uri, shards), "line string"
        )
        key, timestamp, details = (split("line", " ", 3)[i] for i in range(3))
        parsed = lines.select(key, timestamp, from_json(details, CAPTURE_SCHEMA)).toDF(
            "key", "timestamp", "details"
        )
        return parsed.select("key", "timestamp", "details.*")


def _parse_line_key(line: str) -> str:
    return line[: line.index(" ")]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> range:
    """Return the indices of the directory entries that may contain keys from ``low`` to ``high``."""
    return range(
        bisect_left(entries, low, key=itemgetter(1)),
        bisect_right(entries, high, key=itemgetter(0)),
    )


def _write_shard(
    uri: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch.column(0).to_pylist())
    with MemberWriter(uri, ".cdx.gz") as block_writer:
        directory = [
            (
                _parse_line_key(block[0]),
                _parse_line_key(block[-1]),
                *block_writer.append("\n".join([*block, ""]).encode()),
            )
            for block in batched(lines, block_lines)
        ]
    if directory:
        with MemberWriter(uri, ".directory.json.gz") as directory_writer:
            shard_entry = (
                directory[0][0],
                directory[-1][1],
                *directory_writer.append(json.dumps(directory).encode()),
            )
        yield pa.record_batch(
            [[value] for value in shard_entry], schema=_DIRECTORY_ENTRY_SCHEMA
        )


def _search_shards(
    uri: str, shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines in each key range. Input is sorted by shard and key, so each directory and block is read once."""
    with MemberReader(uri) as reader:
        read_directory = lru_cache(1)(lambda *member: json.loads(reader.read(*member)))
        read_block = lru_cache(1)(
            lambda *member: reader.read(*member).decode().split("\n")[:-1]
        )

        def search(shard: int, low: str, high: str) -> Iterator[str]:
            directory = read_directory(*shards.value[shard][2:])
            for block_index in _find_overlapping_entries(directory, low, high):
                lines = read_block(*directory[block_index][2:])
                yield from lines[
                    bisect_left(lines, low, key=_parse_line_key) : bisect_right(
                        lines, high, key=_parse_line_key
                    )
                ]

        queries = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for matched_lines in batched(
            (line for row in queries for line in search(*row)), BLOCK_LINES
        ):
            yield pa.record_batch({"line": pa.array(matched_lines, pa.string())})
