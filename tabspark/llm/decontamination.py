"""Find and remove benchmark passages, using an FM-index over each shard of the corpus.

A shard is one Arrow batch of documents. The task that reads it builds a word-level index and searches it for every
benchmark window. The corpus is therefore never shuffled, and words are matched exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabspark.functions.matrices import concat_ranges
from tabspark.llm.batches import (
    as_lists,
    to_struct_array,
    make_arrow_udf,
    distinct,
    configure_session,
    to_utf8_buffer,
)
from tabspark.llm.columns import let, unnest_columns, nest_columns, total, clean_text
from tabspark.llm.fm_index import FmIndex
from tabspark.llm.gzip_members import folder_uri
from tabspark.llm.words import Words
from tabspark.operators.columns import unique_column_name
from tabspark.storage import new_checkpoint_path, list_names, pin_columnar

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words is matched.
ONE_WORD_IN = 20

# The benchmark is split by measured size into blocks of about this much text. A task holds one block at a time.
BLOCK_BYTES = 16 * 2**20

_EDGES = pa.list_(pa.struct([("word", pa.int32()), ("place", pa.int32())]))
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("starts", _EDGES),
        ("ends", _EDGES),
        ("items", pa.list_(pa.string())),
    ]
)
_BLOCK = pa.schema(
    {
        "block": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "vocabulary": pa.list_(pa.binary()),
        **dict.fromkeys(["codes", "ends", "lengths", "owners"], pa.list_(pa.int32())),
    }
)

_OffsetConverter = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    one_in: int = ONE_WORD_IN,
) -> DataFrame:
    """Add the columns ``n_words``, ``passages``, ``n_hit``, ``item_ids`` and ``contaminated``.

    The benchmark has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter. A document's word is matched if it lies in an occurrence of any window. Overlapping or
    adjacent occurrences are merged into passages (start and end in code points, and n_words). ``item_ids`` lists the
    items with a matching window, as sorted strings.

    Null and empty texts have no words in either input, and long texts are searched in full. Duplicate documents get
    identical results, and duplicate items count once. An item with a null id matches words but is not listed. An empty
    corpus returns no rows, and an empty benchmark matches nothing. Existing columns with the output names are replaced.
    """
    return _find_contamination(
        docs, benchmark, text, window, one_in, _to_code_point_offsets
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    one_in: int = ONE_WORD_IN,
) -> DataFrame:
    """Drop the documents that ``find_passages`` flags as contaminated, and remove matched passages from the rest.

    All input columns are preserved, whatever their names. Rows without a passage are unchanged, including null texts.
    """
    retained_df = _find_contamination(
        nest_columns(docs, text), benchmark, "text", window, one_in, _to_byte_offsets
    ).where("NOT contaminated")
    edited_text = let(
        clean_text("text").cast("binary"),
        lambda content: _remove_passages(content, col("passages")),
    )
    return unnest_columns(retained_df, text, when(col("n_hit") > 0, edited_text))


def _find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    window: int,
    one_in: int,
    unit: _OffsetConverter,
) -> DataFrame:
    spark = docs.sparkSession
    result_col = unique_column_name(docs, "found")
    pass_col = unique_column_name(docs, "fresh")
    result = col(result_col)
    searched_df = docs
    previous_blocks = []
    for blocks in _iter_scan_passes(spark, _write_benchmark_blocks(benchmark, window)):
        if previous_blocks:
            searched_df = pin_columnar(searched_df)
            previous_blocks[0].release()
        merged = (
            _merge_results(result, col(pass_col)) if previous_blocks else col(pass_col)
        )
        previous_blocks = blocks
        search_udf = make_arrow_udf(spark, partial(_search_shard, blocks, unit), _FOUND)
        searched_df = (
            searched_df.withColumn(pass_col, search_udf(clean_text(text)))
            .withColumn(result_col, merged)
            .drop(pass_col)
        )
    return (
        searched_df.withColumns(
            {
                "n_words": result.n_words,
                "passages": _merge_intervals(result.starts, result.ends),
            }
        )
        .withColumn("n_hit", total(col("passages"), lambda passage: passage.n_words))
        .withColumn(
            "item_ids", sort_array(array_distinct(array_compact(result["items"])))
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (one_in * col("n_hit") >= col("n_words")),
        )
        .drop(result_col)
    )


def _remove_passages(content: Column, passages: Column) -> Column:
    """Return the text without the passages. Slices bytes, as Spark would recount code points for every string slice."""
    starts = concat(F.array(lit(0)), passages["end"])
    ends = concat(passages["start"], F.array(length(content)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _write_benchmark_blocks(benchmark: DataFrame, window: int) -> list[str]:
    """Write the benchmark's windows to shared storage, one task per block, and return each block's folder."""
    spark = benchmark.sparkSession
    configure_session(spark)
    items = benchmark.select(
        col("item_id").cast("string"), clean_text("text").alias("text")
    )
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 1) / BLOCK_BYTES)

    def build_block(key: tuple, block_items: pa.Table) -> pa.Table:
        lists = [
            as_lists(values, np.array([0, len(values)]))
            for values in _WindowIndex.of(block_items, window).arrays()
        ]
        return pa.table([[key[0].as_py()], *lists], names=_BLOCK.names).cast(_BLOCK)

    # Add an empty placeholder item, which matches nothing, so that even an empty benchmark produces a block.
    items = items.union(spark.range(1).select(lit(None), lit("")))
    blocks = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    ).distinct()
    folder = new_checkpoint_path(spark, "windows")
    blocks.groupBy("block").applyInArrow(
        build_block, from_arrow_schema(_BLOCK)
    ).write.partitionBy("block").parquet(folder)
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.startswith("block=")
    ]


def _merge_results(previous: Column, current: Column) -> Column:
    lists = (
        concat(previous[field], current[field]).alias(field)
        for field in ("starts", "ends", "items")
    )
    return struct(current.n_words.alias("n_words"), *lists)


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals. With starts and ends each sorted, a gap is an end before the next start."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1).word < start.word)
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: (i == size(ends) - 1) | (end.word < get(starts, i + 1).word),
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(
                start.place.alias("start"),
                end.place.alias("end"),
                (end.word - start.word).alias("n_words"),
            ),
        )

    return let(
        sort_array(starts),
        lambda sorted_starts: let(
            sort_array(ends), lambda sorted_ends: merge(sorted_starts, sorted_ends)
        ),
    )


@dataclass(frozen=True)
class _WindowIndex:
    """The windows of one block. Window ``i`` is the ``lengths[i]`` words before ``ends[i]``, from item ``owners[i]``."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _WindowIndex:
        words = Words.of(pa.array(items["text"].to_pylist(), pa.string()))
        lengths = np.minimum(np.diff(words.bounds), window)[words.owners]
        last_words = np.flatnonzero(words.places >= lengths - 1)
        windows = (
            array.astype(np.int32)
            for array in (last_words + 1, lengths[last_words], words.owners[last_words])
        )
        return cls(
            items["item_id"].to_pylist(), words.vocabulary, words.codes, *windows
        )

    def arrays(self) -> list[pa.Array | np.ndarray]:
        return [
            pa.array(self.item_ids, pa.string()),
            self.vocabulary,
            self.codes,
            self.ends,
            self.lengths,
            self.owners,
        ]


class _BenchmarkBlock:
    """A stored block that each task reads directly. It is broadcast only if PyArrow cannot open its file system."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.uri = self.relayed = None
        try:
            self.uri = folder_uri(spark, folder)
            FileSystem.from_uri(self.uri)
        except (OSError, ValueError):
            self.relayed = spark.sparkContext.broadcast(
                spark.read.parquet(folder).toArrow()
            )

    @cached_property
    def windows(self) -> _WindowIndex:
        """The block's windows, cached for the rest of the task."""
        return self.read()

    def read(self) -> _WindowIndex:
        if self.relayed is None:
            file_system, path = FileSystem.from_uri(self.uri)
            table = pq.read_table(
                path, filesystem=file_system, partitioning=None, use_threads=False
            )
        else:
            table = self.relayed.value
        item_ids, vocabulary, *int_arrays = (
            table[name][0].values for name in _BLOCK.names[1:]
        )
        return _WindowIndex(
            item_ids.to_pylist(),
            vocabulary.cast(pa.large_binary()),
            *(array.to_numpy() for array in int_arrays),
        )

    def release(self) -> None:
        if self.relayed is not None:
            self.relayed.destroy()


def _iter_scan_passes(
    spark: SparkSession, folders: Sequence[str]
) -> Iterator[list[_BenchmarkBlock]]:
    """Yield the blocks for each pass over the corpus: all in one pass, or one per pass if they must be broadcast."""
    blocks = (_BenchmarkBlock(spark, folder) for folder in folders)
    for block in blocks:
        yield [block, *blocks] if block.relayed is None else [block]


def _occurrences(
    index: FmIndex, words: Words, windows: _WindowIndex, items: list[set]
) -> np.ndarray:
    """Return the document, first word and last word of every window occurrence.

    Also adds the matching item ids to each document's set in ``items``, in place.
    """
    n_docs = len(items)
    code_to_symbol = (
        pc.add(pc.index_in(windows.vocabulary, words.vocabulary), n_docs)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(
        code_to_symbol[windows.codes], windows.ends, windows.lengths
    )

    # Deduplicate identical windows into phrases, so that each is located only once.
    matched = np.flatnonzero(counts)
    phrase_keys = rows[matched] << 32 | windows.lengths[matched]
    _, unique_indices, phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    rows, counts, lengths = (
        array[matched[unique_indices]] for array in (rows, counts, windows.lengths)
    )
    positions = index.locate(concat_ranges(rows, counts))
    phrases = np.repeat(np.arange(len(counts)), counts)
    doc_indices = np.searchsorted(words.bounds[1:] + np.arange(n_docs), positions)

    items_by_phrase = defaultdict(set)
    for phrase, item in zip(phrase_ids.tolist(), windows.owners[matched].tolist()):
        items_by_phrase[phrase].add(windows.item_ids[item])
    for pair in distinct(doc_indices << 32 | phrases).tolist():
        items[pair >> 32] |= items_by_phrase[pair & 0xFFFFFFFF]
    return np.stack(
        [
            doc_indices,
            positions - doc_indices,
            positions - doc_indices + lengths[phrases] - 1,
        ]
    )


def _search_shard(
    blocks: Sequence[_BenchmarkBlock], unit: _OffsetConverter, texts: pa.Array
) -> pa.Array:
    words, n_docs = Words.of(texts), len(texts)
    # End each document with a unique sentinel, so that no match spans two documents.
    index = FmIndex(
        np.insert(words.codes + n_docs, words.bounds[1:], np.arange(n_docs))
    )
    items = [set() for _ in range(n_docs)]
    block_windows = (
        block.windows if len(blocks) == 1 else block.read() for block in blocks
    )
    matches = np.hstack(
        [_occurrences(index, words, windows, items) for windows in block_windows]
    )
    doc_indices, first_words, last_words = matches[:, np.argsort(matches[1])]

    starts, ends = unit(
        texts,
        doc_indices,
        np.stack([words.starts[first_words], words.ends[last_words]]),
    )
    match_offsets = np.searchsorted(doc_indices, np.arange(n_docs + 1))
    doc_starts = words.bounds[doc_indices]
    return to_struct_array(
        n_words=np.diff(words.bounds),
        starts=as_lists(
            to_struct_array(word=first_words - doc_starts, place=starts), match_offsets
        ),
        ends=as_lists(
            to_struct_array(word=last_words + 1 - doc_starts, place=ends), match_offsets
        ),
        items=pa.array(map(list, items), pa.list_(pa.string())),
    )


def _to_byte_offsets(
    texts: pa.Array, owners: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to byte offsets within each text."""
    return places - to_utf8_buffer(texts)[1][owners]


def _to_code_point_offsets(
    texts: pa.Array, owners: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets within each text."""
    data, offsets = to_utf8_buffer(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = offsets[owners]
    return (
        places
        - np.searchsorted(continuations, places)
        - (text_starts - np.searchsorted(continuations, text_starts))
    )
