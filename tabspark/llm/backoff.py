"""Stupid Backoff scoring (Brants, Popat, Xu, Och and Dean 2007), implemented as a join with an n-gram count table.

1. Documents are tokenized once, without a shuffle, and stored in shards of bounded size.
2. Each shard is exploded into one row per distinct n-gram, so even the most frequent word has only one row per shard.
3. Spark aggregates these rows into the hash-partitioned count table and joins them to it.
4. The counts are shuffled back to their shards, where each word is scored. Spark sums the scores per document.

The exploded rows are many times larger than the corpus, so steps 2 and 3 process one hash range at a time and delete
its shuffle files before the next. Beyond bigrams they also process one length at a time to allow pruning: an n-gram
can only occur outside its shard if both of its (n-1)-grams do (Berberich and Bedathur 2013), and all other n-grams
are fully counted within their shard.

Tokenization ignores case and ASCII punctuation, and each n-gram is identified by its full 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from tabspark.functions.matrices import rebatch
from tabspark.functions.sql import quote
from tabspark.llm.batches import (
    to_binary_array,
    as_lists,
    sizes_to_offsets,
    configure_session,
    run_start_mask,
)
from tabspark.llm.columns import clean_text
from tabspark.llm.words import HashedWords, Words
from tabspark.storage import pin_columnar, checkpoint_with_ids

# Approximate maximum number of exploded rows that one task aggregates and joins.
TASK_ROWS = 500_000

# The zero-length n-gram, which occurs at every position. Its count is the total number of words in the corpus.
EMPTY_GRAM = 0

_ALL_HASHES = (-(2**63), 2**63 - 1)
_EXPLODED = "gram long, slot int, shard long, own long"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A shard id holds the partition id in its upper bits and the index within that partition in its lower bits.
_INDEX_BITS = 33
_INDEX = f"shard & {2**_INDEX_BITS - 1}L"
_DIGIT_NO_BITS = 3


@dataclass(frozen=True)
class BackoffScorer:
    """Scores each word using the longest known n-gram that ends in it, up to ``order`` words long.

    The score is the n-gram count divided by its context count, multiplied by ``penalty`` for each longer n-gram in the
    document that was not found. An out-of-vocabulary word backs off once more, to ``1 / (corpus word count + 1)``.

    A task needs about 30 times ``shard_bytes`` of memory. Increasing ``n_ranges`` reduces disk usage at the cost of
    more passes over the stored shards. Neither setting affects the scores.
    """

    order: int = 3
    penalty: float = 0.4
    shard_bytes: int = 6 * 2**20
    n_ranges: int = 2

    def count(
        self, corpus: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the ``count`` of each ``gram`` up to ``order``. Persist the result to score many datasets with it."""
        shards = self._shards(corpus, key, text)
        grams = _explode_ngrams(shards, range(1, self.order + 1), _ALL_HASHES).select(
            "gram", "own"
        )
        empty_grams = shards.select(lit(EMPTY_GRAM).cast("long"), "n_words")
        return grams.union(empty_grams).groupBy("gram").agg(F.sum("own").alias("count"))

    def score(
        self,
        docs: DataFrame,
        counts: DataFrame | None = None,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return each row's key, ``n_words``, ``log10_score``, ``mean_log10_score``, ``perplexity`` and ``n_matched``.

        ``n_matched[n]`` is the number of words scored by an n-gram of length n; index 0 counts out-of-vocabulary words.
        Without ``counts``, scoring is leave-one-out: each row is scored against all other rows, because it would never
        back off if its own n-grams were counted.

        Null and empty texts have no words, a score of 0 and null per-word metrics. Long texts are not truncated.
        Duplicate texts and rows count as other rows, and keys may be null. Other columns are ignored, and empty input
        produces empty output.
        """
        shards = self._shards(docs, key, text)
        stats = shards.selectExpr(
            "count(*)", "sum(n_words)", "max(n_words)", "max(shard)", f"max({_INDEX})"
        )
        n_shards, n_words, max_shard_words, max_shard_id, max_index = (
            stat or 0 for stat in stats.first()
        )
        codec = _EntryCodec.sized_for(
            max_shard_id, max_index, self.order * max_shard_words
        )
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(math.ceil(n_words / self.n_ranges / TASK_ROWS), n_cores)

        def lookup_counts(grams: DataFrame, hashes: tuple[int, int]) -> DataFrame:
            partitioned = grams.select("gram", codec.place, "own").repartition(
                n_tasks, "gram"
            )
            return pin_columnar(
                _join_external_counts(partitioned, counts, hashes, codec)
            )

        with _eager_shuffle_cleanup(docs.sparkSession):
            base_lengths = range(1, min(self.order, 2) + 1)
            count_dfs = [
                lookup_counts(_explode_ngrams(shards, base_lengths, hashes), hashes)
                for hashes in self._ranges()
            ]
            for length in range(3, self.order + 1):
                with_shorter = _cogroup_with_counts(
                    shards, count_dfs[-self.n_ranges :], n_shards
                )
                count_dfs += [
                    lookup_counts(_extended(with_shorter, length, hashes), hashes)
                    for hashes in self._ranges()
                ]

        leave_one_out = counts is None
        if not leave_one_out:
            n_words = (
                counts.where(col("gram") == EMPTY_GRAM).agg(F.sum("count")).first()[0]
                or 0
            )
        word_scores = _cogroup_with_counts(shards, count_dfs, n_shards).applyInArrow(
            lambda shard, external_counts: self._score_words(
                shard, external_counts, n_words, leave_one_out
            ),
            "shard long, row int, matched byte, score double",
        )
        lengths = range(self.order + 1)
        doc_scores = word_scores.groupBy("shard", "row").agg(
            F.count("*").alias("n_words"),
            F.sum("score").alias("log10_score"),
            array(*(count_if(col("matched") == length) for length in lengths)).alias(
                "n_matched"
            ),
        )
        rows = shards.select("shard", posexplode("keys").alias("row", "key")).join(
            doc_scores, ["shard", "row"], "left"
        )
        mean_score = col("log10_score") / col("n_words")
        return rows.select(
            col("key").alias(key),
            *(zeroifnull(name).alias(name) for name in ("n_words", "log10_score")),
            mean_score.alias("mean_log10_score"),
            F.pow(lit(10.0), -mean_score).alias("perplexity"),
            coalesce(
                "n_matched", array_repeat(lit(0).cast("long"), len(lengths))
            ).alias("n_matched"),
        )

    def _ranges(self) -> list[tuple[int, int]]:
        """Return the inclusive lower and upper bounds of each hash range."""
        boundaries = [
            _ALL_HASHES[0] + 2**64 * i // self.n_ranges
            for i in range(self.n_ranges + 1)
        ]
        return [
            (low, next_low - 1) for low, next_low in zip(boundaries, boundaries[1:])
        ]

    def _shards(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """Checkpoint one row per ``shard`` of consecutive documents, holding their ``keys`` and encoded words."""
        configure_session(docs.sparkSession)
        rows = docs.select(col(quote(key)).alias("key"), clean_text(text).alias("text"))
        keys_ddl = f"keys array<{rows.schema['key'].dataType.simpleString()}>"
        schema = f"{keys_ddl}, n_words long, sizes array<long>, vocabulary binary, codes binary"
        shards = rows.mapInArrow(
            lambda batches: map(
                _encode_shard, _rebatch_by_bytes(batches, self.shard_bytes)
            ),
            schema,
        )
        return checkpoint_with_ids(shards, "shard")

    def _score_words(
        self,
        shard: pa.Table,
        external_counts: pa.Table,
        n_words: int,
        leave_one_out: bool,
    ) -> pa.Table:
        """Return one row per word in a shard, with its document's ``row``, ``matched`` n-gram length and ``score``."""
        words, grams_by_length = _decode_shard(shard, self.order, every_word=True)
        totals = _sum_counts_by_slot(external_counts, grams_by_length[-1].slots.stop)
        context_counts = (n_words - leave_one_out * np.diff(words.bounds))[words.owners]
        longest_match = np.zeros(len(context_counts), np.int8), 1, context_counts + 1
        for length, grams in enumerate(grams_by_length, 1):
            counts = np.zeros(len(context_counts), np.int64)
            local_counts = grams.in_other_texts(words.owners) if leave_one_out else 0
            counts[grams.ends] = (
                np.repeat(totals[grams.slots], grams.own) + local_counts
            )
            seen = counts > 0
            matched, count, context_count = (
                np.where(seen, *pair)
                for pair in zip((length, counts, context_counts), longest_match)
            )
            longest_match, context_counts = (matched, count, context_count), np.roll(
                counts, 1
            )
        n_backoffs = np.minimum(words.places + 1, self.order) - matched
        scores = np.log10(
            count / np.maximum(context_count, count)
        ) + n_backoffs * math.log10(self.penalty)
        shard_ids = pa.repeat(shard["shard"][0], len(scores))
        return pa.table(
            {
                "shard": shard_ids,
                "row": words.owners.astype(np.int32),
                "matched": matched,
                "score": scores,
            }
        )


@dataclass(frozen=True)
class _NGrams:
    """The distinct n-grams of one length in a shard. ``slots`` is their index range, following the shorter n-grams.

    ``ends`` holds the position of the last word of each occurrence, sorted by n-gram and then by position. For each
    n-gram, ``firsts`` is its start offset in ``ends`` and ``own`` is its count within the shard.
    """

    slots: slice
    ends: np.ndarray
    firsts: np.ndarray
    own: np.ndarray

    def in_other_texts(self, doc_indices: np.ndarray) -> np.ndarray:
        """For each occurrence in ``ends``, count the same n-gram in the shard's other documents."""
        is_run_start = run_start_mask(doc_indices.astype(np.int32).take(self.ends))
        is_run_start[self.firsts] = True
        doc_counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        return np.repeat(self.own, self.own) - np.repeat(doc_counts, doc_counts)

    def rows(
        self, shard: pa.Scalar, hashes: np.ndarray, mask: np.ndarray
    ) -> pa.RecordBatch:
        """Return one row per n-gram selected by ``mask``. Both ``mask`` and ``hashes`` are indexed by end position."""
        first_ends = self.ends[self.firsts]
        selected = np.flatnonzero(mask[first_ends])
        return pa.record_batch(
            {
                "gram": hashes[first_ends[selected]],
                "slot": (self.slots.start + selected).astype(np.int32),
                "shard": pa.repeat(shard, len(selected)),
                "own": self.own[selected],
            }
        )


@dataclass(frozen=True)
class _EntryCodec:
    """Bit-packs joined rows into 64-bit entries for the shuffle back to their shards.

    ``collect_list`` would sort the rows once there are many shards, and transferring them to Python has a per-column
    cost. An entry consists of a ``place`` (shard and slot), a digit index, and that digit of the count. Nearly all
    counts fit in a single digit.
    """

    index_bits: int
    slot_bits: int
    digit_bits: int

    @classmethod
    def sized_for(cls, max_shard_id: int, max_index: int, n_slots: int) -> _EntryCodec:
        """Create a codec with the minimum bit width for each field, leaving the remaining bits for the digit."""
        index_bits = max_index.bit_length()
        slot_bits = n_slots.bit_length()
        digit_bits = (
            63
            - (max_shard_id >> _INDEX_BITS).bit_length()
            - index_bits
            - slot_bits
            - _DIGIT_NO_BITS
        )
        if digit_bits << _DIGIT_NO_BITS < 63:
            raise ValueError(
                "too many or too uneven partitions: repartition the documents"
            )
        return cls(index_bits, slot_bits, digit_bits)

    @property
    def place(self) -> Column:
        """The ``shard`` and ``slot`` of an exploded row, packed into one integer without their unused bits."""
        shard = f"shiftleft(shiftright(shard, {_INDEX_BITS}), {self.index_bits}) | ({_INDEX})"
        return expr(f"shiftleft({shard}, {self.slot_bits}) | slot AS place")

    def of(self, joined: DataFrame) -> DataFrame:
        """Encode each ``place`` and ``count`` as one ``entry`` per digit of the count."""
        n_bits = self.digit_bits
        prefix = f"shiftleft(place, {self.digit_bits + _DIGIT_NO_BITS})"
        digits = [
            f"{prefix} | {digit_index << n_bits}L | (shiftright(count, {shift}) & {2**n_bits - 1}L)"
            for digit_index, shift in enumerate(range(0, 63, n_bits))
        ]
        entries_expr = (
            f"if(count < {2**n_bits}L, array({digits[0]}), array({', '.join(digits)}))"
        )
        return joined.selectExpr(f"explode({entries_expr}) AS entry")

    def bundle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group a task's entries by ``shard`` and serialize each group as a binary ``entries`` value."""
        for rows in rebatch(batches, TASK_ROWS):
            entries = np.sort(rows["entry"].to_numpy()).astype("<i8", copy=False)
            shards = entries >> self.slot_bits + _DIGIT_NO_BITS + self.digit_bits
            starts = np.flatnonzero(run_start_mask(shards))
            partition, index = np.divmod(shards[starts], 2**self.index_bits)
            payloads = to_binary_array(
                entries, 8 * np.append(starts, len(entries))
            ).cast(pa.binary())
            yield pa.record_batch(
                {"shard": partition << _INDEX_BITS | index, "entries": payloads}
            )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode and merge each shard's serialized entries into compressed ``counts``, ordered by slot."""
        for shard, bundles in (row for batch in batches for row in zip(*batch.columns)):
            entries = np.frombuffer(b"".join(bundles.as_py()), "<i8")
            headers = entries >> self.digit_bits
            digits = entries & 2**self.digit_bits - 1
            slots = (headers >> _DIGIT_NO_BITS) & 2**self.slot_bits - 1
            slot_counts = np.zeros(slots.max() + 1, np.int64)
            np.add.at(
                slot_counts,
                slots,
                digits << (headers & 2**_DIGIT_NO_BITS - 1) * self.digit_bits,
            )
            yield pa.record_batch(
                {"shard": pa.repeat(shard, 1), "counts": [_pack_ints(slot_counts)]}
            )


def _explode_ngrams(
    shards: DataFrame, lengths: range, hashes: tuple[int, int]
) -> DataFrame:
    """Emit one row per ``shard`` and ``gram`` in the given lengths and hash range, with ``slot`` and ``own`` count."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            words, grams_by_length = _decode_shard(shard, lengths[-1])
            for length in lengths:
                yield grams_by_length[length - 1].rows(
                    shard["shard"][0], *_hash_ngrams(words, length, *hashes)
                )

    return shards.drop("keys").mapInArrow(explode, _EXPLODED)


def _extended(
    with_shorter: PandasCogroupedOps, length: int, hashes: tuple[int, int]
) -> DataFrame:
    """Like ``_explode_ngrams``, but emit only n-grams whose two (n-1)-grams both occur outside the shard."""

    def explode(shard: pa.Table, external_counts: pa.Table) -> pa.Table:
        words, (*_, subgrams, grams) = _decode_shard(shard, length)
        has_external = np.zeros(len(words.hashes), bool)
        has_external[subgrams.ends] = np.repeat(
            _sum_counts_by_slot(external_counts, subgrams.slots.stop)[subgrams.slots]
            > 0,
            subgrams.own,
        )
        gram_hashes, in_range = _hash_ngrams(words, length, *hashes)
        return pa.table(
            grams.rows(
                shard["shard"][0],
                gram_hashes,
                in_range & has_external & np.roll(has_external, 1),
            )
        )

    return with_shorter.applyInArrow(explode, _EXPLODED)


def _hash_ngrams(
    words: HashedWords, length: int, low: int, high: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each word, and a mask of the hashes within ``[low, high]``."""
    hashes = words.ngrams(length).view(np.int64)
    return hashes, (low <= hashes) & (hashes <= high)


def _join_external_counts(
    grams: DataFrame,
    counts: DataFrame | None,
    hashes: tuple[int, int],
    entries: _EntryCodec,
) -> DataFrame:
    """Return, per ``shard``, the ``counts`` of its n-grams outside that shard, packed in slot order."""
    if counts is None:
        # Both sides of the join read all columns of the exploded rows, so they reuse the same shuffle.
        totals = grams.groupBy("gram").agg(
            F.sum("own").alias("count"), F.count("place").alias("n_shards")
        )
        totals = totals.where("n_shards > 1").hint("shuffle_hash")
        external_count = col("count") - col("own")
    else:
        totals = counts.select("gram", "count").where(col("gram").between(*hashes))
        external_count = col("count")
    encoded = entries.of(
        grams.join(totals, "gram").select(
            "place", external_count.cast("long").alias("count")
        )
    )
    bundles = encoded.mapInArrow(entries.bundle, "shard long, entries binary")
    return (
        bundles.groupBy("shard")
        .agg(collect_list("entries"))
        .mapInArrow(entries.pack, "shard long, counts binary")
    )


def _cogroup_with_counts(
    shards: DataFrame, count_dfs: Sequence[DataFrame], n_shards: int
) -> PandasCogroupedOps:
    """Cogroup each shard's encoded words with its external counts."""
    grouped_shards, grouped_counts = (
        df.repartition(max(n_shards, 1), "shard").groupBy("shard")
        for df in (shards.drop("keys"), reduce(DataFrame.union, count_dfs))
    )
    return grouped_shards.cogroup(grouped_counts)


def _sum_counts_by_slot(external_counts: pa.Table, n_slots: int) -> np.ndarray:
    totals = np.zeros(n_slots, np.int64)
    for counts in map(_unpack_ints, external_counts["counts"].to_pylist()):
        totals[: len(counts)] += counts
    return totals


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers as a byte-width header followed by their Zstandard-compressed byte planes."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(np.stack(planes).tobytes(), 1)


def _unpack_ints(packed: bytes) -> np.ndarray:
    width = packed[0]
    payload = zstandard.decompress(packed[1:])
    planes = np.frombuffer(payload, np.uint8).reshape(width, -1)
    return np.stack(planes, axis=1).ravel().view(f"<u{width}").astype(np.int64)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each with the first text that brings its size to ``target_bytes`` or more."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 8)
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(pc.utf8_lower(rows["text"]))
    offsets = np.array([0, len(rows)])
    return pa.record_batch(
        {
            "keys": as_lists(rows["key"], offsets),
            "n_words": [len(words.codes)],
            "sizes": as_lists(np.diff(words.bounds), offsets),
            "vocabulary": [words.vocabulary_hashes.astype("<u8").tobytes()],
            "codes": [_pack_ints(words.codes)],
        }
    )


def _decode_shard(
    shard: pa.RecordBatch | pa.Table, order: int, every_word: bool = False
) -> tuple[HashedWords, list[_NGrams]]:
    """Decode a stored shard into its words and its n-grams of each length up to ``order``.

    Unless ``every_word`` is set, each unigram lists only one of its occurrences in ``ends``, which avoids a sort.
    """
    codes = _unpack_ints(shard["codes"][0].as_py())
    vocabulary = np.frombuffer(shard["vocabulary"][0].as_py(), "<u8")
    words = HashedWords(
        vocabulary.take(codes), sizes_to_offsets(shard["sizes"][0].values.to_numpy())
    )
    grams_by_length = []
    n_slots = 0
    prefix_ids = np.zeros(len(codes), np.int32)
    if not every_word:
        prefix_ids = codes.astype(np.int32)
        n_slots = len(vocabulary)
        unigram_ends = np.empty(len(vocabulary), np.intp)
        unigram_ends[codes] = np.arange(len(codes))
        grams_by_length.append(
            _NGrams(
                slice(0, n_slots), unigram_ends, np.arange(n_slots), np.bincount(codes)
            )
        )
    for length in range(len(grams_by_length) + 1, order + 1):
        ends = np.flatnonzero(words.places >= length - 1)
        gram_keys, ends = _sort_pairs(
            (np.roll(prefix_ids, 1) * np.int64(len(vocabulary)) + codes).take(ends),
            ends,
        )
        starts = np.flatnonzero(run_start_mask(gram_keys))
        counts = np.diff(starts, append=len(ends))
        grams_by_length.append(
            _NGrams(slice(n_slots, n_slots + len(counts)), ends, starts, counts)
        )
        n_slots += len(counts)
        if length < order:
            prefix_ids[ends] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return words, grams_by_length


def _sort_pairs(
    primary: np.ndarray, secondary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of non-negative integers. Pairs that fit in one int64 sort several times faster than with argsort."""
    n_bits = int(secondary.max(initial=0)).bit_length()
    if int(primary.max(initial=0)).bit_length() + n_bits > 63:
        order = np.lexsort((secondary, primary))
        return primary[order], secondary[order]
    packed = np.sort(primary << n_bits | secondary)
    return packed >> n_bits, packed & (2**n_bits - 1)
