"""Candidates for near duplicates, from a MinHash LSH forest (Bawa, Condie and Ganesan 2005).

A text has one label in each tree: a sequence of MinHash digits. Two texts share a digit with the probability of their
Jaccard similarity, so near duplicates share long prefixes. A tree is kept as its labels in sorted order, where a
label's longest match is always with a neighbour.

Each text starts at its longest matches and shortens them in all trees together, until a partner at the threshold
could hardly be missing. A partner not met at some length shares less than that, and no more than the longest match,
in every tree. So the search ends once these bounds add up to less than a partner nearly always shares, and at the
latest at the length that a partner nearly always reaches in some tree. Texts with only a common passage stop early,
and never enter the crowded nodes near the roots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    substring,
    xxhash64,
)

from tabspark.functions.hashing import splitmix64
from tabspark.llm.batches import (
    to_binary_array,
    as_lists,
    make_arrow_udf,
    sizes_to_offsets,
    to_utf8_buffer,
)
from tabspark.llm.columns import total
from tabspark.llm.words import Words
from tabspark.storage import checkpoint, pin_columnar

_DIGIT_BYTES = 4
_MATCHES_SCHEMA = "tree int, label binary, node long, matched int"


@dataclass(frozen=True)
class LshForest:
    """LSH forest that finds each pair of similarity ``threshold`` or higher with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    shingle_words: int = 5
    n_trees: int = 32
    depth: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self._miss_chance(1) < 1 - self.recall):
            raise ValueError(
                f"{self.n_trees} trees cannot reach recall {self.recall} at similarity {self.threshold}"
            )

    def _miss_chance(self, length: int) -> float:
        return (1 - self.threshold**length) ** self.n_trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length at which every search has reached the target recall."""
        return max(
            length
            for length in range(1, self.depth + 1)
            if self._miss_chance(length) < 1 - self.recall
        )

    @property
    def least_shared(self) -> int:
        """Lower bound on the digits a pair at the threshold shares over all trees, within the remaining miss budget."""
        tail_probs = self.threshold ** np.arange(self.depth + 1)
        tree_pmf = tail_probs - np.append(tail_probs[1:], 0)
        forest_pmf = reduce(np.convolve, [tree_pmf] * self.n_trees)
        miss_budget = 1 - self.recall - self._miss_chance(self.shortest_prefix)
        return int(np.searchsorted(np.cumsum(forest_pmf), miss_budget, side="right"))

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's 64-bit shingle hashes, including duplicates. A text with too few words gets one, if any."""
        words = Words.of(pc.utf8_lower(texts))
        word_counts = np.diff(words.bounds)
        is_complete = (
            words.places
            >= np.minimum(word_counts, self.shingle_words)[words.owners] - 1
        )
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        return as_lists(
            words.ngrams(self.shingle_words)[is_complete].view(np.int64),
            sizes_to_offsets(shingle_counts),
        )

    def with_signature(self, df: DataFrame) -> DataFrame:
        """Add the MinHash ``signature`` of ``text``: its labels in all trees concatenated, or empty if it has no words."""
        signature_udf = make_arrow_udf(
            df.sparkSession, self._sign, pa.binary(), slice_bytes=2**19
        )
        return df.withColumn("signature", signature_udf("text"))

    def _sign(self, texts: pa.Array) -> pa.Array:
        shingles = self.shingles(texts)
        hashes = shingles.values.to_numpy().astype(np.uint32)
        offsets = shingles.offsets.to_numpy()
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words].astype(np.intp)
        multipliers = (splitmix64(np.arange(self.n_trees * self.depth)) | 1).astype(
            np.uint32
        )
        digits = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        return to_binary_array(
            digits.astype("<u4").tobytes(),
            sizes_to_offsets(has_words * len(multipliers) * _DIGIT_BYTES),
        )

    def meetings(self, signatures: DataFrame) -> DataFrame:
        """Return one row per ``node`` and ``prefix`` bucket it shares, from materialised ``node`` and ``signature`` rows.

        The ``n_met`` texts in a bucket are candidates for each other, and ``first`` is their lowest node id.
        """
        labels = self._labels(signatures.join(self._search_lengths(signatures), "node"))
        lengths = labels.withColumn(
            "length", explode(sequence("length", lit(self.depth)))
        )
        prefix = xxhash64(
            "tree", substring("label", lit(1), col("length") * _DIGIT_BYTES)
        )
        node_prefixes = pin_columnar(lengths.select(prefix.alias("prefix"), "node"))
        buckets = node_prefixes.groupBy("prefix").agg(
            F.min("node").alias("first"), count("*").alias("n_met")
        )
        return node_prefixes.join(pin_columnar(buckets.filter("n_met > 1")), "prefix")

    def _labels(self, signatures: DataFrame) -> DataFrame:
        width = self.depth * _DIGIT_BYTES
        labels = array(
            *(
                substring("signature", 1 + tree * width, width)
                for tree in range(self.n_trees)
            )
        )
        return signatures.filter(F.length("signature") > 0).select(
            "*", posexplode(labels).alias("tree", "label")
        )

    def _search_lengths(self, signatures: DataFrame) -> DataFrame:
        """Return the prefix ``length`` at which each ``node`` reaches the target recall, if it has a collision by then."""
        sort_cols = ["tree", "label", "node"]
        trees = (
            self._labels(signatures)
            .select(sort_cols)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        local_matches = pin_columnar(
            trees.mapInArrow(self._match_neighbours, _MATCHES_SCHEMA)
        )
        boundary_rows = (
            local_matches.filter("label IS NOT NULL")
            .select(sort_cols)
            .distinct()
            .repartition("tree")
        )
        boundary_matches = boundary_rows.sortWithinPartitions(*sort_cols).mapInArrow(
            self._match_neighbours, _MATCHES_SCHEMA
        )
        matches = (
            local_matches.union(boundary_matches)
            .filter("matched > 0")
            .repartition("node")
        )
        longest_matches = matches.groupBy("node", "tree").agg(
            F.max("matched").alias("matched")
        )
        node_matches = longest_matches.groupBy("node").agg(
            collect_list("matched").alias("matches")
        )

        def reaches_recall(length: Column) -> Column:
            upper_bound = total(
                col("matches"), lambda matched: least(matched, length - 1)
            )
            return (upper_bound < self.least_shared) | (length == self.shortest_prefix)

        length = array_max(
            F.filter(
                sequence(lit(self.shortest_prefix), lit(self.depth + 1)), reaches_recall
            )
        )
        return node_matches.filter(length <= array_max("matches")).select(
            "node", length.alias("length")
        )

    def _match_neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the length in digits of each sorted label's longest common prefix with a neighbour, if nonzero.

        The partition's first and last rows are also emitted with their labels, for matching across partition boundaries.
        """
        last_row = None
        for batch in batches:
            if last_row is None:
                yield batch.slice(0, 1).append_column(
                    "matched", pa.array([0], pa.int32())
                )
            else:
                batch = pa.concat_batches([last_row, batch])
            digits = (
                to_utf8_buffer(batch["label"])[0]
                .view(np.uint32)
                .reshape(len(batch), self.depth)
            )
            same_tree = np.diff(batch["tree"].to_numpy()) == 0
            prefix_lengths = np.pad(
                np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1)
                * same_tree,
                1,
            )
            matched = np.maximum(prefix_lengths[1:], prefix_lengths[:-1]).astype(
                np.int32
            )
            unlabelled = batch.set_column(
                1, "label", pa.nulls(len(batch), batch["label"].type)
            )
            yield unlabelled.append_column("matched", pa.array(matched)).filter(
                matched > 0
            )
            last_row = batch.slice(len(batch) - 1)
        if last_row is not None:
            yield last_row.append_column("matched", pa.array([0], pa.int32()))
