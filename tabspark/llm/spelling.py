"""Group the spelling variants in a corpus under their likely correct spellings.

Two words at edit distance 1 share either the first or the second half of the shorter word. Each word is therefore
sharded by its halves, and every shard searches a bidirectional FM-index of its own words, matching one half exactly and
the other with one error. Hot buckets, where many words share a half, are split recursively on the halves of the
remaining letters. Each pair is found exactly once, in the bucket that covers its first difference, and a shard outputs
only each word's neighbour count and best neighbour.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tabspark.functions.sql import quote
from tabspark.llm.bidirectional_index import BidirectionalIndex
from tabspark.llm.columns import clean_text
from tabspark.operators.joins import lookup_join
from tabspark.session import ship_package
from tabspark.storage import pin_columnar

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]"

# Target number of letters indexed per shard. Buckets larger than this are split.
SHARD_LETTERS = 2**19

_NEIGHBOURS = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "form": pa.string(),
        "form_n": pa.int64(),
    }
)


def count_words(
    docs: DataFrame,
    text: str = "text",
    letters: str = LETTERS,
    min_length: int = 5,
    min_count: int = 3,
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its corpus frequency ``n``.

    A word is a maximal run of the character class ``letters``, with only A to Z lowercased. Texts are not truncated,
    null and empty texts have no words, and duplicate rows are each counted. Other columns are ignored, and empty input
    returns an empty result.
    """
    tokens = regexp_extract_all(
        clean_text(text), lit(f"{letters}{{{min_length},}}+"), 0
    )
    raw_counts_df = docs.select(explode(tokens).alias("word")).groupBy("word").count()
    lowercased = translate(
        "word", string.ascii_uppercase, string.ascii_lowercase
    ).alias("word")
    return (
        raw_counts_df.groupBy(lowercased)
        .agg(F.sum("count").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, word: str = "word", count: str = "n", dominance: int = 2
) -> DataFrame:
    """Map each word to its likely spelling, returning ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``n`` is a word's count
    and ``n_near`` its number of neighbours. ``form`` is its most frequent neighbour, with ties broken by code point
    order, provided that neighbour is at least ``dominance`` times as frequent; otherwise ``form`` and its count
    ``form_n`` are null. ``root`` is the word reached by following ``form`` links transitively.

    Counts of duplicate words are summed. Null and empty words, and words without a positive count, are dropped. Words
    are compared in full regardless of length. Other columns are ignored, and empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    ship_package(vocabulary.sparkSession)
    totals_df = vocabulary.groupBy(clean_text(word).alias("word")).agg(
        F.sum(quote(count)).cast("long").alias("n")
    )
    words = pin_columnar(totals_df.filter("word != '' AND n > 0"))

    entries, n_letters = _assign_buckets(words)
    n_shards = max(
        math.ceil(n_letters / SHARD_LETTERS),
        words.sparkSession.sparkContext.defaultParallelism,
    )
    sharded_df = entries.withColumn("shard", pmod("bucket", lit(n_shards)).cast("int"))
    matches_df = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard),
            "word string, n_near long, form string, form_n long",
        )
    )
    best_neighbour = F.min(struct((-col("form_n")).alias("rarity"), "form"))
    neighbours_df = matches_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_neighbour.alias("best")
    )
    is_variant = -col("best.rarity") >= dominance * col("n")
    forms_df = pin_columnar(
        words.join(neighbours_df.hint("merge"), "word", "left").select(
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, col("best.form")).alias("form"),
            when(is_variant, -col("best.rarity")).alias("form_n"),
        )
    )
    variants_df = forms_df.filter("form IS NOT NULL").join(
        _resolve_roots(forms_df).hint("merge"), "form", "left"
    )
    resolved_df = variants_df.unionByName(
        forms_df.filter("form IS NULL"), allowMissingColumns=True
    )
    return resolved_df.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _assign_buckets(words: DataFrame) -> tuple[DataFrame, int]:
    """Expand each word into a few entries so that neighbours share a ``bucket`` of bounded size.

    Returns the entries and their total letter count. Each word is emitted as both the shorter and the longer word of a
    pair, where ``length`` is the length of the shorter. Words in a bucket share a prefix of ``n_left`` letters and a
    suffix of ``n_right`` letters.
    """
    lengths_expr = (
        "explode(sequence(greatest(1, length(word) - 1), length(word))) AS length"
    )
    entries = words.selectExpr("word", "n", lengths_expr, "0 AS n_left", "0 AS n_right")
    finalized_dfs = []
    n_letters = 0
    while True:
        entries = _split_buckets(entries)
        sizes = entries.groupBy(
            "bucket", expr("length - n_left - n_right > 1 AS divisible")
        )
        sizes = sizes.agg(
            F.sum(length("word")).alias("letters"), F.count("*").alias("n_words")
        )
        hot_bucket = expr(
            f"if(divisible AND letters > {SHARD_LETTERS} AND n_words > 64, bucket, NULL) AS bucket"
        )
        loads_df = pin_columnar(
            sizes.groupBy(hot_bucket).agg(F.sum("letters").alias("letters"))
        )
        n_hot, n_finalized_letters = loads_df.selectExpr(
            "count(bucket)", "sum(letters) FILTER (WHERE bucket IS NULL)"
        ).first()
        n_letters += n_finalized_letters or 0
        if not n_hot:
            return reduce(DataFrame.unionByName, finalized_dfs, entries), n_letters
        flagged_df = lookup_join(
            entries, loads_df.filter("bucket IS NOT NULL"), ["bucket"]
        )
        finalized_dfs.append(flagged_df.filter("letters IS NULL").drop("letters"))
        entries = pin_columnar(flagged_df.filter("letters IS NOT NULL").drop("letters"))


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Split each entry in two, extending its bucket key with the first or second half of the remaining letters."""
    midpoint_expr = "int((length + n_left - n_right) DIV 2)"
    halves_expr = f"stack(2, {midpoint_expr}, n_right, n_left, length - {midpoint_expr}) AS (n_left, n_right)"
    bucket = expr(
        "xxhash64(length, n_left, n_right, left(word, n_left), right(word, n_right))"
    )
    return entries.selectExpr("word", "n", "length", halves_expr).withColumn(
        "bucket", bucket
    )


def _search_shard(entries: pa.Table) -> pa.Table:
    """Return the neighbour count and best neighbour of each word matched in this shard, skipping singleton buckets."""
    _, bucket_idx, bucket_sizes = np.unique(
        entries["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    entries = entries.filter(bucket_sizes[bucket_idx] > 1)
    if not len(entries):
        return _NEIGHBOURS.empty_table()
    sort_keys = [("n", "descending"), ("word", "ascending")]
    words = (
        entries.group_by(["word", "n"], use_threads=False)
        .aggregate([])
        .sort_by(sort_keys)
    )
    queries = entries.filter(
        pc.equal(pc.utf8_length(entries["word"]), entries["length"])
    )
    query_columns = (
        pc.index_in(queries["word"], words["word"].combine_chunks()),
        queries["n_left"],
        queries["n_right"],
    )
    pairs = BidirectionalIndex(words["word"].to_pylist()).one_edit_away(
        *(column.to_numpy() for column in query_columns)
    )

    # Deduplicate pairs of equal-length words, which are found in both directions.
    lengths = pc.utf8_length(words["word"]).to_numpy()[pairs]
    pairs = pairs[:, (lengths[0] < lengths[1]) | (pairs[0] < pairs[1])]
    n_neighbours = np.bincount(pairs.ravel(), minlength=len(words))
    best_idx = np.full(len(words), len(words))
    np.minimum.at(best_idx, pairs.ravel(), pairs[::-1].ravel())
    matched_idx = np.flatnonzero(n_neighbours)
    forms = words.take(best_idx[matched_idx])
    return pa.table(
        [
            words["word"].take(matched_idx),
            n_neighbours[matched_idx],
            forms["word"],
            forms["n"],
        ],
        _NEIGHBOURS,
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``form`` that is itself a variant, using pointer jumping to double each link's reach.

    Both sides of each join are materialized, which lets Spark split the skewed partition of a very common root.
    """
    variants_df = forms_df.filter("form IS NOT NULL")
    links_df = variants_df.selectExpr("word AS form", "form AS root").join(
        variants_df.select("form").hint("merge"), "form", "semi"
    )
    links_df = pin_columnar(links_df)
    while True:
        next_hop_df = links_df.join(
            links_df.toDF("root", "beyond").hint("merge"), "root", "left"
        )
        updated_df = pin_columnar(
            next_hop_df.selectExpr(
                "form", "coalesce(beyond, root) AS root", "beyond IS NULL AS arrived"
            )
        )
        links_df = updated_df.drop("arrived")
        if updated_df.filter("NOT arrived").isEmpty():
            return links_df
