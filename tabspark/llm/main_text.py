"""Main-text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu 2013).

The blocks of an article share a few tag paths, and those paths contain long, punctuated text. Landmark tags and names
only adjust a path's weight; selection is based on the score. Python parses the HTML into blocks by path, and Spark
aggregates, scores, smooths and thresholds them within each page's row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from tabspark.llm.batches import make_arrow_udf
from tabspark.llm.columns import let, total, clean_text
from tabspark.llm.tag_paths import HEADING_TAGS, REGIONS_TYPE, extract_tag_paths
from tabspark.operators.columns import unique_column_name

PUNCTUATION_PATTERN = "[.,;:!?。，、；：！？،؟।]"

# A path with a higher fraction of link text is treated as a link list and scores zero.
MAX_LINK_DENSITY = 0.5

# Score bonus for text in a region that contains an h1, about the score of a short paragraph.
TITLE_EVIDENCE = 30.0

# Lower bound on the score used for normalisation, so that a page with only a footer yields no text.
MIN_SCORE = 0.3

# Fraction of the top region's score that is added to its unnamed sibling regions.
SIBLING_SUPPORT = 0.25

# A heading with a lower weight is treated as boilerplate and is not used as the article's title.
MIN_TITLE_WEIGHT = 0.05


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.6
) -> DataFrame:
    """Add a ``text`` column with the page's article, excluding menus, adverts, notices, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    page order with a blank line. A single line break counts as whitespace, and two end a block. A path is content if
    its smoothed score is at least ``threshold`` times that of the top-scoring path (the earliest one on a tie).

    Null, empty and content-free pages yield an empty string. Malformed HTML is parsed on a best-effort basis, and
    there is no limit on page length or nesting depth. Rows are processed independently, so duplicates yield the same
    text, and empty input yields empty output. An existing ``text`` column is overwritten; all others are preserved.
    """
    temp_col = unique_column_name(pages, "regions")
    parsed_df = pages.withColumn(
        temp_col,
        make_arrow_udf(pages.sparkSession, _parse_pages, REGIONS_TYPE)(
            clean_text(html)
        ),
    )
    paths = let(transform(temp_col, _score_paths), _smooth_page_scores)
    return parsed_df.withColumn(
        "text", let(paths, lambda smoothed: _select_content_blocks(smoothed, threshold))
    ).drop(temp_col)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_tag_paths(html) for html in pages.to_pylist()], REGIONS_TYPE
    )


def _is_heading(path: Column) -> Column:
    return path.tag.isin(*sorted(HEADING_TAGS))


def _score_paths(region: Column) -> Column:
    """Score each path by the weighted geometric mean of its text length and punctuation count, total and per block.

    The punctuation count is add-one smoothed, so a path without punctuation scores low rather than zero. The region's
    highest score is stored in its ``best`` field.
    """

    def with_score(path: Column, has_title: Column) -> Column:
        n_punctuation = (
            total(
                path.blocks,
                lambda block: regexp_count(block.text, lit(PUNCTUATION_PATTERN)),
            )
            + 1.0
        )
        title_bonus = when(has_title & ~_is_heading(path), TITLE_EVIDENCE).otherwise(
            0.0
        )

        def compute_score(n_chars: Column) -> Column:
            is_prose = (path.link_chars <= MAX_LINK_DENSITY * n_chars) | (
                path.tag == "h1"
            )
            ratio = sqrt(n_chars * n_punctuation / size(path.blocks))
            return when(is_prose, path.weight * (ratio + title_bonus)).otherwise(0.0)

        return path.withField(
            "score",
            let(total(path.blocks, lambda block: length(block.text)), compute_score),
        )

    has_title = array_contains(region.paths.tag, "h1")
    scored_paths = let(
        has_title,
        lambda has_h1: transform(region.paths, lambda path: with_score(path, has_h1)),
    )
    return let(
        scored_paths,
        lambda paths: region.withField("paths", paths).withField(
            "best", array_max(paths.score)
        ),
    )


def _smooth_page_scores(regions: Column) -> Column:
    top_region = get(
        regions, (array_position(regions.best, array_max(regions.best)) - 1).cast("int")
    )
    return let(
        top_region,
        lambda top: flatten(
            transform(regions, lambda region: _smooth_region_scores(region, top))
        ),
    )


def _smooth_region_scores(region: Column, top_region: Column) -> Column:
    """Return the region's paths with a positive score, adding a ``smoothed`` score normalised by the top score.

    Each path's score is raised to at least its region's best score times its ``bond``, so that an article's headings,
    lists and short paragraphs are retained. An unnamed region is also boosted if it is nested in the top region or is
    a sibling of it.
    """
    top_score = greatest(top_region.best, lit(MIN_SCORE))
    is_nested = (region.anchor == top_region.anchor) & region.number.between(
        top_region.number, top_region.last
    )
    is_sibling = (
        (region.parent == top_region.parent)
        & (region.parent > 0)
        & (region.anchor != region.number)
    )
    boost = (
        when(is_nested, 1.0).when(is_sibling, SIBLING_SUPPORT).otherwise(0.0)
        * top_region.best
    )
    region_score = least(region.best + boost, top_region.best)
    positive_paths = F.filter(region.paths, lambda path: path.score > 0)
    return transform(
        positive_paths,
        lambda path: path.withField(
            "smoothed", greatest(path.score, path.bond * region_score) / top_score
        ),
    )


def _select_content_blocks(paths: Column, threshold: float) -> Column:
    """Concatenate the blocks that meet the threshold, prepending a title from outside them if they contain no h1.

    The title is the last h1 before the content or any heading directly before it, excluding boilerplate headings.
    """

    def filter_blocks(predicate: Callable[[Column], Column]) -> Column:
        return flatten(F.filter(paths, predicate).blocks)

    def is_title_candidate(path: Column) -> Column:
        return _is_heading(path) & (path.weight >= MIN_TITLE_WEIGHT)

    def join_with_title(body: Column) -> Column:
        first_pos = get(body, 0).place
        preceding_h1s = F.filter(
            filter_blocks(lambda path: is_title_candidate(path) & (path.tag == "h1")),
            lambda b: b.place < first_pos,
        )
        adjacent_headings = F.filter(
            filter_blocks(is_title_candidate),
            lambda block: block.place == first_pos - 1,
        )
        has_title = exists(
            paths, lambda path: (path.smoothed >= threshold) & (path.tag == "h1")
        )
        return concat_ws(
            "\n\n",
            when(~has_title, array_max(concat(preceding_h1s, adjacent_headings)).text),
            body.text,
        )

    return let(
        sort_array(filter_blocks(lambda path: path.smoothed >= threshold)),
        join_with_title,
    )
