"""Rule-based matching, formatting and replacement of text spans.

Span offsets are zero-based code point positions, with an exclusive end.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_join, concat_ws, size, transform, when

from tabspark.llm.batches import make_arrow_udf

SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]


@dataclass(frozen=True)
class Rule:
    """A detector for one kind of span: the leftmost non-overlapping matches of ``pattern``, filtered by ``accept``.

    Two optional patterns affect performance only. ``sign`` is an RE2 prefilter that discards texts in one fast pass;
    it must occur in every text with an accepted match. ``skip`` matches a run in which ``pattern`` cannot start if it
    fails at the run's first character, which avoids retrying the match at every position of a long run.

    Increment ``version`` whenever ``accept`` changes, to invalidate stored findings.
    """

    kind: str
    pattern: str
    accept: Callable[[re.Match], bool] | None = None
    sign: str | None = None
    skip: str | None = None
    version: int = 1

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield ``(row index, match)`` for each accepted match, in order. Null texts have no matches."""
        pattern = re.compile(
            (
                f"(?:{self.pattern})|(?P<skipped>{self.skip})"
                if self.skip
                else self.pattern
            ),
            re.ASCII,
        )
        is_candidate = pc.match_substring_regex(texts, self.sign or "").fill_null(False)
        for row_idx in np.flatnonzero(is_candidate).tolist():
            for match in pattern.finditer(texts[row_idx].as_py()):
                if match.lastgroup != "skipped" and (
                    self.accept is None or self.accept(match)
                ):
                    yield row_idx, match


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``, preserving their order."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits to the text.

    Overlapping edits are merged and use the replacement of the earliest one, or of the longest on a tie.
    """
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def replace_spans(
    spark: SparkSession, text: Column, starts: Column, ends: Column, replacement: str
) -> Column:
    """Replace every span with ``replacement``. Texts without spans return null, to avoid serializing them to Python."""

    def replace_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [
                row_text and apply_edits(row_text, zip(*spans, repeat(replacement)))
                for row_text, *spans in rows
            ]
        )

    return make_arrow_udf(spark, replace_batch, pa.string())(
        when(size(starts) > 0, text), starts, ends
    )
