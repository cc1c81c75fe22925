"""Document fingerprints by content-defined chunking, with the normalised gear hash of Xia et al. (2016).

A chunk ends where a rolling hash of the last few bytes is below a threshold, so an edit changes only the chunks it
touches. Short chunks use a stricter threshold than long ones, which keeps chunk lengths close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    size,
    transform,
    try_divide,
)

from tabspark.functions.hashing import splitmix64
from tabspark.functions.sql import quote
from tabspark.llm.batches import make_arrow_udf, to_utf8_buffer
from tabspark.llm.columns import total, clean_text

# A gear hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
_WINDOW_BYTES = 16
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)

# Each chunk is packed into one integer: its length in these low bits, and its digest in the rest.
_LENGTH_BITS = 12
_LENGTH_MASK = 2**_LENGTH_BITS - 1


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker, with chunk lengths in bytes.

    A cut point is ``normalisation`` times less likely before the target length ``usual``, and more likely after it.
    """

    shortest: int = 16
    usual: int = 48
    longest: int = 256
    normalisation: int = 2

    def __post_init__(self) -> None:
        if (
            not _WINDOW_BYTES
            <= self.shortest
            <= self.usual
            <= self.longest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk lengths must rise, from at least {_WINDOW_BYTES} to at most {_LENGTH_MASK}"
            )

    def with_fingerprint(
        self, docs: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add a fingerprint column: the text's sorted, distinct chunks, each an integer packing its digest and length.

        The fingerprint depends only on the full text, so equal texts and duplicate rows get equal fingerprints. Null
        and empty texts have no chunks, and a text shorter than a chunk has one. Empty input returns no rows, and an
        existing column called ``name`` is replaced. No shuffle is needed.
        """
        fingerprint_udf = make_arrow_udf(
            docs.sparkSession,
            self._fingerprints,
            pa.list_(pa.int64()),
            slice_bytes=2**18,
        )
        return docs.withColumn(name, fingerprint_udf(clean_text(text)))

    def compare(
        self, docs: DataFrame, other_cols: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Add the text's ``fingerprint``, and compare it with other text columns in the row, such as later versions.

        For each of ``other_cols``, adds ``<other>_fingerprint`` and ``<other>_likeness``, the ``containment`` of the
        text in that column. Edge cases and name collisions are handled as in ``with_fingerprint``.
        """
        fingerprinted_df = self.with_fingerprint(docs, text)
        for other in other_cols:
            fingerprinted_df = self.with_fingerprint(
                fingerprinted_df, other, f"{other}_fingerprint"
            )
        return fingerprinted_df.withColumns(
            {
                f"{other}_likeness": containment(
                    col("fingerprint"), col(quote(f"{other}_fingerprint"))
                )
                for other in other_cols
            }
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        hashes = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        strict_cuts = (
            hashes < 2**_WINDOW_BYTES // (self.usual * self.normalisation)
        ).tobytes()
        lenient_cuts = (
            hashes < 2**_WINDOW_BYTES * self.normalisation // self.usual
        ).tobytes()
        content, fingerprints = data.tobytes(), []
        for start, end in pairwise(offsets.tolist()):
            chunks = set()
            while start < end:
                max_end = min(start + self.longest, end)
                target_end = min(start + self.usual, max_end)
                cut = strict_cuts.find(1, start + self.shortest - 1, target_end) + 1
                cut = cut or lenient_cuts.find(1, target_end, max_end) + 1 or max_end
                digest = xxhash.xxh3_64_intdigest(content[start:cut]) >> 1
                chunks.add(digest & ~_LENGTH_MASK | cut - start)
                start = cut
            fingerprints.append(sorted(chunks))
        return pa.array(fingerprints, pa.list_(pa.int64()))


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of a fingerprint's bytes that are in chunks shared with ``other``, from 0 to 1.

    An empty fingerprint scores 1 if ``other`` is also empty, and 0 otherwise.
    """
    shared_bytes = _total_chunk_bytes(array_intersect(fingerprint, other))
    return coalesce(
        try_divide(shared_bytes, _total_chunk_bytes(fingerprint)),
        (size(other) == 0).cast("double"),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal chunks. The last three digits of each are its length."""
    return array_join(transform(fingerprint, lambda chunk: F.hex(chunk)), ",")


def _total_chunk_bytes(chunks: Column) -> Column:
    return total(chunks, lambda chunk: chunk.bitwiseAND(_LENGTH_MASK))
