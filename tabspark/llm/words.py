"""Vectorised word tokenisation for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tabspark.functions.hashing import splitmix64
from tabspark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_utf8_buffer,
)

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_SEPARATORS = bytes(code for code in range(128) if not WORD_PATTERN.match(chr(code)))
_IS_WORD_BYTE = bytes(code not in _SEPARATORS for code in range(256))
_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Unlike full case folding, this preserves character offsets."""
    return text.encode().translate(_LOWERCASE_TABLE).decode()


class _WordSequences:
    """Mixin for values derived from the word ``hashes`` and the per-text word offsets in ``bounds``."""

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.owners)) - self.bounds[self.owners]

    def ngrams(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram ending at each word. N-grams are truncated at the start of a text."""
        weights = splitmix64(np.arange(n)) | 1
        sums = self.hashes.copy()
        for lag in range(1, n):
            sums[lag:] += self.hashes[:-lag] * weights[lag] * (self.places[lag:] >= lag)
        return splitmix64(sums)


@dataclass(frozen=True)
class HashedWords(_WordSequences):
    """The word hashes of a batch of texts, without the word strings."""

    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words(_WordSequences):
    """The dictionary-encoded words of a batch of texts, in order.

    Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``. A word's value is ``vocabulary[code]``,
    and ``starts`` and ``ends`` hold its byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenise ``texts``, which must not contain nulls."""
        data, text_offsets = to_utf8_buffer(texts)
        content = data.tobytes()
        in_word = np.frombuffer(b"\0" + content.translate(_IS_WORD_BYTE) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        encoded = to_binary_array(
            content.translate(_LOWERCASE_TABLE, _SEPARATORS),
            sizes_to_offsets(ends - starts),
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary term, stable across batches."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.vocabulary_hashes[self.codes]
