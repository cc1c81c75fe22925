"""Word tokenization by Unicode script and character n-gram hashing for batches of texts.

A word is a lowercased run of letters from one script, including any combining marks that follow them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabspark.functions.hashing import splitmix64
from tabspark.llm.batches import to_binary_array, sizes_to_offsets, to_utf8_buffer

# Unicode code point ranges for each script's letters. Letters outside these ranges share a single "other" script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}

# Script ids start at 1 in the order above, followed by the id of the "other" script.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_NO_LETTER, _MARK = 0, N_SCRIPTS


@cache
def _classify_code_point(code: int) -> tuple[int, int]:
    """Return a code point's script id and its lowercase code point."""
    category = unicodedata.category(chr(code))[0]
    if category != "L":
        return _MARK if category == "M" else _NO_LETTER, code
    indexed_ranges = enumerate(SCRIPT_RANGES.values(), 1)
    script_id = next(
        (
            i
            for i, ranges in indexed_ranges
            if any(low <= code <= high for low, high in ranges)
        ),
        N_SCRIPTS - 1,
    )
    return script_id, ord(chr(code).lower()[0])


@dataclass(frozen=True)
class ScriptWords:
    """The words of a batch of texts, in order, dictionary-encoded against a vocabulary of distinct words.

    Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``codes[word]`` is a word's vocabulary
    index. ``starts`` and ``ends`` are code point offsets into the concatenated texts, where text ``i`` begins at
    ``offsets[i]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    spelling_bounds: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ScriptWords:
        """Split texts into words. The input must not contain nulls."""
        code_points = np.frombuffer(
            to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        is_present = np.bincount(code_points, minlength=1) > 0
        script_lookup = np.zeros(len(is_present), np.uint8)
        lower_lookup = np.zeros(len(is_present), np.uint32)
        for code in np.flatnonzero(is_present).tolist():
            script_lookup[code], lower_lookup[code] = _classify_code_point(code)

        char_scripts = np.pad(script_lookup[code_points], 1)
        if (is_mark := char_scripts == _MARK).any():
            char_scripts[offsets + 1] *= ~is_mark[offsets + 1]
            char_scripts = char_scripts[
                np.maximum.accumulate(
                    np.arange(len(char_scripts)) * (char_scripts != _MARK)
                )
            ]
        is_boundary = char_scripts[1:] != char_scripts[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & (char_scripts[1:] > 0))
        ends = np.flatnonzero(is_boundary & (char_scripts[:-1] > 0))
        encoded = to_binary_array(
            lower_lookup[code_points[char_scripts[1:-1] > 0]],
            4 * sizes_to_offsets(ends - starts),
        ).dictionary_encode()
        codes, (letters, byte_offsets) = encoded.indices.to_numpy().astype(
            np.intp
        ), to_utf8_buffer(encoded.dictionary)
        scripts = np.zeros(len(encoded.dictionary), np.intp)
        scripts[codes] = char_scripts[starts + 1]
        bounds = starts.searchsorted(offsets)
        return cls(
            codes,
            bounds,
            starts,
            ends,
            offsets,
            letters.view(np.uint32),
            byte_offsets // 4,
            scripts,
        )

    @property
    def ngram_bounds(self) -> np.ndarray:
        """Offsets of each distinct word's n-grams of one length: one ends at each letter, and one after the last."""
        return self.spelling_bounds + np.arange(len(self.spelling_bounds))

    def ngrams(self, max_length: int, n_buckets: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash buckets of all distinct words' n-grams. Words are padded at both ends."""
        bounds = self.ngram_bounds
        letters = np.insert(self.letters, self.spelling_bounds[1:], 0).astype(np.uint64)
        hashes = np.zeros(len(letters), np.uint64)
        for length in range(1, max_length + 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[bounds[:-1]] = 0
            hashes = splitmix64(prefix_hashes + letters * max_length + length)
            yield (hashes % n_buckets).view(np.int64)
