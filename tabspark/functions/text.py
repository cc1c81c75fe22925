"""Expressions for parsing passenger names and cabins. Each runs in time linear in the string length."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    substring,
    substring_index,
    try_element_at,
    when,
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Placeholder deck for passengers without a cabin.
MISSING_DECK = "NaN"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone would only remove spaces."""
    return btrim(text, lit(WHITE_SPACE))


def surname(full_name: Column | str) -> Column:
    """Extract the stripped text before the first comma, or the whole name if there is no comma."""
    return strip(substring_index(full_name, ",", 1))


def deck(cabin: Column | str) -> Column:
    """Return the cabin's first character unchanged, or ``MISSING_DECK`` for a null or empty cabin."""
    first_char = substring(cabin, 1, 1)
    return when(first_char != "", first_char).otherwise(MISSING_DECK)


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key of ``replacements``; all others, including null, pass through."""
    if not replacements:
        return text
    lookup = create_map(*(lit(item) for pair in replacements.items() for item in pair))
    return coalesce(try_element_at(lookup, text), text)


def collapse_categories(
    text: Column, categories: Collection[str], label: str
) -> Column:
    """Map all the given categories to a single label."""
    return recode(text, dict.fromkeys(categories, label))
