"""Expressions for extracting and normalizing the title in names such as ``Surname, Title. Given names``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
)

from tabspark.functions.text import WHITE_SPACE, collapse_categories, recode, strip

# Maps title variants to their canonical form.
TITLE_ALIASES = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}

# Titles too rare to analyse individually, and the label they are grouped under, for EDA and for reporting.
EDA_RARE_TITLES = (
    "Dona.",
    "Lady.",
    "the Countess.",
    "Capt.",
    "Col.",
    "Don.",
    "Dr.",
    "Major.",
    "Rev.",
    "Sir.",
    "Jonkheer.",
)
EDA_RARE_LABEL = "rare title"
REPORT_RARE_TITLES = (
    "Don",
    "Rev",
    "Dr",
    "Major",
    "Col",
    "Sir",
    "Capt",
    "Lady",
    "Jonkheer",
    "Countess",
)
REPORT_RARE_LABEL = "Rare"

# Match, respectively, ASCII letters between a space and a period, and the text from the first comma to the next period.
WORD_PATTERN = r" ([A-Za-z]+)\."
PHRASE_PATTERN = r"^[^,]*,([^.]*)\."


def extract_title_greedy(full_name: Column | str) -> Column:
    """Extract the text through the last period from just after the nearest preceding comma, untrimmed, or null."""
    after_last_period = substring_index(full_name, ".", -1)
    through_last_period = left(full_name, length(full_name) - length(after_last_period))
    return when(
        through_last_period.contains(","), substring_index(through_last_period, ",", -1)
    )


def title_word(full_name: Column | str) -> Column:
    """Extract the first word between a space and a period, or null if there is no match."""
    return nullif(regexp_extract(full_name, WORD_PATTERN, 1), lit(""))


def title_phrase(full_name: Column | str) -> Column:
    """Extract the left-trimmed, possibly empty text between the first comma and the next period, or null."""
    phrase = get(regexp_extract_all(full_name, lit(PHRASE_PATTERN), 1), 0)
    return ltrim(phrase, lit(WHITE_SPACE))


def normalize_eda_title(raw_title: Column) -> Column:
    """Strip a title from ``extract_title_greedy``, resolve aliases and group rare titles.

    A later initial makes the greedy match extend past ``Mrs.``, so any title with that prefix is truncated to it.
    """
    title = strip(raw_title)
    replacements = {
        f"{alias}.": f"{canonical}." for alias, canonical in TITLE_ALIASES.items()
    }
    replacements |= dict.fromkeys(EDA_RARE_TITLES, EDA_RARE_LABEL)
    return when(title.startswith("Mrs."), "Mrs.").otherwise(recode(title, replacements))


def extract_model_title(full_name: Column | str) -> Column:
    """Extract the title word and resolve aliases. Rare titles stay separate so the model can weight them."""
    return recode(title_word(full_name), TITLE_ALIASES)


def normalize_report_title(phrase: Column) -> Column:
    """Resolve aliases in a title phrase and group rare titles."""
    return collapse_categories(
        recode(phrase, TITLE_ALIASES), REPORT_RARE_TITLES, REPORT_RARE_LABEL
    )
