import random
import re

import pytest
import regex
from pyspark.sql.functions import array

from tabspark.functions import sql, text, titles
from tabspark.functions.user import apply_function
from tests.helpers import collect_rows


def evaluate_columns(spark, values, *columns):
    return collect_rows(
        spark.createDataFrame([(value,) for value in values], "name string").select(
            *columns
        )
    )


def test_title_extractors_differ_on_edge_cases(spark):
    expected = {
        "Roe, Mrs. Sam (Ann B. Poe)": (" Mrs. Sam (Ann B.", "Mrs", "Mrs"),
        "Vale, the Countess. of (Ida)": (" the Countess.", "Countess", "the Countess"),
        "Roe, Jr., Dr . Al": (" Dr .", "Jr", "Jr"),
        "Roe,\xa0. Al": ("\xa0.", None, ""),
        "No title": (None, None, None),
        None: (None, None, None),
    }
    exprs = (
        titles.extract_title_greedy("name"),
        titles.title_word("name"),
        titles.title_phrase("name"),
    )
    assert evaluate_columns(spark, expected, *exprs) == list(expected.values())


def test_normalizes_eda_model_and_report_titles(spark):
    expected = {
        "Roe, Mrs. Sam (Ann B. Poe)": ("Mrs.", "Mrs", "Mrs"),
        "Roe, Mlle. Ida": ("Miss.", "Miss", "Miss"),
        "Roe, Dona. Ida": ("rare title", "Dona", "Dona"),
        "Roe, the Countess. Ida": ("rare title", "Countess", "the Countess"),
        "Roe, Rev. Al": ("rare title", "Rev", "Rare"),
        "Roe, MR. Al": ("MR.", "MR", "MR"),
    }
    report_title = titles.normalize_report_title(titles.title_phrase("name"))
    eda_title = titles.normalize_eda_title(titles.extract_title_greedy("name"))
    actual = evaluate_columns(
        spark, expected, eda_title, titles.extract_model_title("name"), report_title
    )
    assert actual == list(expected.values())


def test_name_parsing_matches_regex_on_random_input(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices(",,..  aB\t\n\xa0\N{GRINNING FACE}", k=rng.randint(0, 12)))
        for _ in range(3000)
    ]

    def extract_first_group(pattern, name):
        match = re.search(pattern, name, re.DOTALL)
        return match and match[1]

    expected = [
        (
            extract_first_group(r".*,(.*\.)", n),
            extract_first_group(r",\s*([^.]*)\.", n),
            n.split(",")[0].strip(),
        )
        for n in names
    ]
    exprs = (
        titles.extract_title_greedy("name"),
        titles.title_phrase("name"),
        text.surname("name"),
    )
    assert evaluate_columns(spark, names, *exprs) == expected


def test_title_extraction_runs_in_linear_time(spark):
    name = "Roe, Mr." + " ," * 500_000
    exprs = (
        titles.extract_title_greedy("name"),
        titles.title_word("name"),
        titles.title_phrase("name"),
    )
    assert evaluate_columns(spark, [name, name[8:]], *exprs) == [
        (" Mr.", "Mr", "Mr"),
        (None, None, None),
    ]


def test_whitespace_constant_matches_unicode_property():
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0xD800))))
    )


def test_deck_returns_first_character_without_normalizing(spark):
    decks = evaluate_columns(spark, ["B12 B14", " c1", "", None], text.deck("name"))
    assert decks == [("B",), (" ",), ("NaN",), ("NaN",)]


@pytest.mark.parametrize(
    "value",
    ["", "'", "a\\b", "${env:A}", "\0", 0.1 + 0.2, float("-inf"), -(2**63), True, None],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql.literal(value)}").first()[0] == value


def test_udf_receives_nulls_and_exact_integers(spark):
    df = spark.createDataFrame(
        [(2**62 + 1,), (None,), (4,), (4,)], "n long"
    ).coalesce(1)
    description_col = apply_function(
        "n",
        lambda n: ["none"] if n is None else None if n == 4 else [str(n)],
        "array<string>",
    )
    length_col = apply_function(array("n", "n"), len, "int")
    assert collect_rows(df.select(description_col, length_col)) == [
        ([str(2**62 + 1)], 2),
        (["none"], 2),
        (None, 2),
        (None, 2),
    ]
