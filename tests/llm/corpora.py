"""Small synthetic corpora and helpers for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that may collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = "row key address node count score found spans shard _address _linked _found _counts _blob _paths a.b".split()


def make_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an er in on th st ble tion é ñ".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


LONG_TEXT = make_prose("long", 150_000)

# Covers null and empty texts, null and duplicate IDs, duplicate rows, no words, a very long word, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "?!"),
    (None, "No id, but a text."),
    (None, None),
    (5, "Twice the same row."),
    (5, "Twice the same row."),
    (5, "Same id, other text."),
    (6, "𝒳 ▁ \x00 naïve 東京"),
    (7, "a" * 100_000),
    (8, LONG_TEXT),
]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    """Add a constant column for each name in ``CONFLICTING_COLUMNS`` to simulate user columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_word_matches(text):
    """Return a regex match for each word in the text, after lowercasing ASCII letters."""
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def split_words(text):
    """Tokenize the text into words, lowercasing ASCII letters."""
    return [match[0] for match in find_word_matches(text)]


def sort_rows(rows):
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
