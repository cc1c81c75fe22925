import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from tabspark.llm import fingerprints
from tabspark.llm.fingerprints import Chunker, format_fingerprint, containment
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_prose,
    table,
    with_conflicting_columns,
)

PAIR_SCHEMA = pa.schema(
    {"name": pa.string(), "text": pa.string(), "other": pa.string()}
)


def reference_fingerprints(text, chunker):
    chunks, rolling_hash = [bytearray()], 0
    for byte in (text or "").encode():
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 2**16
        chunks[-1].append(byte)
        length = len(chunks[-1])
        threshold_factor = (
            chunker.normalisation
            if length > chunker.usual
            else 1 / chunker.normalisation
        )
        if (
            length == chunker.longest
            or length >= chunker.shortest
            and rolling_hash < int(2**16 * threshold_factor / chunker.usual)
        ):
            chunks.append(bytearray())
    return sorted(
        {
            (xxhash.xxh3_64_intdigest(chunk) >> 13 << 12) + len(chunk)
            for chunk in chunks
            if chunk
        }
    )


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(32, 40, 50, 4)])
def test_fingerprints_match_rolling_hash_reference(spark, chunker):
    rows = EDGE_CASE_ROWS + [(20 + n, make_prose(n, n)) for n in range(60)]
    result_df = chunker.with_fingerprint(
        with_conflicting_columns(table(spark, rows))
    ).select("doc_id", "fingerprint", "row")
    expected = [
        (doc_id, reference_fingerprints(text, chunker), "mine") for doc_id, text in rows
    ]
    assert sort_rows(collect_rows(result_df)) == sort_rows(expected)


def test_containment_measures_shared_bytes_regardless_of_position(spark):
    a = make_prose("a", 3000)
    b = make_prose("b", 3000)
    cases = {
        "equal": (a, a, 1),
        "shifted": (a, f"x{a}", 1),
        "quoted": (a, b + a + b, 1),
        "half": (a + b, a, 0.5),
        "swapped": (a + b, b + a, 1),
        "unrelated": (a, b, 0),
        "both empty": (None, "", 1),
        "empty": ("", a, 0),
    }
    pairs_df = table(
        spark, [(name, *case[:2]) for name, case in cases.items()], PAIR_SCHEMA
    )
    fingerprints_df = Chunker().with_fingerprint(
        Chunker().with_fingerprint(pairs_df), "other", "others"
    )
    actual = dict(
        collect_rows(
            fingerprints_df.select(
                "name", containment(col("fingerprint"), col("others"))
            )
        )
    )
    assert actual == pytest.approx(
        {name: case[2] for name, case in cases.items()}, abs=0.02
    )


def test_formatted_fingerprint_ends_with_length_and_empty_input_returns_no_rows(spark):
    result_df = Chunker().with_fingerprint(table(spark, [(1, "é" * 5)]))
    assert (
        result_df.select(format_fingerprint(col("fingerprint")))
        .first()[0]
        .endswith("00A")
    )
    assert Chunker().with_fingerprint(table(spark, [])).collect() == []


def test_compare_returns_fraction_of_bytes_in_shared_chunks(spark):
    def reference_containment(text, other):
        chunks, other_chunks = (
            set(reference_fingerprints(value, Chunker())) for value in (text, other)
        )
        return (
            sum(chunk % 4096 for chunk in chunks & other_chunks)
            / sum(chunk % 4096 for chunk in chunks)
            if chunks
            else not other_chunks
        )

    texts = [None, "", *(make_prose(n, 30 * n) for n in range(1, 12))]
    pairs = [
        (f"{n:02}", text, (text or "")[: 80 * n] + (texts[n - 1] or ""))
        for n, text in enumerate(texts)
    ]
    actual = (
        Chunker()
        .compare(table(spark, pairs, PAIR_SCHEMA), ["other"])
        .orderBy("name")
        .collect()
    )
    assert [row.other_likeness for row in actual] == [
        reference_containment(text, other) for _, text, other in pairs
    ]
