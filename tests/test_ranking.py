import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tabspark.operators import ranking
from tabspark.operators.quantiles import median, quantiles
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with one dominant group, a null group, and about a third of the scores tied."""
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "id": rng.permutation(3000),
            "team": rng.choice(["hot", "b", "c", None], 3000, p=[0.7, 0.1, 0.1, 0.1]),
            "score": np.where(rng.random(3000) < 1 / 3, 0.25, rng.normal(size=3000)),
            "amount": rng.integers(1, 9, 3000),
        }
    )


def test_rows_are_numbered_across_partitions(spark, skewed):
    numbered_df = ranking.add_row_number(
        spark.createDataFrame(skewed), [desc("score"), "id"], "place", start=1
    )
    sorted_pdf = skewed.sort_values(["score", "id"], ascending=[False, True])
    assert sorted(collect_rows(numbered_df.select("place", "id"))) == list(
        enumerate(sorted_pdf["id"], start=1)
    )
    assert numbered_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("n", [0, 7, 2500, 10**12])
def test_top_n_rows_supports_any_limit(spark, skewed, monkeypatch, n):
    monkeypatch.setattr(ranking, "TOP_K_ROWS", 100)
    top_df = ranking.top_n_rows(spark.createDataFrame(skewed), ["id"], n, "row_no")
    assert sorted(collect_rows(top_df.select("row_no", "id"))) == [
        (key, key) for key in range(min(n, 3000))
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_group_ranking_is_independent_of_partition_count(spark, skewed, n_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    ranked_df = ranking.rank_in_groups(
        session.createDataFrame(skewed), ["id"], by=["team"], weight="amount"
    )
    sorted_pdf = skewed.sort_values("id")
    amounts = sorted_pdf.groupby("team", dropna=False)["amount"]
    preceding_sums = amounts.cumsum() - sorted_pdf["amount"]
    expected = zip(
        sorted_pdf["id"],
        amounts.cumcount(),
        amounts.transform("size"),
        preceding_sums,
        amounts.transform("sum"),
    )
    assert sorted(
        collect_rows(ranked_df.select("id", "position", "size", "before", "total"))
    ) == list(expected)
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_quantiles_are_exact(spark, skewed):
    probabilities = {"lowest": 0, "q1": 0.25, "middle": 0.5, "odd": 0.937, "highest": 1}
    result_df = quantiles(
        spark.createDataFrame(skewed), "score", probabilities, by=["team"]
    )
    expected = [
        (
            team if team == team else None,
            *map(float, np.quantile(group_pdf["score"], list(probabilities.values()))),
        )
        for team, group_pdf in skewed.groupby("team", dropna=False)
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2.0, 3.0, 4.0, None, np.nan], 2.5),
        ([1.0, np.inf, np.inf], np.inf),
        ([None], None),
        ([], None),
    ],
)
def test_median_ignores_missing_values(spark, values, expected):
    assert (
        median(spark.createDataFrame([(value,) for value in values], "x double"), "x")
        == expected
    )
