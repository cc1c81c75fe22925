"""Tests that approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tabspark.operators import sketches
from tabspark.plans import families, families_sql, fares, fares_sql, profiling
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def present(column):
    return [
        value for value in column.to_pylist() if value is not None and value == value
    ]


def assert_near_quantile(estimate, values, probability):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1.001 - probability) * len(values) + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    tables = {
        name: run_sql(data_dir, f"FROM {name}")
        for name in ("passengers_train", "houses_train")
    }
    estimates = collect_rows(profiling.approx_cardinality(spark, data_dir))
    assert len(estimates) == sum(table.num_columns for table in tables.values())
    for table, column, n_present, estimate in estimates:
        values = present(tables[table][column])
        assert n_present == len(values)
        assert abs(estimate - len(set(values))) <= math.floor(0.05 * len(set(values)))


def test_house_medians_are_within_rank_error(spark, data_dir):
    houses = run_sql(data_dir, "FROM houses_train")
    estimates = collect_rows(profiling.approx_house_medians(spark, data_dir))
    assert len(estimates) == 37
    for column, n_present, estimate in estimates:
        assert n_present == len(present(houses[column]))
        if n_present:
            assert_near_quantile(estimate, present(houses[column]), 0.5)
        else:
            assert estimate is None


def test_fare_quartiles_are_within_rank_error(spark, data_dir):
    query = f"SELECT embarked, pclass, list(fare) FROM {fares_sql.PLOTTED_FARES} GROUP BY ALL"
    groups = {
        (port, pclass): values
        for port, pclass, values in collect_rows(run_sql(data_dir, query))
    }
    estimates = collect_rows(fares.approx_fare_quartiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for port, pclass, n_fares, *quartiles in estimates:
        assert n_fares == len(groups[port, pclass])
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, groups[port, pclass], probability)


def test_frequent_surnames_are_included_and_rare_surnames_excluded(spark, data_dir):
    counts = dict(collect_rows(run_sql(data_dir, families_sql.SURNAME_COUNTS)))
    n = sum(counts.values())
    estimates = dict(collect_rows(families.approx_frequent_surnames(spark, data_dir)))
    assert {
        name for name, count in counts.items() if count >= 0.002 * n
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.001 * n
        assert abs(estimate - counts[name]) <= 0.001 * n


def test_error_bounds_hold_after_two_stage_merge_of_full_sketches(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 3)
    n = 1_200_000
    name_expr = "CASE WHEN id % 3 = 1 THEN 'hot' WHEN id % 450 = 0 THEN 'warm' ELSE string(id) END AS name"
    df = spark.range(n, numPartitions=8).selectExpr("id", name_expr)
    assert sketches.estimate_distinct_counts(df, ["id"]).first()[1:] == (
        n,
        pytest.approx(n, rel=0.05),
    )
    assert sketches.estimate_medians(df, ["id"]).first()[1:] == (
        n,
        pytest.approx(n / 2, abs=0.001 * n),
    )
    frequent_counts = dict(
        collect_rows(sketches.estimate_frequent_values(df, "name", 0.002, 0.001))
    )
    assert frequent_counts == pytest.approx(
        {"hot": n / 3, "warm": n / 450}, abs=0.001 * n
    )
    assert sketches.estimate_frequent_values(
        df.filter("id < 0"), "name", 0.002, 0.001
    ).isEmpty()
