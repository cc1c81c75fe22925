import pytest
from pyspark.sql.functions import spark_partition_id

from tabspark.operators import joins
from tabspark.operators.frequencies import attach_group_size, collapse_singletons
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


def make_skewed_df(spark, hot_key):
    return spark.range(6000).selectExpr(
        "id", f"if(id % 3 > 0, {hot_key}, int(id % 100)) AS k"
    )


@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_salted_lookup_matches_left_join_and_distributes_hot_key(
    spark, nothing_fits_a_broadcast, hot_key
):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(120).selectExpr("id % 90 AS k", "id AS found")
    joined_df = joins.lookup_join(df, lookup_df, ["k"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "k", "left"))
    )
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_broadcast_and_salted_lookups_preserve_columns_with_internal_names(spark):
    df = make_skewed_df(spark, "7").selectExpr(
        "*", "'a' AS _salt", "'b' AS _KEY_HASH", "'c' AS _salt_"
    )
    lookup_df = spark.range(90).selectExpr("int(id) AS k", "-id AS _salts")
    broadcast_df = joins.lookup_join(df, lookup_df, ["k"])
    salted_df = joins.salted_lookup_join(df, lookup_df, ["k"])
    assert (
        salted_df.columns
        == broadcast_df.columns
        == ["k", "id", "_salt", "_KEY_HASH", "_salt_", "_salts"]
    )
    assert_same_rows(collect_rows(salted_df), collect_rows(broadcast_df))


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = make_skewed_df(spark, "7")
    small_df, large_df = (
        spark.range(3).selectExpr("id AS k", f"repeat('x', {n}) AS text")
        for n in (10, 500)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(df, small_df, ["k"])
    )
    assert "SortMergeJoin" in get_physical_plan(joins.lookup_join(df, large_df, ["k"]))


def test_group_sizes_and_singletons_without_broadcast(spark, nothing_fits_a_broadcast):
    df = spark.createDataFrame(
        enumerate(["a", "a", "b", None, None]), "id int, name string"
    )
    sizes_df = attach_group_size(df, "name", "size").select("id", "size")
    assert sorted(collect_rows(sizes_df)) == list(enumerate([2, 2, 1, None, None]))
    collapsed_df = collapse_singletons(df, "name", "Single")
    assert sorted(collect_rows(collapsed_df)) == list(
        enumerate(["a", "a", "Single", None, None])
    )


def test_find_orphans_matches_anti_join(spark):
    child_df = make_skewed_df(spark, "NULL")
    parent_df = spark.range(50).toDF("k")
    assert_same_rows(
        collect_rows(joins.find_orphans(child_df, parent_df, "k")),
        collect_rows(child_df.filter("k IS NULL OR k >= 50")),
    )
