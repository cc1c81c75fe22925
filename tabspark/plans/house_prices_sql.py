"""DuckDB SQL for the exact house price trees, evaluating every candidate split one level at a time."""

from tabspark.plans.inputs_sql import listed, unpivot_numeric_sql, unpivot_text_sql
from tabspark.sources.tables import HOUSES

_MAX_DEPTH = 15
_N_ROUNDS = 5
_LEARNING_RATE = 0.5
_BOOSTED_DEPTH = 3


def _tree_level_sql(
    prefix: str, depth: int, max_depth: int, min_split: int, min_leaf: int
) -> str:
    return f"""
        {prefix}_nodes{depth} AS MATERIALIZED (
            WITH summary AS (
                SELECT node_id, count(*) AS n_rows, avg(sale_price) AS mean_price,
                       count(*) * var_pop(sale_price) AS error, min(sale_price) < max(sale_price) AS is_mixed
                FROM {prefix}_placed{depth} GROUP BY node_id),
            by_value AS (
                SELECT node_id, n_rows, error, feature, value, count(*) AS n, sum(sale_price - mean_price) AS excess
                FROM {prefix}_placed{depth} JOIN summary USING (node_id) JOIN entries USING (house_id)
                WHERE is_mixed AND n_rows >= {min_split} AND {depth} < {max_depth} GROUP BY ALL),
            cuts AS (
                SELECT node_id, n_rows, error, feature, (value + lead(value) OVER rising) / 2 AS threshold,
                       sum(n) OVER rising AS n_left, sum(excess) OVER rising AS left_excess
                FROM by_value WINDOW rising AS (PARTITION BY node_id, feature ORDER BY value)),
            tied AS (
                SELECT *, left_excess * left_excess * n_rows / (n_left * (n_rows - n_left)) AS gain
                FROM cuts WHERE least(n_left, n_rows - n_left) >= {min_leaf}
                QUALIFY gain > max(gain) OVER (PARTITION BY node_id) - 1e-9 * error),
            best AS (
                SELECT DISTINCT ON (node_id) node_id, feature, threshold FROM tied
                ORDER BY node_id, list_position([{listed(HOUSES.features)}], feature), threshold)
            SELECT node_id, {depth} AS depth, n_rows, mean_price, feature, threshold
            FROM summary LEFT JOIN best USING (node_id)),
        {prefix}_placed{depth + 1} AS MATERIALIZED (
            SELECT house_id, sale_price, 2 * node_id + (value > threshold)::INT AS node_id
            FROM {prefix}_placed{depth} JOIN {prefix}_nodes{depth} USING (node_id)
                 JOIN entries USING (house_id, feature))"""


def _boosting_round_sql(number: int) -> str:
    """Build the CTEs that fit a tree to the ``sale_price`` residuals and compute the next round's residuals."""
    prefix = f"round{number}"
    depths = range(_BOOSTED_DEPTH + 1)
    node_rows = " UNION ALL ".join(
        f"FROM {prefix}_placed{d} JOIN {prefix}_nodes{d} USING (node_id)"
        for d in depths
    )
    return f"""
        {",".join(_tree_level_sql(prefix, depth, _BOOSTED_DEPTH, min_split=2, min_leaf=1) for depth in depths)},
        round{number + 1}_placed0 AS MATERIALIZED (
            SELECT house_id, sale_price - {_LEARNING_RATE} * mean_price AS sale_price, 1::BIGINT AS node_id
            FROM ({node_rows}) WHERE feature IS NULL)"""


_TRAINING_FEATURE_CTES = f"""
    priced AS (SELECT * FROM houses_train WHERE isfinite(sale_price)),
    coded AS (
        SELECT house_id, column_name AS feature, value::DOUBLE AS value FROM {unpivot_numeric_sql("priced", "house_id")}
        UNION ALL
        SELECT house_id, column_name,
               CASE WHEN value IS NOT NULL THEN dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 END
        FROM {unpivot_text_sql("priced", "house_id")}),
    entries AS MATERIALIZED (
        SELECT house_id, feature, coalesce(value, fill) AS value
        FROM coded JOIN (SELECT feature, median(value) AS fill FROM coded GROUP BY feature) USING (feature))"""

HOUSE_EXACT_TREE = f"""
    WITH {_TRAINING_FEATURE_CTES},
    tree_placed0 AS (SELECT house_id, sale_price, 1::BIGINT AS node_id FROM priced),
    {",".join(_tree_level_sql("tree", depth, _MAX_DEPTH, min_split=9, min_leaf=2) for depth in range(_MAX_DEPTH + 1))}
    {" UNION ALL ".join(f"FROM tree_nodes{depth}" for depth in range(_MAX_DEPTH + 1))}"""

HOUSE_EXACT_BOOSTING = f"""
    WITH {_TRAINING_FEATURE_CTES},
    round0_placed0 AS MATERIALIZED (
        SELECT house_id, sale_price - avg(sale_price) OVER () AS sale_price, 1::BIGINT AS node_id FROM priced),
    {",".join(map(_boosting_round_sql, range(_N_ROUNDS)))}
    SELECT house_id, priced.sale_price, priced.sale_price - left_over.sale_price AS fitted_price
    FROM priced JOIN round{_N_ROUNDS}_placed0 AS left_over USING (house_id)"""
