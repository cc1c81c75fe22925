"""DuckDB SQL reference queries for the fare and distribution jobs."""

from tabspark.plans.inputs_sql import ALL_PASSENGERS, unpivot_sql, number
from tabspark.sources.tables import PASSENGERS

PLOTTED_FARES = f"""(
    SELECT * FROM {ALL_PASSENGERS} WHERE embarked IS NOT NULL AND pclass IS NOT NULL AND isfinite(fare))"""

_QUARTILES = f"""(
    SELECT embarked, pclass, quantile_cont(fare, 0.25) AS q1, median(fare) AS median_fare,
           quantile_cont(fare, 0.75) AS q3
    FROM {PLOTTED_FARES} GROUP BY ALL)"""

_FARES_WITH_OUTLIER_SIDE = f"""(
    SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - fare > 1e-9 THEN 'low'
                   WHEN fare - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS side
    FROM {PLOTTED_FARES} JOIN {_QUARTILES} USING (embarked, pclass))"""

FARE_BOX_STATS = f"""
    SELECT embarked, pclass, count(*) AS n_fares, q1, median_fare, q3,
           min(fare) FILTER (side IS NULL) AS whisker_low, max(fare) FILTER (side IS NULL) AS whisker_high,
           count(side) AS n_outliers
    FROM {_FARES_WITH_OUTLIER_SIDE} GROUP BY ALL"""

FARE_OUTLIERS = f"SELECT origin, passenger_id, embarked, pclass, fare, side FROM {_FARES_WITH_OUTLIER_SIDE} WHERE side IS NOT NULL"

FARE_DENSITY = f"""
    WITH fares AS (SELECT fare AS f FROM {ALL_PASSENGERS} WHERE isfinite(fare)),
    shape AS (
        SELECT stddev_samp(f) * pow(count(*), -0.2) AS h, min(f) - 3 * h AS low, max(f) + 3 * h AS high,
               median(f) AS median_fare, unnest(range(200))::INT AS point_no
        FROM fares HAVING count(DISTINCT f) > 1),
    grid AS (SELECT *, low + point_no * (high - low) / 199 AS fare FROM shape),
    curve AS (
        SELECT *, (SELECT avg(exp(-pow((fare - f) / h, 2) / 2)) FROM fares) / (h * sqrt(2 * pi())) AS raw FROM grid)
    SELECT point_no, fare, CASE WHEN raw < 1e-15 THEN 0 ELSE raw END AS density, median_fare FROM curve"""

FEATURE_HISTOGRAMS_BY_SURVIVAL = f"""
    WITH ranged AS (
        SELECT *, min(value) OVER (PARTITION BY column_name) AS lo, max(value) OVER (PARTITION BY column_name) AS hi
        FROM {unpivot_sql("passengers_train", PASSENGERS.numeric_features, "DOUBLE", "survived")}
        WHERE survived IS NOT NULL AND isfinite(value)),
    binned AS (
        SELECT *, CASE WHEN hi = lo THEN 1 ELSE least(10, 1 + floor(10 * (value - lo) / (hi - lo))) END::INT AS bin_no
        FROM ranged)
    SELECT column_name AS feature, bin_no, survived, lo + (bin_no - 1) * (hi - lo) / 10 AS bin_low,
           lo + bin_no * (hi - lo) / 10 AS bin_high, count(*) AS n_passengers
    FROM binned GROUP BY ALL"""

FARE_MEDIAN_FILL = f"""
    SELECT passenger_id, coalesce(own, (SELECT median({number("fare")}) FROM passengers_train)) AS fare,
           own IS NULL AS was_missing
    FROM (SELECT passenger_id, {number("fare")} AS own FROM passengers_test)"""

PORT_FROM_FARE = f"""
    SELECT origin, passenger_id, q.embarked AS proposed_port, median_fare AS port_median
    FROM {ALL_PASSENGERS} p LEFT JOIN {_QUARTILES} q ON p.pclass = q.pclass AND isfinite(fare)
    WHERE p.embarked IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, passenger_id ORDER BY round(abs(fare - median_fare), 6), q.embarked) = 1"""
