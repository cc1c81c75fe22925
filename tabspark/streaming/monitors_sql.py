"""DuckDB batch queries that reproduce the final output of the data quality monitors."""

from tabspark.plans.inputs_sql import unpivot_sql, records, unpivot_text_sql
from tabspark.sources.tables import HOUSES, PASSENGERS

STREAM_DAILY_MISSING = f"""
    SELECT exported_at::DATE AS export_day, column_name, count(*) AS n_records, count(*) - count(value) AS n_missing
    FROM {unpivot_sql(records(PASSENGERS), PASSENGERS.features, "VARCHAR", "exported_at")} GROUP BY ALL"""

STREAM_UNSEEN_CATEGORIES = f"""
    SELECT column_name, value AS category, count(*) AS n_records, min(exported_at)::DATE AS first_day
    FROM {unpivot_text_sql(records(HOUSES), "exported_at")}
    ANTI JOIN (SELECT DISTINCT column_name, value FROM {unpivot_text_sql("houses_train")}) USING (column_name, value)
    WHERE value IS NOT NULL GROUP BY ALL"""
