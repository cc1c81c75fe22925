"""DuckDB batch queries that reproduce the final output of the passenger streams."""

from tabspark.plans.inputs_sql import SURNAME, latest_records
from tabspark.plans.passenger_tables_sql import FIXED_COLUMNS, LATEST_FIXES
from tabspark.sources.tables import PASSENGERS

STREAM_PASSENGER_UPSERT = f"""
    SELECT {", ".join(PASSENGERS.schema.names)}, file_kind, file_id, line_no FROM {latest_records(PASSENGERS)}"""

STREAM_FIX_MERGE = f"""
    SELECT passenger_id, {FIXED_COLUMNS}, last_fix_id FROM passengers_train JOIN {LATEST_FIXES} USING (passenger_id)"""

STREAM_FAMILY_COUNTS = f"""
    SELECT {SURNAME} AS surname, count(*) AS n_passengers, count(*) FILTER (survived = 1) AS n_survived
    FROM passengers_train WHERE full_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
