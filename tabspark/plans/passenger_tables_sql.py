"""DuckDB SQL for the jobs that union, sort, align and correct passenger records."""

from tabspark.plans.inputs_sql import (
    ALL_PASSENGERS,
    DECK,
    EXPLORATION_TITLE,
    SURNAME,
    number,
)

PASSENGER_EXPLORATION = f"""
    WITH named AS (SELECT *, {SURNAME} AS surname FROM {ALL_PASSENGERS})
    SELECT origin, passenger_id, survived, {EXPLORATION_TITLE} AS title,
           CASE WHEN count(surname) OVER (PARTITION BY surname) = 1 THEN 'Single' ELSE surname END AS family,
           {DECK} AS deck, coalesce(embarked, 'C') AS embarked,
           coalesce({number("fare")}, (SELECT median({number("fare")}) FROM named)) AS fare
    FROM named"""

PASSENGER_UNION_INDEX = f"""
    SELECT origin, row_number() OVER (ORDER BY origin DESC, passenger_id) - 1 AS row_no,
           * EXCLUDE (origin) REPLACE ({number("age")} AS age, {number("fare")} AS fare)
    FROM {ALL_PASSENGERS}"""

PASSENGER_HEAD_SLICE = f"""
    SELECT row_no, origin, passenger_id, full_name FROM ({PASSENGER_UNION_INDEX}) WHERE row_no < 891"""

PASSENGERS_BY_FARE = f"""
    SELECT *, row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) AS place
    FROM (SELECT passenger_id, {number("fare")} AS fare FROM passengers_train)"""

PASSENGER_BLOCKS_ALIGN = """
    SELECT passenger_id, max(survived) AS survived, max(cabin) AS cabin, nullif(count(DISTINCT fix_id), 0) AS n_fixes
    FROM (SELECT passenger_id, survived, cabin FROM passengers_train WHERE survived IS NOT NULL OR cabin IS NOT NULL
          UNION ALL BY NAME SELECT passenger_id, fix_id FROM passenger_fixes)
    GROUP BY passenger_id"""

LATEST_FIXES = """(
    SELECT passenger_id, count(DISTINCT fix_id) AS n_fixes, last(fix_id ORDER BY entered_at, fix_id) AS last_fix_id,
           last(embarked ORDER BY entered_at, fix_id) FILTER (embarked IS NOT NULL) AS new_embarked,
           last(fare ORDER BY entered_at, fix_id) FILTER (NOT isnan(fare)) AS new_fare,
           last(age ORDER BY entered_at, fix_id) FILTER (NOT isnan(age)) AS new_age
    FROM passenger_fixes GROUP BY passenger_id)"""

FIXED_COLUMNS = f"""
    coalesce(new_embarked, embarked) AS embarked, coalesce(new_fare, {number("fare")}) AS fare,
    coalesce(new_age, {number("age")}) AS age"""

PASSENGER_FIX_MERGE = f"""
    SELECT origin, passenger_id, {FIXED_COLUMNS}, coalesce(n_fixes, 0) AS n_fixes
    FROM {ALL_PASSENGERS} LEFT JOIN {LATEST_FIXES} USING (passenger_id)"""
