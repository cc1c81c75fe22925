"""DuckDB SQL equivalents of the title jobs."""

from tabspark.plans.inputs_sql import (
    ALL_PASSENGERS,
    EXPLORATION_TITLE,
    GREEDY_TITLE,
    MODELLING_TITLE,
    TITLE_PHRASE,
    TITLE_WORD,
)

TITLE_EXTRACTION = f"""
    SELECT origin, passenger_id, {GREEDY_TITLE} AS title_greedy, {TITLE_WORD} AS title_word,
           {TITLE_PHRASE} AS title_phrase
    FROM {ALL_PASSENGERS}"""

RAW_TITLE_COUNTS = f"""
    SELECT row_number() OVER (ORDER BY n_passengers DESC, raw_title) AS place, *
    FROM (SELECT {GREEDY_TITLE} AS raw_title, {EXPLORATION_TITLE} AS title, count(*) AS n_passengers
          FROM {ALL_PASSENGERS} GROUP BY ALL)
    WHERE raw_title IS NOT NULL"""

TITLE_COUNTS = f"""
    SELECT (row_number() OVER (ORDER BY min(row_no)))::INT AS seen_no, title, count(*) AS n_passengers
    FROM (SELECT {EXPLORATION_TITLE} AS title, row_number() OVER (ORDER BY origin DESC, passenger_id) AS row_no
          FROM {ALL_PASSENGERS})
    GROUP BY title"""

TITLE_RARE_BUCKET = f"""
    SELECT passenger_id, {TITLE_PHRASE} AS raw_title,
           CASE WHEN raw_title IN ('Mlle', 'Ms') THEN 'Miss' WHEN raw_title = 'Mme' THEN 'Mrs'
                WHEN raw_title IN ('Don', 'Rev', 'Dr', 'Major', 'Col', 'Sir', 'Capt', 'Lady', 'Jonkheer', 'Countess')
                THEN 'Rare' ELSE raw_title END AS title
    FROM passengers_test"""

TITLE_INDICATOR_COUNTS = f"""
    WITH counts AS (
        SELECT {MODELLING_TITLE} AS title, count(*) FILTER (origin = 'train') AS n_train,
               count(*) FILTER (origin = 'test') AS n_test
        FROM {ALL_PASSENGERS} GROUP BY ALL)
    SELECT (row_number() OVER (ORDER BY title NULLS LAST) - 1)::INT AS indicator_no,
           'title_' || coalesce(title, 'nan') AS feature, n_train, n_test
    FROM counts WHERE n_train > 0
    UNION ALL SELECT -1, NULL, 0, coalesce(sum(n_test), 0)::BIGINT FROM counts WHERE n_train = 0"""
