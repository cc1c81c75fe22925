"""DuckDB SQL reference queries for the surname, family and deck jobs."""

from tabspark.plans.inputs_sql import ALL_PASSENGERS, DECK, SURNAME

_NAMED_PASSENGERS = f"(SELECT *, {SURNAME} AS surname FROM {ALL_PASSENGERS} WHERE full_name IS NOT NULL)"

_FAMILIES = f"""(
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY surname) = 1 THEN 'Single' ELSE surname END AS family
    FROM {_NAMED_PASSENGERS})"""

FAMILY_SIZE_SURVIVAL = f"""
    SELECT least(size, 10)::INT AS size_bin, survived, count(*) AS n_passengers
    FROM (SELECT survived, count(*) OVER (PARTITION BY family) AS size FROM {_FAMILIES} WHERE origin = 'train')
    WHERE size <= 11 AND survived IS NOT NULL GROUP BY ALL"""

FAMILY_COUNTS = f"""
    SELECT family, count(*) AS n_passengers, count(*) FILTER (origin = 'train') AS n_train
    FROM {_FAMILIES} GROUP BY family"""

SURNAME_COUNTS = f"SELECT surname, count(*) AS n_passengers FROM {_NAMED_PASSENGERS} GROUP BY surname"

TOP_SURNAMES = f"""
    SELECT (row_number() OVER (ORDER BY n_passengers DESC, surname))::INT AS place, *
    FROM ({SURNAME_COUNTS}) QUALIFY place <= 10"""

GROUP_SIZES_ATTACH = f"""
    SELECT *, nullif(count(surname) OVER (PARTITION BY surname), 0) AS family_size,
           nullif(count(ticket) OVER (PARTITION BY ticket), 0) AS ticket_size
    FROM (SELECT passenger_id, {SURNAME} AS surname, ticket FROM passengers_train)"""

DECK_SURVIVAL = f"""
    SELECT {DECK} AS deck, pclass, count(*) AS n_passengers, count(*) FILTER (survived IN (0, 1)) AS n_labelled,
           count(*) FILTER (survived = 1) AS n_survived, avg(survived) FILTER (survived IN (0, 1)) AS survival_rate
    FROM passengers_train WHERE pclass IS NOT NULL GROUP BY ALL"""

USER_FUNCTION_COLUMN = (
    f"SELECT passenger_id, {SURNAME} AS surname, {DECK} AS deck FROM passengers_train"
)

CUSTOM_STAGE_FAMILY = f"""
    WITH learned AS (SELECT {SURNAME} AS surname, count(*) AS n FROM passengers_train GROUP BY ALL)
    SELECT passenger_id, surname, CASE WHEN surname IS NOT NULL THEN coalesce(n, 0) END AS n_train,
           CASE WHEN n_train > 1 THEN surname WHEN n_train <= 1 THEN 'Single' END AS family
    FROM (SELECT passenger_id, {SURNAME} AS surname FROM passengers_test) LEFT JOIN learned USING (surname)"""
