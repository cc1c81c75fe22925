"""Small edge-case tables for tests. All names, values and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabspark.sources.fields import MISSING_TOKENS
from tabspark.sources.tables import FIXES_SCHEMA, HOUSES, LINES_SCHEMA, PASSENGERS

EDGE_CASE_NAMES = [
    None,
    "",
    ",",
    ".",
    ",.",
    " ,  . ",
    "No comma Mr. Vel",
    "Stop. Before, comma",
    "Single, Mr. Ivo",
    "Vel, the Countess. Ana B. Orn",
    "Roe, Mrs. Sam (Ann B. Poe)",
    "Roe, Jr., Dr. Al",
    "\tRoe\xa0, Mlle. Ida",
    "\N{IDEOGRAPHIC SPACE}Roe\N{EM SPACE},\xa0\tMme . Eva",
    "roe, MR. Ed",
    "R\xe9y, Ms. Io",
    "Re\N{COMBINING ACUTE ACCENT}y, Ms. Io",
    'O"Dell, Miss. "Bo" \\ Li\\',
    "Two\nLines, Rev.\r\nAb",
    "\N{GRINNING FACE}, Dona. Uma",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}, nan. Uma",
    "NA",
    "#Hash, Col. Xi",
    "Long, Mr. " + 'ab, "c" ' * 3000 + "Z. End",
    "Ret\rurn, Sir. Om\r",
]
EDGE_CASE_CODES = [
    "Ex",
    "ex",
    "1.5Fin",
    "Tar&Grv",
    "Wd Sdng",
    "",
    "NA",
    "it's",
    "${x}\\",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "c1",
    "c2",
    "c3",
    "c4",
    "c5",
    "c6",
]
INVALID_NUMBERS = [
    "1e3",
    "+4",
    " 7",
    "7 ",
    "3.",
    ".5",
    "1,5",
    "0x1F",
    "4f",
    "Infinity",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "-",
]
EDGE_CASE_NUMBERS = ["9223372036854775807", "9223372036854775808", "-0", "007", "2.50"]
START_TIME = datetime(2024, 2, 1)


def make_passenger(rng, passenger_id, titles):
    def maybe_edge_case(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.12 else value

    surname = "Hot" if rng.random() < 0.33 else f"Fam{int(rng.random() ** 2 * 150)}"
    sex = rng.choice(["male", "female"])
    pclass = rng.randint(1, 3)
    return {
        "passenger_id": passenger_id,
        "survived": maybe_edge_case(
            int(rng.random() < (0.8 if sex == "female" else 0.2)), 2, -1
        ),
        "pclass": maybe_edge_case(pclass, 0),
        "full_name": maybe_edge_case(
            f"{surname}, {rng.choice(titles)}. Pat", *EDGE_CASE_NAMES
        ),
        "sex": maybe_edge_case(sex, "Female", "female ", titles[-1]),
        "age": maybe_edge_case(
            float(rng.randint(1, 60)), math.nan, math.nan, 0.1 + 0.2
        ),
        "sib_sp": maybe_edge_case(rng.randint(0, 2)),
        "parch": 1,
        "ticket": maybe_edge_case(
            "BLK 1" if rng.random() < 0.33 else str(rng.randint(1, 90)), "007", "", " "
        ),
        "fare": maybe_edge_case(
            rng.choice([7.25, 8.05, 26.0, rng.random() * 90]) / pclass,
            math.nan,
            math.inf,
            0.0,
            1e4,
        ),
        "cabin": rng.choice(
            [None, None, "", " B2", "c7", "C12 C14", "\N{GRINNING FACE}1"]
        ),
        "embarked": maybe_edge_case(rng.choice("SSCQ"), None, "s", ""),
    }


def house(rng, house_id, is_test):
    row = {"house_id": house_id}
    for index, name in enumerate(HOUSES.numeric_features):
        row[name] = rng.randint(0, 2 + index * index)
    for index, name in enumerate(HOUSES.text_features):
        row[name] = rng.choice(EDGE_CASE_CODES[: 1 + index % len(EDGE_CASE_CODES)])
    for index, name in enumerate(HOUSES.features):
        if (
            index % 4 == 0
            and rng.random() < 0.2
            or is_test
            and index % 6 == 1
            and rng.random() < 0.02
        ):
            row[name] = None
    row |= {
        "pool_qc": "Gd" if is_test and rng.random() < 0.1 else None,
        "pool_area": 5 if is_test else None,
    }
    row["neighborhood"] = (
        "Hot"
        if rng.random() < 0.33
        else rng.choice([None, *[f"N{house_id // 25}"] * 9])
    )
    if is_test and rng.random() < 0.2:
        row[rng.choice(HOUSES.text_features)] = "Unseen "
    price = 50_000.0 + 900 * (row["gr_liv_area"] or 0) + rng.randint(0, 9_000)
    return row | {
        "sale_price": rng.choice([None, math.nan]) if rng.random() < 0.05 else price
    }


def make_csv_field(rng, value):
    if value is None or value != value:
        value = rng.choice(["", *MISSING_TOKENS])
    text = str(value).replace("\n", " ")
    return (
        '"' + text.replace('"', '""') + '"'
        if "," in text or '"' in text or rng.random() < 0.05
        else text
    )


def make_csv_line(rng, row, columns):
    fields = [make_csv_field(rng, row[name]) for name in columns]
    if rng.random() > 0.3:
        return ",".join(fields)
    corrupted_fields = [*fields]
    corrupted_fields[rng.randrange(6)] = make_csv_field(
        rng, rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS + [None])
    )
    line = ",".join(fields)
    malformed_lines = [
        None,
        "",
        line + ",",
        line[: len(line) // 2],
        line + '"',
        '"' + line,
        line + "\r\r",
    ]
    return rng.choice(
        [
            *malformed_lines,
            line.replace('",', '" ,', 1),
            *[",".join(corrupted_fields)] * 8,
        ]
    )


def make_csv_lines(rng, dataset, make_row):
    lines = []
    for file_id, file_kind in enumerate(
        ["train", "test", "train", "other", "train", "test", "train"]
    ):
        columns = (
            dataset.schema if file_kind == "train" else dataset.test_schema
        ).names
        n_lines = 0 if file_id == 5 else 50
        file_lines = [
            ",".join(columns),
            *(
                make_csv_line(rng, make_row(rng.randint(1, 200)), columns)
                for _ in range(n_lines)
            ),
        ]
        exported_at = START_TIME + timedelta(days=rng.randint(0, 2), hours=23)
        for line_no, text in enumerate(file_lines, start=1):
            raw_line = text and text + "\r" * (file_id % 2)
            lines.append(
                dict(
                    zip(
                        LINES_SCHEMA.names,
                        (file_id, line_no, file_kind, exported_at, raw_line),
                    )
                )
            )
    return lines + rng.choices(lines, k=40) + [lines[3]] * 150


def make_fixes(rng):
    rows = [
        {
            "fix_id": fix_id,
            "passenger_id": (
                3 if fix_id % 3 == 0 else rng.choice([rng.randint(-5, 120), 99_999])
            ),
            "entered_at": START_TIME + timedelta(hours=rng.randint(0, 5)),
            "embarked": rng.choice([None, None, "Q", ""]),
            "fare": rng.choice([None, math.nan, 0.0, rng.random()]),
            "age": rng.choice([None, math.nan, float(fix_id)]),
            "remark": None,
        }
        for fix_id in range(120)
    ]
    return rows + rng.choices(rows, k=30)


def write_table(path, rows, schema):
    """Write a list of row dicts to a single Parquet file."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write(folder):
    """Write all seven tables. Train and test IDs overlap, and a third of the rows share a skewed surname or key."""
    rng = random.Random(7)
    titles = ["Mr", "Mr", "Mrs", "Miss", "Master", "Mlle", "Dr"]
    tables = {
        "passengers_train": (
            [make_passenger(rng, key, titles) for key in range(-6, 1500, 3)],
            PASSENGERS.schema,
        ),
        "passengers_test": (
            [make_passenger(rng, key, [*titles, "Don"]) for key in range(0, 900, 2)],
            PASSENGERS.test_schema,
        ),
        "passenger_fixes": (make_fixes(rng), FIXES_SCHEMA),
        "houses_train": (
            [house(rng, key, False) for key in range(1, 600, 3)],
            HOUSES.schema,
        ),
        "houses_test": (
            [house(rng, key, True) for key in range(1, 640, 8)],
            HOUSES.test_schema,
        ),
        "passenger_csv_lines": (
            make_csv_lines(
                rng, PASSENGERS, lambda key: make_passenger(rng, key, titles)
            ),
            LINES_SCHEMA,
        ),
        "house_csv_lines": (
            make_csv_lines(rng, HOUSES, lambda key: house(rng, key, True)),
            LINES_SCHEMA,
        ),
    }
    for table in ("passengers_train", "passengers_test"):
        for row, name in zip(tables[table][0], EDGE_CASE_NAMES):
            row["full_name"] = name
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_table(folder / f"{name}.parquet", rows, schema)
    return str(folder)
