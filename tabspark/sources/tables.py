"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tabspark.operators.checks import require_schema

TRAIN = "train"
TEST = "test"

_INT = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_UTC_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """Schema and metadata for a prediction task. Training rows have every column; test rows omit the label."""

    name: str
    key: str
    label: str
    lines_table: str
    submission_header: tuple[str, str]
    schema: StructType

    @property
    def test_schema(self) -> StructType:
        return StructType([field for field in self.schema if field.name != self.label])

    @property
    def features(self) -> list[str]:
        return [
            name for name in self.schema.names if name not in (self.key, self.label)
        ]

    @property
    def text_features(self) -> list[str]:
        return [name for name in self.features if self.schema[name].dataType == _TEXT]

    @property
    def numeric_features(self) -> list[str]:
        return [name for name in self.features if self.schema[name].dataType != _TEXT]

    def train(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the training table."""
        return read_table(spark, data_dir, f"{self.name}_{TRAIN}", self.schema)

    def test(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the test table."""
        return read_table(spark, data_dir, f"{self.name}_{TEST}", self.test_schema)

    def lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw CSV lines table, which has one row per source line."""
        return read_table(spark, data_dir, self.lines_table, LINES_SCHEMA)


PASSENGERS = Dataset(
    name="passengers",
    key="passenger_id",
    label="survived",
    lines_table="passenger_csv_lines",
    submission_header=("PassengerId", "Survived"),
    schema=_build_schema(
        passenger_id=_INT,
        survived=_INT,
        pclass=_INT,
        full_name=_TEXT,
        sex=_TEXT,
        age=_REAL,
        sib_sp=_INT,
        parch=_INT,
        ticket=_TEXT,
        fare=_REAL,
        cabin=_TEXT,
        embarked=_TEXT,
    ),
)

HOUSES = Dataset(
    name="houses",
    key="house_id",
    label="sale_price",
    lines_table="house_csv_lines",
    submission_header=("Id", "SalePrice"),
    schema=_build_schema(
        house_id=_INT,
        # Lot and location
        ms_sub_class=_INT,
        ms_zoning=_TEXT,
        lot_frontage=_INT,
        lot_area=_INT,
        street=_TEXT,
        alley=_TEXT,
        lot_shape=_TEXT,
        land_contour=_TEXT,
        utilities=_TEXT,
        lot_config=_TEXT,
        land_slope=_TEXT,
        neighborhood=_TEXT,
        condition1=_TEXT,
        condition2=_TEXT,
        # Building
        bldg_type=_TEXT,
        house_style=_TEXT,
        overall_qual=_INT,
        overall_cond=_INT,
        year_built=_INT,
        year_remod_add=_INT,
        roof_style=_TEXT,
        roof_matl=_TEXT,
        exterior1st=_TEXT,
        exterior2nd=_TEXT,
        mas_vnr_type=_TEXT,
        mas_vnr_area=_INT,
        exter_qual=_TEXT,
        exter_cond=_TEXT,
        foundation=_TEXT,
        # Basement
        bsmt_qual=_TEXT,
        bsmt_cond=_TEXT,
        bsmt_exposure=_TEXT,
        bsmt_fin_type1=_TEXT,
        bsmt_fin_sf1=_INT,
        bsmt_fin_type2=_TEXT,
        bsmt_fin_sf2=_INT,
        bsmt_unf_sf=_INT,
        total_bsmt_sf=_INT,
        # HVAC and electrical
        heating=_TEXT,
        heating_qc=_TEXT,
        central_air=_TEXT,
        electrical=_TEXT,
        # Rooms
        first_flr_sf=_INT,
        second_flr_sf=_INT,
        low_qual_fin_sf=_INT,
        gr_liv_area=_INT,
        bsmt_full_bath=_INT,
        bsmt_half_bath=_INT,
        full_bath=_INT,
        half_bath=_INT,
        bedroom=_INT,
        kitchen=_INT,
        kitchen_qual=_TEXT,
        tot_rms_abv_grd=_INT,
        functional=_TEXT,
        fireplaces=_INT,
        fireplace_qu=_TEXT,
        # Garage
        garage_type=_TEXT,
        garage_yr_blt=_INT,
        garage_finish=_TEXT,
        garage_cars=_INT,
        garage_area=_INT,
        garage_qual=_TEXT,
        garage_cond=_TEXT,
        paved_drive=_TEXT,
        # Outdoor features
        wood_deck_sf=_INT,
        open_porch_sf=_INT,
        enclosed_porch=_INT,
        three_ssn_porch=_INT,
        screen_porch=_INT,
        pool_area=_INT,
        pool_qc=_TEXT,
        fence=_TEXT,
        misc_feature=_TEXT,
        misc_val=_INT,
        # Sale
        mo_sold=_INT,
        yr_sold=_INT,
        sale_type=_TEXT,
        sale_condition=_TEXT,
        sale_price=_REAL,
    ),
)

LINES_SCHEMA = _build_schema(
    file_id=_INT, line_no=_INT, file_kind=_TEXT, exported_at=_UTC_TIME, raw_line=_TEXT
)

FIXES_TABLE = "passenger_fixes"
FIXES_SCHEMA = _build_schema(
    fix_id=_INT,
    passenger_id=_INT,
    entered_at=_UTC_TIME,
    embarked=_TEXT,
    fare=_REAL,
    age=_REAL,
    remark=_TEXT,
)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with its declared schema, failing if a column is missing or has the wrong type."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if df.schema == schema:
        return df
    require_schema(df.schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual corrections to passenger records."""
    return read_table(spark, data_dir, FIXES_TABLE, FIXES_SCHEMA)
