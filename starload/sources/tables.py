"""Schemas and readers for the input tables of the car-sales warehouse."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starload.sources.csv import read_csv_files
from starload.sources.files import HadoopFileSystem

_TEXT = StringType()
_INT = IntegerType()
_KEY = LongType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of a raw sale record as sent by the dealers.
SALE_RECORD_SCHEMA = _schema(
    branch_id=_TEXT,
    dealer_id=_TEXT,
    model_id=_TEXT,
    revenue=_INT,
    units_sold=_INT,
    date_id=_TEXT,
    sale_day=_INT,
    sale_month=_INT,
    sale_year=_INT,
    branch_name=_TEXT,
    dealer_name=_TEXT,
    product_name=_TEXT,
)

SCHEMAS = {
    "landing_sales": StructType(
        [*SALE_RECORD_SCHEMA, *_schema(batch_no=_INT, landed_at=_TIME)]
    ),
    "csv_drops": _schema(file_name=_TEXT, arrived_at=_TIME, content=_TEXT),
    "calendar_feed": _schema(
        date_id=_TEXT,
        full_date=DateType(),
        day_of_week=_TEXT,
        day_note=_TEXT,
        sent_at=_TIME,
    ),
    "gold_branch": _schema(dim_branch_key=_KEY, branch_id=_TEXT, branch_name=_TEXT),
    "gold_dealer": _schema(dim_dealer_key=_KEY, dealer_id=_TEXT, dealer_name=_TEXT),
    "gold_model": _schema(dim_model_key=_KEY, model_id=_TEXT, model_category=_TEXT),
    "gold_date": _schema(
        dim_date_key=_KEY,
        date_id=_TEXT,
        full_date=DateType(),
        day_of_week=_TEXT,
        day_note=_TEXT,
    ),
    "gold_fact": _schema(
        revenue=_INT,
        units_sold=_INT,
        rev_per_unit=DoubleType(),
        dim_branch_key=_KEY,
        dim_dealer_key=_KEY,
        dim_model_key=_KEY,
        dim_date_key=_KEY,
    ),
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the file or folder `data_dir/name.parquet` exists."""
    return HadoopFileSystem(spark).exists(f"{data_dir}/{name}.parquet")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash that changes whenever a file of the table is added, replaced or removed."""
    listing = HadoopFileSystem(spark).listing(f"{data_dir}/{name}.parquet")
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `data_dir/name.parquet`, using its declared schema if any."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental CSV files from the `csv_drops` folder, or else the table of that name."""
    folder = f"{data_dir}/csv_drops"
    if HadoopFileSystem(spark).exists(folder):
        return read_csv_files(spark, folder)
    return read_table(spark, data_dir, "csv_drops")
