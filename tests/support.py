"""Helpers to build small input tables and to compare results."""

import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.jobs import Job, sql_definition
from starload.sources.tables import SALE_RECORD_SCHEMA, SCHEMAS

_ORDER_TABLES = {
    "lineitem": {
        "l_orderkey": pa.int64(),
        "l_partkey": pa.int64(),
        "l_suppkey": pa.int64(),
        "l_quantity": pa.float64(),
        "l_extendedprice": pa.float64(),
        "l_shipdate": pa.timestamp("us"),
    },
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
        "o_totalprice": pa.float64(),
    },
    "customer": {
        "c_custkey": pa.int64(),
        "c_name": pa.string(),
        "c_mktsegment": pa.string(),
    },
    "supplier": {"s_suppkey": pa.int64(), "s_name": pa.string()},
    "part": {"p_partkey": pa.int64(), "p_name": pa.string()},
}
_ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    name: pa.schema(columns) for name, columns in _ORDER_TABLES.items()
}

CSV_HEADER = ",".join(SALE_RECORD_SCHEMA.names)


def shared_tables_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor, such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def sale(**overrides: object) -> dict:
    """Build a synthetic `landing_sales` record with optional column overrides."""
    return {
        "branch_id": "B1",
        "dealer_id": "D1",
        "model_id": "Ash-M1",
        "revenue": 100,
        "units_sold": 1,
        "date_id": "T1",
        "sale_day": 1,
        "sale_month": 3,
        "sale_year": 2024,
        "branch_name": "North Yard",
        "dealer_name": "Alder Cars",
        "product_name": "Ash",
        "batch_no": 0,
        "landed_at": datetime(2024, 3, 1, 12),
    } | overrides


def csv_line(**overrides: object) -> str:
    """Format a `sale` record as a CSV line, without quoting or escaping the values."""
    record = sale(**overrides)
    return ",".join(
        "" if record[name] is None else str(record[name])
        for name in SALE_RECORD_SCHEMA.names
    )


def arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema from dicts or tuples in column order."""
    schema = _ARROW_SCHEMAS[name]
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def landed(spark: SparkSession, *sales: dict) -> DataFrame:
    """Create a `landing_sales` DataFrame from sale records."""
    return make_input_df(spark, "landing_sales", sales)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, such as "id int, name string"."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parquet_files(directory: Path) -> set[Path]:
    """Find the Parquet files under a directory, recursively."""
    return set(directory.rglob("*.parquet"))


def write_tables(directory: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table as Parquet, empty unless given, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in _ARROW_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def query_duckdb(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        for name, rows in extra_tables.items():
            connection.register(name, rows)
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(
        map(tuple, rows), key=lambda row: tuple(map(_null_safe_sort_key, row))
    )


def _null_safe_sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for act, exp in zip(actual_rows, expected_rows, strict=False):
        rows_match = act == exp or (
            len(act) == len(exp) and all(map(_values_equal, act, exp))
        )
        assert rows_match, f"got {act}, expected {exp}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)}, not {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, job: Job, data_dir: str) -> None:
    """Assert that `actual` matches the columns, types and rows produced by the job's SQL."""
    expected = query_duckdb(data_dir, sql_definition(job))
    actual_fields, expected_fields = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"got {actual_fields}, expected {expected_fields}"
    assert_same_rows(actual, expected)


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
