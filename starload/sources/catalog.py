"""Schemas, external Parquet tables and views in the session's catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Table property that marks the catalog entries created by this library.
_OWNED_PROPERTY = "starload.owned"
_OWNED_PROPERTY_CLAUSE = f"TBLPROPERTIES ('{_OWNED_PROPERTY}' = 'true')"


def quote_identifier(*parts: str) -> str:
    """Quote each part with backticks and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_definitions(schema: StructType) -> list[str]:
    return [
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    ]


def query_path(spark: SparkSession, folder: str) -> DataFrame:
    """Query a Parquet folder directly by path using Spark SQL."""
    return spark.sql(f"SELECT * FROM {quote_identifier('parquet', folder)}")


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it does not exist. `schema` may be qualified with a catalog name."""
    name = quote_identifier(*schema.split("."))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {literal(location)}")


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return the table type (EXTERNAL, MANAGED or VIEW), or None if the entry does not exist."""
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def require_replaceable(
    spark: SparkSession, name: str, root: str, adopted: bool = False
) -> None:
    """Raise unless the entry is absent, owned by this library, located under `root` or adopted.

    Even an adopted entry must be an external table, so that replacing it leaves its files intact.
    """
    table_type = get_table_type(spark, name)
    if table_type is None or _OWNED_PROPERTY in dict(
        spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    ):
        return
    if table_type != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    location = _describe_table(spark, name)["Location"].replace(":///", ":/")
    if not adopted and not location.startswith(f"{root}/"):
        raise ValueError(
            f"another tool has registered {name}; adopt it, or use another schema"
        )


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: str | None = None,
) -> None:
    """Create an external table at `location` unless it exists. The partition column comes last."""
    partition_clause = (
        f"PARTITIONED BY ({quote_identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(_column_definitions(schema))}) USING parquet"
        f" {partition_clause} LOCATION {literal(location)} {_OWNED_PROPERTY_CLAUSE}"
    )


def register_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: str | None = None,
) -> None:
    """Register `table` as an external table at `location`.

    A new location or added columns are applied in place, so an existing table stays available to
    readers. It is dropped and recreated only for other schema, format or partitioning changes.
    """
    table_type = get_table_type(spark, table)
    target_cols = _column_definitions(schema)
    if table_type == "EXTERNAL":
        existing_cols = _column_definitions(spark.table(table).schema)
        layout = _describe_table(spark, table)["Provider"].lower(), _partition_column(
            spark, table
        )
        if set(existing_cols) <= set(target_cols) and layout == (
            "parquet",
            partition_by,
        ):
            if new_cols := [
                column for column in target_cols if column not in existing_cols
            ]:
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new_cols)})")
            set_table_location(spark, table, location)
            return
    if table_type is not None:
        drop(spark, table)
    create_table(spark, table, schema, location, partition_by)


def register_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace `view` in one statement, first dropping any table with the same name."""
    if get_table_type(spark, view) not in (None, "VIEW"):
        drop(spark, view)
    spark.sql(f"CREATE OR REPLACE VIEW {view} {_OWNED_PROPERTY_CLAUSE} AS {query}")


def drop(spark: SparkSession, name: str) -> None:
    """Drop a view or an external table from the catalog. No data files are deleted."""
    table_type = get_table_type(spark, name)
    if table_type not in ("VIEW", "EXTERNAL"):
        raise ValueError(f"{name} is not an external table")
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def set_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Point an external table at a new location."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}


def _partition_column(spark: SparkSession, table: str) -> str | None:
    col_names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    return col_names[-1] if "# Partition Information" in col_names else None


def add_partitions(
    spark: SparkSession, table: str, column: str, locations: Mapping[str, str]
) -> None:
    """Add missing partitions in one statement. `locations` maps partition values to folders."""
    existing = spark.sql(f"SHOW PARTITIONS {table}").collect()
    if missing := sorted(
        locations.keys() - {row.partition.partition("=")[2] for row in existing}
    ):
        clauses = (
            f"PARTITION ({quote_identifier(column)} = {literal(value)}) LOCATION {literal(locations[value])}"
            for value in missing
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
