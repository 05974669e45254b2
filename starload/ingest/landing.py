"""Land CSV files: append valid lines, quarantine invalid ones and log every file in the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.operators.frames import union_all
from starload.plans.car_sales import SALE_IDS
from starload.runtime import run_in_parallel, materialize, resolve_output_folder
from starload.sources.csv import (
    HeaderRule,
    exact_header,
    header_by_name,
    parse_lines,
    with_header,
)
from starload.sources.store import TableStore
from starload.sources.tables import SALE_RECORD_SCHEMA, read_csv_drops

LANDED_SALES = "sales"
QUARANTINE = "quarantine"
LEDGER = "ledger"

SALES_HEADER = exact_header(SALE_RECORD_SCHEMA)

# Maps lowercased header aliases used by data providers to canonical column names.
HEADER_ALIASES = {
    "day": "sale_day",
    "month": "sale_month",
    "year": "sale_year",
    "branchname": "branch_name",
    "dealername": "dealer_name",
}

# For providers without a fixed layout: allow any column order or alias; require only the ids.
ANY_SALES_HEADER = header_by_name(SALE_IDS, HEADER_ALIASES)


def is_valid_line() -> Column:
    """Return whether a parsed line passed validation."""
    return F.col("reason").isNull()


def good_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid parsed lines, projected to the landing schema."""
    return lines_df.filter(is_valid_line()).select(
        "file_name", "arrived_at", "line_no", *SALE_RECORD_SCHEMA.names
    )


def filter_unprocessed_files(
    files_df: DataFrame, store: TableStore, log_table: str
) -> DataFrame:
    """Return the files whose names are not yet recorded in `log_table`."""
    return files_df.join(
        store.read_like(log_table, files_df.select("file_name")), "file_name", "anti"
    )


def land_files(
    store: TableStore, files_df: DataFrame, header_rule: HeaderRule = SALES_HEADER
) -> None:
    """Land the files that are not yet recorded in the ledger.

    Appends to the sales, quarantine and ledger tables are published in a single release, so the
    tables stay consistent and reruns are idempotent.
    """
    files_df = filter_unprocessed_files(files_df, store, LEDGER)
    with store.publishing():
        lines_df = materialize(parse_lines(files_df, SALE_RECORD_SCHEMA, header_rule))
        invalid_df = lines_df.filter(~is_valid_line()).select(
            "file_name", "line_no", "reason", "raw_line"
        )
        run_in_parallel(
            store.spark,
            lambda: store.append(LANDED_SALES, good_lines(lines_df)),
            lambda: store.append(QUARANTINE, invalid_df),
            lambda: store.append(
                LEDGER,
                _build_ledger_entries(with_header(files_df, header_rule), lines_df),
            ),
        )


def _build_ledger_entries(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    header_status_df = files_df.select(
        "file_name", F.col("header").isNotNull().alias("header_ok")
    )
    line_status_df = lines_df.select(
        "file_name", is_valid_line().alias("good"), "revenue"
    )
    is_valid = F.col("good")
    return (
        union_all([header_status_df, line_status_df])
        .groupBy("file_name")
        .agg(
            F.max("header_ok").alias("header_ok"),
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(~is_valid).alias("bad_lines"),
            total(F.when(is_valid, F.col("revenue"))).alias("revenue"),
        )
    )


def csv_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid lines from the incremental CSV files to the landing folder as typed rows.

    Files must have the sales header (case-insensitive). Lines must have twelve properly quoted
    fields and plain 32-bit integers; empty fields become null. Returns all landed rows with their
    source file and line number for lineage.
    """
    landed_df = _run_landing(spark, data_dir, out_dir, SALES_HEADER).read(LANDED_SALES)
    return landed_df.select("file_name", "line_no", *SALE_RECORD_SCHEMA.names)


def csv_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the incremental CSV files and return every quarantined line with its rejection reason.

    Data providers need this list to fix their exports. The reason is the first failed check among
    header, quotes, field_count and number. An invalid header quarantines the entire file.
    """
    quarantine_df = _run_landing(spark, data_dir, out_dir, SALES_HEADER).read(
        QUARANTINE
    )
    return quarantine_df.select("file_name", "line_no", "reason", "raw_line")


def csv_header_drift_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land CSV files with reordered, missing or extra columns, if they have the four id columns.

    Data providers change their export schemas without notice, so columns are resolved by header
    name. Missing columns become null, unknown columns are ignored, and headers with duplicate
    names are rejected.
    """
    landed_df = _run_landing(spark, data_dir, out_dir, header_by_name(SALE_IDS)).read(
        LANDED_SALES
    )
    return landed_df.select("file_name", "line_no", *SALE_RECORD_SCHEMA.names)


def _run_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None, header_rule: HeaderRule
) -> TableStore:
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/landing")
    land_files(store, read_csv_drops(spark, data_dir), header_rule)
    return store
