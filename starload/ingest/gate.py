"""Strict landing: reject an entire file if it cannot be loaded unambiguously."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.ingest.landing import (
    LANDED_SALES,
    SALES_HEADER,
    good_lines,
    filter_unprocessed_files,
)
from starload.operators.dimension import Dimension
from starload.operators.frames import union_all
from starload.operators.joins import lookup
from starload.plans.car_sales import BRANCH, DEALER, SALE_IDS
from starload.runtime import parallel_map, materialize, resolve_output_folder
from starload.sources.csv import parse_lines
from starload.sources.store import TableStore
from starload.sources.tables import SALE_RECORD_SCHEMA, read_csv_drops

VALIDATION_RESULTS = "verdicts"

_VIOLATION_COLUMNS = ["name_conflicts", "repeated_sales", "zero_units"]
_COUNT_COLUMNS = ["good_lines", *_VIOLATION_COLUMNS]


def validate_and_land_files(store: TableStore, files_df: DataFrame) -> None:
    """Validate unprocessed files and land the valid lines of those that pass.

    A file passes if it has at least one valid line, is not a duplicate of an earlier file, and has
    no ids with conflicting names, no duplicate sales and no lines with zero units.
    """
    files_df = filter_unprocessed_files(files_df, store, VALIDATION_RESULTS)
    digests_df = files_df.select(
        "file_name", "arrived_at", F.sha2("content", 256).alias("digest")
    )
    with store.publishing():
        parsed_df = parse_lines(files_df, SALE_RECORD_SCHEMA, SALES_HEADER)
        parsed_df, digests_df = parallel_map(
            store.spark, materialize, [parsed_df, digests_df]
        )
        lines_df = good_lines(parsed_df)
        originals_df = _first_file_per_digest(
            digests_df, store.read_like(VALIDATION_RESULTS, digests_df)
        )
        results_df = store.append(
            VALIDATION_RESULTS,
            _build_validation_results(
                lookup(digests_df, originals_df, ["digest"]), lines_df
            ),
        )
        accepted_df = results_df.filter("accepted").select("file_name")
        store.append(LANDED_SALES, lookup(lines_df, accepted_df, ["file_name"], "semi"))


def _first_file_per_digest(digests_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the earliest file per content digest. Files from previous runs take precedence."""
    run_dfs = [
        processed_df.withColumn("run", F.lit(0)),
        digests_df.withColumn("run", F.lit(1)),
    ]
    earliest = F.min(F.struct("run", "arrived_at", "file_name"))
    return (
        union_all(run_dfs)
        .groupBy("digest")
        .agg(earliest["file_name"].alias("original"))
    )


def _build_validation_results(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    def find_duplicate_keys(
        df: DataFrame, keys: list[str], violation_col: str
    ) -> DataFrame:
        key_counts_df = df.groupBy("file_name", *keys).agg(row_count().alias("rows"))
        return key_counts_df.filter(F.col("rows") > 1).select(
            "file_name", F.lit(1).alias(violation_col)
        )

    def find_name_conflicts(dimension: Dimension) -> DataFrame:
        names_df = lines_df.select("file_name", *dimension.columns).distinct()
        return find_duplicate_keys(names_df, [dimension.business_id], "name_conflicts")

    zero_units_flag = (F.col("units_sold") == 0).cast("int")
    check_dfs = [
        lines_df.select(
            "file_name",
            F.lit(1).alias("good_lines"),
            zero_units_flag.alias("zero_units"),
        ),
        find_duplicate_keys(lines_df, SALE_IDS, "repeated_sales"),
        find_name_conflicts(BRANCH),
        find_name_conflicts(DEALER),
    ]
    counts_df = (
        union_all(check_dfs)
        .groupBy("file_name")
        .agg(*(total(c).alias(c) for c in _COUNT_COLUMNS))
    )
    copy_of = F.nullif(F.col("original"), F.col("file_name"))
    is_accepted = (
        (F.col("good_lines") > 0)
        & (F.greatest(*_VIOLATION_COLUMNS) == 0)
        & copy_of.isNull()
    )
    return (
        files_df.join(counts_df, "file_name", "left")
        .fillna(0, _COUNT_COLUMNS)
        .withColumns({"copy_of": copy_of, "accepted": is_accepted})
        .drop("original")
    )


def csv_strict_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land only CSV files that cannot cause an ambiguous merge or a division by zero units.

    Returns one validation result per file, with a count for each violation type and the earlier
    file it duplicates, if any.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/strict_landing")
    validate_and_land_files(store, read_csv_drops(spark, data_dir))
    return store.read(VALIDATION_RESULTS).select(
        "file_name", *_COUNT_COLUMNS, "copy_of", "accepted"
    )
