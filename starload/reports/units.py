"""Units sold per year and branch name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_hash
from starload.operators.bloom import (
    split_by_bloom_filter,
    split_by_bloom_filter_if_large,
)
from starload.operators.frames import (
    repartition_for_write,
    distinct_values,
    latest_per_key,
    union_all,
)
from starload.operators.joins import lookup, is_estimated_broadcastable
from starload.plans.car_sales import (
    BRANCH,
    DAY_BUCKET,
    SALE_IDS,
    SALE_VERSION,
    facts_with_date,
    day_bucket,
    read_gold,
    read_landing,
)
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.versions import TableVersion, collect_partition_names

CURRENT_VERSIONS = "current_versions"
UNITS_REPORTS = "units_reports"

REPORT_GROUP_COLUMNS = ["sale_year", "branch_name"]

_REPORTED_BATCH = "reported_batch"
_SALE_HASH = "_sale_hash"
_QUARTERS = (1, 2, 3, 4)


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units sold per year and branch name, sorted by year and descending units.

    Landing rows are not cleaned or deduplicated: units are net of returns, and each spelling of a
    branch name is a separate group.
    """
    return (
        read_landing(spark, data_dir)
        .groupBy(*REPORT_GROUP_COLUMNS)
        .agg(F.sum("units_sold").alias("total_units"))
        .orderBy(F.asc_nulls_first("sale_year"), F.desc_nulls_last("total_units"))
    )


def branch_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the units per year and branch name into quarter columns, using the star schema.

    Only facts with a calendar date are included. A quarter with no data is null rather than 0.
    """
    gold = read_gold(spark, data_dir)
    units = F.col("units_sold")
    measures = {
        f"q{q}_units": F.when(F.quarter("full_date") == q, units) for q in _QUARTERS
    }
    measures["total_units"] = units
    pre_aggregated = (
        facts_with_date(gold)
        .groupBy(F.year("full_date").alias("sale_year"), BRANCH.key)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
    )
    return (
        gold.describe(pre_aggregated, BRANCH, "branch_name")
        .groupBy(*REPORT_GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _report_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Convert sale versions to report deltas. A negative `sign` retracts them.

    `sales_with_units` is tracked so that a total can revert to null when its last non-null value
    is retracted.
    """
    weight = F.lit(sign).cast("bigint")
    units = F.col("units_sold")
    return versions.select(
        *REPORT_GROUP_COLUMNS,
        weight.alias("sale_count"),
        (weight * units.isNotNull().cast("int")).alias("sales_with_units"),
        (weight * units).alias("total_units"),
    )


def _latest_versions(batch: DataFrame, order: list[str]) -> DataFrame:
    """Deduplicate the batch, keeping the latest version of each sale.

    In large batches, a Bloom filter separates out sales with no duplicates so that only their key
    hashes are shuffled.
    """
    if is_estimated_broadcastable(batch):
        return latest_per_key(batch, SALE_IDS, order)
    hashed = batch.withColumn(_SALE_HASH, row_hash(SALE_IDS))
    duplicate_hashes = materialize(
        hashed.groupBy(_SALE_HASH).count().filter(F.col("count") > 1)
    )
    candidates, unique = (
        df.drop(_SALE_HASH)
        for df in split_by_bloom_filter(hashed, duplicate_hashes, [_SALE_HASH])
    )
    return unique.unionByName(latest_per_key(candidates, SALE_IDS, order))


def _days_to_rewrite(table_version: TableVersion, days: set[str]) -> set[str]:
    """Return `days` plus the remaining days of any affected bundle that needs compaction.

    A bundle is compacted if fewer than half of its days would remain live. Bundles are scanned in
    full, so later batches would otherwise read all the superseded rows just for those few days.
    """
    rewrite_days = set(days)
    for bundle in table_version.bundle_filters(days):
        live_days = {
            day for day, folder in table_version.folders.items() if folder == bundle
        } - days
        if 2 * len(live_days) < table_version.bundles[bundle]:
            rewrite_days |= live_days
    return rewrite_days


def report_batch(store: TableStore, landing: DataFrame, batch_no: int) -> None:
    """Append a batch's report snapshot: the previous one, minus superseded versions, plus new ones.

    The current version of each sale is partitioned by booking day, and only the files for the
    batch's days are read. Only the versions that the batch may replace are shuffled; the rest are
    copied in their existing order.
    """
    order = [*SALE_VERSION, *REPORT_GROUP_COLUMNS]
    batch = landing.filter(F.col("batch_no") == batch_no).select(*SALE_IDS, *order)
    with store.publishing():
        latest = _latest_versions(batch, order)
        incoming = materialize(
            latest.select(*SALE_IDS, *REPORT_GROUP_COLUMNS, "units_sold", day_bucket())
        )
        report_inputs, days = [_report_deltas(incoming, 1)], set()
        current = repartition_for_write(incoming, DAY_BUCKET).sortWithinPartitions(
            DAY_BUCKET
        )
        if _REPORTED_BATCH in store.marks:
            affected_days = collect_partition_names(incoming, DAY_BUCKET)
            days = _days_to_rewrite(store.version(CURRENT_VERSIONS), affected_days)
            incoming_keys = incoming.select(*SALE_IDS, F.lit(True).alias("resent"))
            existing = store.read(CURRENT_VERSIONS, days)
            candidates, unmatched = split_by_bloom_filter_if_large(
                existing, incoming, SALE_IDS
            )
            # Each sale is stored once, so there is no need to probe for skewed keys.
            empty_probe = existing.limit(0)
            joined = materialize(
                lookup(
                    candidates,
                    incoming_keys,
                    SALE_IDS,
                    null_safe=True,
                    probe=empty_probe,
                )
            )
            unchanged = joined.filter(F.isnull("resent")).drop("resent")
            current = union_all(
                [unmatched, unchanged.sortWithinPartitions(DAY_BUCKET), current]
            )
            latest_partition = max(store.version(UNITS_REPORTS).folders, key=int)
            report_inputs.append(_report_deltas(joined.filter("resent"), -1))
            report_inputs.append(store.read(UNITS_REPORTS, {latest_partition}))
        store.replace_partitions(
            CURRENT_VERSIONS, current, DAY_BUCKET, days, bundle=True, arranged=True
        )
        report = (
            union_all(report_inputs)
            .groupBy(F.lit(batch_no).alias("as_of_batch"), *REPORT_GROUP_COLUMNS)
            .agg(
                F.sum("sale_count").alias("sale_count"),
                F.sum("sales_with_units").alias("sales_with_units"),
                F.when(F.sum("sales_with_units") > 0, F.sum("total_units")).alias(
                    "total_units"
                ),
            )
        )
        store.append(UNITS_REPORTS, report.filter(F.col("sale_count") > 0))
        store.marks[_REPORTED_BATCH] = batch_no


def units_report_maintenance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the units report incrementally, with corrected sales replacing their earlier versions.

    Returns a snapshot of the report as of each batch.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/units_reports")
    landing = read_landing(spark, data_dir)
    for batch_no in distinct_values(landing, "batch_no"):
        if (
            _REPORTED_BATCH not in store.marks
            or batch_no > store.marks[_REPORTED_BATCH]
        ):
            report_batch(store, landing, batch_no)
    template = _report_deltas(landing, 1).drop("sales_with_units")
    return store.read_like(
        UNITS_REPORTS, template.select(F.lit(0).alias("as_of_batch"), "*")
    )
