"""Change events for sales that are resent with different measures (revenue or units).

A stateful operator would send all rows of a frequently resent sale to one task, causing skew.
History is instead kept in a table partitioned by booking day, and each micro-batch reads only the
partitions for the days it contains.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.numbers import row_count, row_hash
from starload.operators.frames import aggregate_sorted, repartition_for_write
from starload.operators.joins import lookup
from starload.operators.ordering import Running, with_running_aggregates
from starload.plans.car_sales import DAY_BUCKET, SALE_IDS, day_bucket, read_landing
from starload.runtime import run_in_parallel, materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.versions import LOAD_NO, collect_partition_names
from starload.streaming.replay import MAX_ROWS, replay
from starload.streaming.sinks import into_store

ARRIVALS = "arrivals"
CORRECTIONS = "corrections"
RETRACTIONS = "retractions"

_ARRIVAL_COLUMNS = [*SALE_IDS, "landed_at", "revenue", "units_sold"]


def emit_corrections(store: TableStore, landing: DataFrame) -> DataStreamWriter:
    """Append a change event whenever a sale's measures differ from those of its previous arrival.

    An out-of-order row can invalidate an earlier event. That event is then appended to the
    retractions table, so corrections minus retractions is independent of arrival order.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_df = materialize(batch_df, store.spark)
        day_buckets = collect_partition_names(new_df, DAY_BUCKET)
        stored_df = store.read_like(ARRIVALS, new_df, day_buckets)
        combined_df = stored_df.withColumn("is_new", F.lit(False)).union(
            new_df.withColumn("is_new", F.lit(True))
        )
        events_df = materialize(
            _derive_events(materialize(_filter_resent_sales(combined_df)))
        )
        after_df = events_df.filter("with_new").drop("with_new")
        before_df = events_df.filter("NOT with_new").drop("with_new")
        arrivals_df = stored_df.union(repartition_for_write(new_df, DAY_BUCKET))
        run_in_parallel(
            store.spark,
            lambda: store.append(CORRECTIONS, after_df.subtract(before_df)),
            lambda: store.append(RETRACTIONS, before_df.subtract(after_df)),
            lambda: store.replace_partitions(
                ARRIVALS, arrivals_df, DAY_BUCKET, day_buckets, bundle=True
            ),
        )

    return into_store(
        landing.dropna(subset=SALE_IDS).select(*_ARRIVAL_COLUMNS, day_bucket()),
        store,
        process_batch,
    )


def _filter_resent_sales(arrivals_df: DataFrame) -> DataFrame:
    """Filter to sales that have multiple arrivals, at least one of which is new.

    Most sales arrive only once and do not need sorting. Sales are grouped by a hash of their key,
    which is safe because a collision only lets a few extra rows through.
    """
    hashed_df = arrivals_df.withColumn("sale", row_hash(SALE_IDS))
    is_resent = (row_count() > 1) & F.max("is_new")
    resent_df = (
        hashed_df.groupBy("sale").agg(is_resent.alias("resent")).filter("resent")
    )
    return lookup(hashed_df, materialize(resent_df), ["sale"], "semi")


def _derive_events(arrivals_df: DataFrame) -> DataFrame:
    """Derive change events both with and without the new arrivals, flagged by `with_new`."""
    with_new_flags = F.when(F.col("is_new"), F.lit([True])).otherwise(
        F.lit([False, True])
    )
    exploded_df = arrivals_df.withColumn("with_new", F.explode(with_new_flags))
    keys = ["with_new", *SALE_IDS]
    max_measures = F.max(F.struct("revenue", "units_sold")).alias("figures")
    deduped_df = aggregate_sorted(exploded_df, [*keys, "landed_at"], max_measures)
    previous = {"previous": Running.greatest(F.struct("landed_at", "figures"))}
    return (
        with_running_aggregates(
            deduped_df, keys, ["landed_at"], before=previous, probe=exploded_df
        )
        .filter(F.col("figures") != F.col("previous.figures"))
        .select(
            *keys,
            "landed_at",
            F.col("previous.landed_at").alias("previous_at"),
            F.col("previous.figures.revenue").alias("old_revenue"),
            F.col("previous.figures.units_sold").alias("old_units"),
            F.col("figures.revenue").alias("new_revenue"),
            F.col("figures.units_sold").alias("new_units"),
        )
    )


def read_corrections(store: TableStore) -> DataFrame:
    """Return all change events that have not been retracted."""
    return (
        store.read(CORRECTIONS)
        .drop(LOAD_NO)
        .exceptAll(store.read(RETRACTIONS).drop(LOAD_NO))
    )


def stream_sale_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Emit a change event whenever a sale in the stream is resent with different measures.

    Each event carries the old and new values so that consumers can adjust their totals. Ties on
    `landed_at` are broken by highest revenue, then units. Rows with a null ID are skipped.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/sale_corrections"
    )
    landing = read_landing(spark, data_dir).select(*_ARRIVAL_COLUMNS)
    job = partial(emit_corrections, store)
    replay(landing, "landed_at", store.root, job, max_rows, in_order=True)
    return read_corrections(store)
