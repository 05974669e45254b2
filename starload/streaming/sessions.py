"""Sessionize each dealer's uploads by inactivity gap.

Spark's `session_window` would shuffle all of a dealer's rows to one task, and emits a session only
once it is closed. Instead, rows are pre-aggregated into gap-sized time buckets, which cannot
contain a session boundary. That leaves at most 48 partial sessions per dealer per day, regardless
of volume.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.dates import epoch_seconds
from starload.functions.numbers import total
from starload.plans.car_sales import read_landing
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.streaming.monthly import (
    MONTH,
    collect_timestamp_strings,
    rewrite_months_since,
)
from starload.streaming.replay import MAX_ROWS, replay
from starload.streaming.sinks import into_store

SESSIONS = "sessions"

SESSION_GAP_SECONDS = 30 * 60


def _session_gap() -> Column:
    return F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")


def _aggregate_sessions(pieces: DataFrame, group_key: Column) -> DataFrame:
    return (
        pieces.withColumn("group", group_key)
        .groupBy("dealer_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            total("row_count").alias("row_count"),
            total("revenue").alias("revenue"),
        )
        .drop("group")
    )


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each dealer's partial sessions that overlap or are at most the session gap apart."""
    dealer_window = Window.partitionBy("dealer_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        dealer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pieces.withColumn(
        "breaks", F.col("session_start") > prev_max_end + _session_gap()
    )
    return _aggregate_sessions(flagged, F.count_if("breaks").over(dealer_window))


def track_sessions(store: TableStore, landing: DataFrame) -> DataStreamWriter:
    """Maintain all sessions, including open ones. Late rows extend or merge adjacent sessions."""

    def process_batch(batch: DataFrame) -> None:
        start = F.col("session_start")
        time_bucket = F.floor(epoch_seconds(start) / SESSION_GAP_SECONDS)
        partial_sessions = materialize(
            _aggregate_sessions(batch, time_bucket), store.spark
        )
        (since,) = collect_timestamp_strings(
            partial_sessions, F.min(start) - _session_gap()
        )
        rewrite_months_since(
            store, SESSIONS, "session_end", since, partial_sessions, _merge_sessions
        )

    single_row_sessions = landing.filter(F.col("dealer_id").isNotNull()).select(
        "dealer_id",
        F.col("landed_at").alias("session_start"),
        F.col("landed_at").alias("session_end"),
        F.lit(1).alias("row_count"),
        "revenue",
    )
    return into_store(single_row_sessions, store, process_batch)


def stream_upload_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Group each dealer's incoming records into sessions, split on gaps of over 30 minutes.

    Session counts and sizes show how each dealer's export behaves. Sessions that are still open are
    included.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/upload_sessions"
    )
    landing = read_landing(spark, data_dir).select("dealer_id", "revenue", "landed_at")
    job = partial(track_sessions, store)
    replay(landing, "landed_at", store.root, job, max_rows, in_order=True)
    return store.read(SESSIONS).drop(MONTH)
