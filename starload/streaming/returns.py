"""Match returns to the recent sales they could reverse.

A stream-stream outer join would keep a hot key's state in one task, and would emit an unmatched
return only after the watermark has passed it. Instead, each micro-batch is joined to the stored
rows within the return window, which also handles out-of-order data.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.operators.frames import union_all
from starload.operators.joins import lookup
from starload.plans.car_sales import read_landing
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.versions import LOAD_NO
from starload.streaming.monthly import (
    MONTH,
    at,
    collect_timestamp_strings,
    rewrite_months_since,
)
from starload.streaming.replay import MAX_ROWS, replay
from starload.streaming.sinks import into_store

MOVEMENTS = "movements"
PAIRS = "pairs"
UNMATCHED = "unmatched_returns"

RETURN_WINDOW_DAYS = 90

_JOIN_KEYS = ["branch_id", "dealer_id", "model_id"]
_MOVEMENT_COLUMNS = [*_JOIN_KEYS, "landed_at", "revenue", "units_sold"]


def _return_window() -> Column:
    return F.expr(f"INTERVAL {RETURN_WINDOW_DAYS} DAYS")


def _time_bucket(timestamp: Column) -> Column:
    """Return the index of the `RETURN_WINDOW_DAYS`-day bucket that contains the timestamp."""
    return F.floor(F.unix_date(timestamp.cast("date")) / RETURN_WINDOW_DAYS)


def match_returns(store: TableStore, landing: DataFrame) -> DataStreamWriter:
    """Append each return-sale pair once and maintain the table of unmatched returns."""
    landed_at = F.col("landed_at")
    units_sold = F.col("units_sold")

    def process_batch(batch: DataFrame) -> None:
        stored = store.read_like(MOVEMENTS, batch)
        batch = store.append(MOVEMENTS, batch)
        min_ts, max_ts = collect_timestamp_strings(
            batch, F.min(landed_at), F.max(landed_at)
        )
        lower_bound = F.when(units_sold < 0, at(min_ts)).otherwise(
            at(min_ts) - _return_window()
        )
        # Filter on period for Parquet file skipping; a TIMESTAMP_NTZ predicate is not pushed down.
        period_filter = F.col("period").between(
            _time_bucket(at(min_ts)) - 1, _time_bucket(at(max_ts)) + 1
        )
        in_window = period_filter & landed_at.between(
            lower_bound, at(max_ts) + _return_window()
        )
        candidates = union_all(
            [batch.withColumn("is_new", F.lit(True)), stored.filter(in_window)]
        )
        pairs = store.append(PAIRS, _new_pairs(candidates))
        matched = pairs.select(*_JOIN_KEYS, "returned_at").distinct()
        drop_matched = partial(lookup, table=matched, on=matched.columns, how="anti")
        rewrite_months_since(
            store,
            UNMATCHED,
            "returned_at",
            min_ts,
            _select_returns(batch),
            drop_matched,
        )

    movements = landing.filter(units_sold != 0).select(
        *_MOVEMENT_COLUMNS, _time_bucket(landed_at).alias("period")
    )
    return into_store(movements, store, process_batch)


def _select_returns(movements: DataFrame) -> DataFrame:
    column_mapping = {
        "landed_at": "returned_at",
        "revenue": "return_revenue",
        "is_new": "new_return",
    }
    returns = movements.filter(F.col("units_sold") < 0).drop("units_sold", "period")
    return returns.withColumnsRenamed(column_mapping)


def _new_pairs(movements: DataFrame) -> DataFrame:
    """Find pairs with a new return or sale. Each return joins its own and the previous period."""
    returned_at = F.col("returned_at")
    periods = F.explode(
        F.array(_time_bucket(returned_at) - 1, _time_bucket(returned_at))
    )
    returns = materialize(_select_returns(movements).withColumn("period", periods))
    sales = movements.filter(F.col("units_sold") > 0)
    return (
        lookup(sales, returns, [*_JOIN_KEYS, "period"], "inner")
        .filter(F.col("landed_at").between(returned_at - _return_window(), returned_at))
        .filter(F.col("is_new") | F.col("new_return"))
        .select(
            *_JOIN_KEYS,
            returned_at,
            "return_revenue",
            F.col("landed_at").alias("sold_at"),
            F.col("revenue").alias("sale_revenue"),
        )
    )


def read_matches(store: TableStore) -> DataFrame:
    """Read all pairs so far, plus the unmatched returns with null sale columns."""
    return union_all(
        [store.read(PAIRS).drop(LOAD_NO), store.read(UNMATCHED).drop(MONTH)]
    )


def stream_return_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Match each return to sales of the same branch, dealer and model in the preceding 90 days.

    A return does not reference its original sale, so every candidate is listed. An unmatched return
    appears once, with null sale columns.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/return_matching"
    )
    landing = read_landing(spark, data_dir).select(*_MOVEMENT_COLUMNS)
    replay(
        landing,
        "landed_at",
        store.root,
        partial(match_returns, store),
        max_rows,
        in_order=True,
    )
    return read_matches(store)
