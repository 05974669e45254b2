"""Roll back an incorrectly loaded batch from a table that stores the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_hash
from starload.operators.frames import distinct_values, latest_per_key
from starload.operators.joins import lookup
from starload.plans.car_sales import SALE_IDS, SALE_VERSION, read_sales
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.versions import LOAD_NO

CURRENT_SALES = "fact_current_sales"
WITHDRAWALS = "withdrawals"

_WITHDRAWN_BATCHES = "withdrawn_batches"


def roll_back_batch(
    store: TableStore,
    table: str,
    history_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    batch_no: int | None,
) -> None:
    """Rewrite `table` as if the batch had never been loaded, and log the changes.

    The table holds the latest `history_df` row per key, ordered by `order_cols`. Only keys whose
    current row came from the batch are recomputed. The log records each key's `withdrawn` and
    `restored` rows; `restored` is null if no remaining batch contains the key.
    """
    withdrawn_batches = sorted(
        {*store.marks.get(_WITHDRAWN_BATCHES, ()), batch_no} - {None}
    )
    current_df = store.read(table)
    payload = F.struct(*(name for name in current_df.columns if name not in keys))
    in_batch = F.col("batch_no").eqNullSafe(batch_no)
    withdrawn_df = current_df.filter(in_batch).select(*keys, payload.alias("withdrawn"))
    # Prefilter history by key hash. Collisions add a little work, but the final join drops them.
    key_hash = row_hash(keys).alias("key_hash")
    remaining_df = history_df.filter(~F.col("batch_no").isin(withdrawn_batches)).select(
        *current_df.columns, key_hash
    )
    with store.publishing():
        candidates_df = lookup(
            remaining_df,
            materialize(withdrawn_df.select(key_hash)),
            ["key_hash"],
            "semi",
        )
        restored_df = latest_per_key(candidates_df, keys, order_cols).select(
            *keys, payload.alias("restored")
        )
        changes_df = store.append(
            WITHDRAWALS, lookup(withdrawn_df, restored_df, keys, null_safe=True)
        )
        replacements_df = changes_df.filter(F.col("restored").isNotNull()).select(
            *keys, "restored.*"
        )
        store.write(table, current_df.filter(~in_batch).unionByName(replacements_df))
        store.marks[_WITHDRAWN_BATCHES] = withdrawn_batches


def batch_withdrawal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Roll back a batch from the fact table, restoring overwritten rows and keeping later changes.

    `batch_no` defaults to the second-to-last batch. Returns the restored or deleted sales.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/current_sales")
    history_df = read_sales(spark, data_dir).select(
        *SALE_IDS, *SALE_VERSION, "rev_per_unit"
    )
    if CURRENT_SALES not in store:
        store.write(CURRENT_SALES, latest_per_key(history_df, SALE_IDS, SALE_VERSION))
    if batch_no is None:
        batch_no = max(distinct_values(history_df, "batch_no")[:-1], default=None)
    roll_back_batch(store, CURRENT_SALES, history_df, SALE_IDS, SALE_VERSION, batch_no)
    changes_df = store.read(WITHDRAWALS).filter(F.col(LOAD_NO) == store.release)
    return changes_df.select(
        *SALE_IDS,
        F.when(F.col("restored").isNull(), "delete")
        .otherwise("restore")
        .alias("action"),
        F.col("withdrawn.revenue").alias("withdrawn_revenue"),
        F.col("withdrawn.units_sold").alias("withdrawn_units"),
        F.col("restored.batch_no").alias("restored_batch"),
        "restored.revenue",
        "restored.units_sold",
    )
