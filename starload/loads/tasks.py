"""Silver-to-gold loads split into tasks that a scheduler can run and retry separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.operators.increments import compare_tables
from starload.plans.car_sales import CAR_SALES, highest_batch, read_landing
from starload.plans.warehouse import FACT_STAGE, Warehouse
from starload.sources.versions import LOAD_NO

TASK_LOG = "task_log"

TASKS = [*(dimension.name for dimension in CAR_SALES.dimensions), FACT_STAGE]


def run_logged_task(warehouse: Warehouse, run_no: int, task: str) -> None:
    """Run one of `TASKS` and atomically publish its table with a log entry of the changes."""
    gold, star = warehouse.gold, warehouse.star
    table = star.fact_table if task == FACT_STAGE else star.dimension(task).table
    before_df, version = (
        (gold.read(table), gold.version(table)) if table in gold else (None, None)
    )
    with gold.publishing():
        warehouse.run_task(task)
        after_df = before_df if gold.version(table) == version else gold.read(table)
        revenue = total("revenue") if task == FACT_STAGE else F.lit(None)
        diff_df = compare_tables(
            before_df, after_df, revenue.cast("bigint").alias("revenue")
        )
        log_entry_df = diff_df.select(
            F.lit(run_no).alias("run_no"),
            F.lit(task).alias("task"),
            (F.col("rows_after") - F.col("rows_before")).alias("inserted_rows"),
            F.col("rows_removed").alias("changed_rows"),
            F.col("rows_after").alias("table_rows"),
            "revenue",
        )
        gold.append(TASK_LOG, log_entry_df)


def warehouse_task_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the dimension and fact loads as separate, retryable tasks, and log what each changed.

    Runs three times: on silver without the latest batch, as a no-op retry, and after a silver
    refresh. Returns the stored task log.
    """
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    gold = warehouse.gold
    landing_df = read_landing(spark, data_dir)
    run_inputs = [
        landing_df.filter(F.col("batch_no") < F.lit(highest_batch(landing_df))),
        None,
        landing_df,
    ]
    first_run_no = 1
    if TASK_LOG in gold:
        # Reloading older silver data would undo corrections, so subsequent calls add a single run.
        run_inputs = [landing_df]
        first_run_no = gold.read(TASK_LOG).agg(F.max("run_no")).first()[0] + 1
    for run_no, input_df in enumerate(run_inputs, first_run_no):
        if input_df is not None:
            warehouse.refresh_silver(input_df)
        for task in TASKS:
            run_logged_task(warehouse, run_no, task)
    return gold.table(TASK_LOG).drop(LOAD_NO)
