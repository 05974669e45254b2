"""Close past accounting periods and archive their fact rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.loads.silver import silver_for_merge
from starload.operators.frames import union_all
from starload.plans.car_sales import DATE, SALE_KEYS, read_gold
from starload.plans.loading import close_period, merge_fact
from starload.plans.periods import LATE_ARRIVALS, archive_table
from starload.plans.warehouse import Warehouse

CUT_OFF = date(2023, 1, 1)


def fact_period_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Archive facts dated before `cut_off` and quarantine late-arriving sales for that period.

    The cutoff is persisted, applies to all subsequent loads and can only move forward. Facts
    without a date stay in the live table. Returns each stored row with its location in `place`:
    live, archive or set_aside.
    """
    existing_tables = read_gold(spark, data_dir)
    warehouse = Warehouse.for_upkeep(spark, existing_tables, out_dir)
    gold = warehouse.gold
    star = warehouse.star
    tables = warehouse.tables(otherwise=existing_tables)
    warehouse.adopt(existing_tables, [star.fact_table])
    close_period(gold, tables, DATE, "full_date", cut_off)
    merge_fact(gold, tables, silver_for_merge(warehouse, data_dir, out_dir))
    locations = {
        "live": star.fact_table,
        "archive": archive_table(star),
        "set_aside": LATE_ARRIVALS,
    }
    return union_all(
        gold.table(table).select(
            F.lit(location).alias("place"), *SALE_KEYS, "revenue", "units_sold"
        )
        for location, table in locations.items()
    )
