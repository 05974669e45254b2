"""The car sales star schema, with constants and helpers shared by its jobs."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import make_valid_date
from starload.operators.dimension import Dimension, Feed
from starload.operators.silver import Prefix, Ratio
from starload.plans.loading import with_stored_partitioning
from starload.plans.star import KeyRanges, Star, StarTables
from starload.sources.store import TableStore
from starload.sources.tables import has_table, read_table

BRANCH = Dimension("branch", "branch_id", ("branch_name",))
DEALER = Dimension("dealer", "dealer_id", ("dealer_name",))
MODEL = Dimension("model", "model_id", ("model_category",))

# For existing dates, the calendar feed updates `full_date` and `day_of_week` but not `day_note`.
CALENDAR = Feed(
    "calendar_feed",
    "full_date date, day_of_week string, day_note string",
    latest_by=("sent_at",),
)
DATE = Dimension("date", "date_id", feed=CALENDAR, update=("full_date", "day_of_week"))

CAR_SALES = Star(
    name="sales",
    dimensions=(BRANCH, DEALER, MODEL, DATE),
    measures=("revenue", "units_sold", "rev_per_unit"),
    derivations=(
        Prefix("model_category", "model_id", "-"),
        Ratio("rev_per_unit", "revenue", "units_sold"),
    ),
    recency=("batch_no", "landed_at"),
    partitioning=KeyRanges(DATE),
)

# A sale is identified by its four business ids or, in gold, by its four surrogate keys.
SALE_IDS = CAR_SALES.business_ids
SALE_KEYS = CAR_SALES.keys

# Ordering columns for deduplicating versions of a sale; the highest version takes precedence.
SALE_VERSION = [*CAR_SALES.recency, "revenue", "units_sold"]

DAY_BUCKET = "day_bucket"
_DAY_BUCKETS = 4093

# Maps each gold table to its file name in an extract.
_EXTRACT_FILES = {
    BRANCH.table: "gold_branch",
    DEALER.table: "gold_dealer",
    MODEL.table: "gold_model",
    DATE.table: "gold_date",
    CAR_SALES.fact_table: "gold_fact",
}


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales landing table."""
    return read_table(spark, data_dir, "landing_sales")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales landing table and derive the silver columns on the fly."""
    return CAR_SALES.silver(read_landing(spark, data_dir))


def read_feeds(
    spark: SparkSession, data_dir: str, star: Star = CAR_SALES
) -> dict[str, DataFrame]:
    """Read the star's dimension feeds that exist in `data_dir`, keyed by feed name."""
    feed_names = (
        dimension.feed.name for dimension in star.dimensions if dimension.feed
    )
    return {
        name: read_table(spark, data_dir, name)
        for name in feed_names
        if has_table(spark, data_dir, name)
    }


def read_gold(spark: SparkSession, data_dir: str) -> StarTables:
    """Return the gold tables in `data_dir`.

    Uses the latest release if the directory is a warehouse, and its `gold_*` files otherwise.
    """
    store = TableStore(spark, f"{data_dir}/gold")

    @cache
    def read_gold_table(table_name: str) -> DataFrame:
        if store.release:
            return store.read(table_name)
        return read_table(spark, data_dir, _EXTRACT_FILES[table_name])

    return StarTables(with_stored_partitioning(store, CAR_SALES), read_gold_table)


def facts_with_date(gold: StarTables) -> DataFrame:
    """Join `full_date` onto the facts and drop the rows where it is null."""
    return gold.describe(gold.facts(), DATE, "full_date").filter(
        F.col("full_date").isNotNull()
    )


def sale_date() -> Column:
    """Build the sale date from the entered year, month and day; null if the date is invalid."""
    return make_valid_date("sale_year", "sale_month", "sale_day")


def day_bucket() -> Column:
    """Return the `DAY_BUCKET` hash bucket used to partition sales tables by booking date."""
    return F.pmod(F.hash("date_id"), _DAY_BUCKETS).alias(DAY_BUCKET)


def has_price() -> Column:
    """Return a filter for sales with a valid unit price, excluding returns and entry errors."""
    return (F.col("revenue") > 0) & (F.col("units_sold") > 0)


def highest_batch(sales_df: DataFrame) -> int | None:
    """Return the latest batch number, or None if there are no rows."""
    return sales_df.agg(F.max("batch_no")).first()[0]
