"""Data quality check for the calendar feed, run before it updates the date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.functions.text import join_matching_labels
from starload.plans.car_sales import read_landing
from starload.sources.tables import read_table


def calendar_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing date IDs whose calendar row fails validation, with totals of affected sales.

    Validates the row that a load would use. The possible `problems` are: `missing` (no calendar
    row), `incomplete` (null date or weekday), `wrong_weekday`, and `contested` (a conflicting
    version has the same `sent_at`).
    """
    attributes = F.struct("full_date", "day_of_week", "day_note")
    latest_calendar = (
        read_table(spark, data_dir, "calendar_feed")
        .groupBy("date_id", "sent_at")
        .agg(F.max(attributes).alias("used"), F.min(attributes).alias("rival"))
        .groupBy("date_id")
        .agg(*(F.max_by(name, "sent_at").alias(name) for name in ("used", "rival")))
    )
    selected = F.col("used")
    full_date = F.col("used.full_date")
    weekday = F.col("used.day_of_week")
    problems = join_matching_labels(
        {
            "missing": selected.isNull(),
            "incomplete": selected.isNotNull()
            & (full_date.isNull() | weekday.isNull()),
            "wrong_weekday": F.date_format(full_date, "EEEE") != weekday,
            "contested": selected != F.col("rival"),
        }
    )
    return (
        read_landing(spark, data_dir)
        .filter(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(row_count().alias("row_count"), total("revenue").alias("revenue"))
        .join(latest_calendar, "date_id", "left")
        .select(
            "date_id",
            full_date,
            weekday,
            problems.alias("problems"),
            "row_count",
            "revenue",
        )
        .filter(F.col("problems") != "")
    )
