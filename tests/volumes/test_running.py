"""Tests that running aggregates sort a bounded number of rows per task as the table grows."""

import pytest
from pyspark.sql import functions as F

from starload.operators.ordering import Running, with_running_aggregates
from tests.support import rows_of
from tests.volumes.support import create_session_with_settings

SETTINGS = {
    "spark.starload.sortedRowsPerTask": "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("count", [2000, 8000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, count):
    df = (
        create_session_with_settings(spark, SETTINGS)
        .range(count)
        .withColumn("key", F.expr("id div 5"))
    )
    result_df = with_running_aggregates(
        df, ["key"], ["id"], before={"place": Running.total(F.lit(1))}
    )
    partition_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("id"), F.sum("place")
    )
    assert max(row_count for _, row_count, _ in rows_of(partition_stats_df)) <= 400
    assert rows_of(result_df.select("id", "place")) == [
        (n, n % 5) for n in range(count)
    ]
