"""Streaming upserts into the gold tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starload.loads.dimensions import with_prior_keys
from starload.operators.dimension import Dimension
from starload.plans.car_sales import CAR_SALES, DEALER, read_gold, read_landing
from starload.plans.loading import load_dimension, merge_fact
from starload.plans.warehouse import Warehouse
from starload.runtime import materialize
from starload.streaming.replay import MAX_ROWS, replay
from starload.streaming.sinks import into_store

# Rows can arrive out of order in a stream, so the gold tables must store their recency columns.
STREAMED_SALES = replace(CAR_SALES, stores_recency=True)


def upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> DataStreamWriter:
    """Upsert one dimension from each micro-batch."""
    members_df = silver.select(*dimension.columns, *warehouse.star.recency)
    process_batch = partial(load_dimension, warehouse.gold, warehouse.star, dimension)
    return into_store(members_df, warehouse.gold, process_batch, name=dimension.table)


def stream_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Upsert the dealer dimension from a stream; an older name never overwrites a newer one.

    To enforce this, each row stores the batch number and arrival time of its name. Returns the
    full dimension; `prior_key` is null for members inserted by the stream.
    """
    warehouse = Warehouse.at(spark, STREAMED_SALES, out_dir)
    existing = read_gold(spark, data_dir)
    warehouse.adopt(existing, [DEALER.table])
    dealers_df = read_landing(spark, data_dir).select(
        *DEALER.columns, *STREAMED_SALES.recency
    )
    job = partial(upsert_dimension, warehouse, DEALER)
    replay(
        dealers_df, "landed_at", f"{warehouse.gold.root}/_dealer_names", job, max_rows
    )
    return with_prior_keys(
        warehouse.gold.table(DEALER.table), existing.members(DEALER), DEALER
    )


def load_star(warehouse: Warehouse, landing: DataFrame) -> DataStreamWriter:
    """Upsert each micro-batch into the dimensions, then the fact table, and publish atomically."""
    star = warehouse.star

    def process_batch(batch_df: DataFrame) -> None:
        silver = materialize(batch_df, warehouse.spark)
        warehouse.load_dimensions(silver)
        merge_fact(warehouse.gold, warehouse.tables(), silver, mostly_new=True)

    projected_df = star.silver(landing).select(*star.flat_columns, *star.recency)
    return into_store(projected_df, warehouse.gold, process_batch)


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Run the whole warehouse load as a stream.

    The result is independent of arrival order, so sales are replayed in storage order without
    sorting. Returns the latest version of each sale, denormalized with the stored dimensions.
    """
    warehouse = Warehouse.at(spark, STREAMED_SALES, out_dir)
    landing = read_landing(spark, data_dir)
    job = partial(load_star, warehouse)
    replay(landing, "landed_at", warehouse.gold.root, job, max_rows)
    return warehouse.registered_tables().flat()
