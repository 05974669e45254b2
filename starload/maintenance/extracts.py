"""Star schema extracts: a sampled test warehouse and a denormalized table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension
from starload.operators.frames import repartition_for_write
from starload.operators.sampling import stratified_sample
from starload.plans.car_sales import CAR_SALES, DATE, MODEL, read_gold
from starload.plans.loading import write_fact
from starload.plans.warehouse import Warehouse
from starload.runtime import parallel_map, resolve_output_folder
from starload.sources.store import TableStore

FLAT_SALES = "flat_sales"

_CALENDAR = ("full_date", "day_of_week")


def star_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Build a test warehouse from a reproducible, stratified fact sample that covers every model.

    Writes to `out_dir/sample`, filtering each dimension to the members the sample references.
    """
    source = read_gold(spark, data_dir)
    sample = Warehouse.at(
        spark, CAR_SALES, f"{resolve_output_folder(spark, out_dir)}/sample"
    )

    def write_dimension_subset(dimension: Dimension) -> None:
        referenced_keys_df = sample.tables().facts().select(dimension.key).distinct()
        dim_df = source.members(dimension).join(
            referenced_keys_df, dimension.key, "semi"
        )
        sample.gold.write(dimension.table, dim_df)

    with sample.gold.publishing():
        write_fact(
            sample.gold,
            source,
            stratified_sample(source.facts(), MODEL.key, fraction, seed),
        )
        parallel_map(spark, write_dimension_subset, CAR_SALES.dimensions)
    return sample.registered_tables().facts()


def star_flat_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized reporting table, partitioned by year.

    Fact rows with unmatched keys are kept with null attributes, so totals match the fact table.
    """
    columns = {dimension: dimension.columns for dimension in CAR_SALES.dimensions}
    columns[DATE] += _CALENDAR
    flat_df = read_gold(spark, data_dir).joined(columns)
    flat_df = flat_df.select(
        *CAR_SALES.flat_columns, *_CALENDAR, F.year("full_date").alias("sale_year")
    )
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/exports")
    store.write(FLAT_SALES, repartition_for_write(flat_df, "sale_year"), "sale_year")
    return store.read(FLAT_SALES)
