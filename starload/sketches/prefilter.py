"""Bloom filter check for incoming sales that are definitely new, without a fact table lookup."""

from pyspark.sql import DataFrame, SparkSession

from starload.functions.numbers import row_count
from starload.operators.bloom import probe_filter, required_blocks, build_filter
from starload.plans.car_sales import SALE_KEYS, read_gold, read_landing
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore

FACT_FILTER = "fact_filter"

_BLOCKS = "fact_filter_blocks"


def write_fact_bloom_filter(store: TableStore, facts: DataFrame) -> None:
    """Write a Bloom filter of the fact table's composite keys: 12 bits per key instead of 256."""
    num_blocks = required_blocks(facts.count())
    with store.publishing():
        store.write(FACT_FILTER, build_filter(facts, SALE_KEYS, num_blocks))
        store.marks[_BLOCKS] = num_blocks


def approx_merge_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag incoming composite keys that may exist in the fact table; the rest can skip the merge.

    Keys are checked against a stored Bloom filter, which has no false negatives and a false
    positive rate of about 0.5%.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/sketches")
    gold = read_gold(spark, data_dir)
    write_fact_bloom_filter(store, gold.facts())
    incoming = materialize(
        gold.with_keys(read_landing(spark, data_dir))
        .groupBy(*SALE_KEYS)
        .agg(row_count().alias("row_count"))
    )
    bloom_filter = store.read(FACT_FILTER)
    return probe_filter(
        incoming, SALE_KEYS, bloom_filter, store.marks[_BLOCKS], "maybe_present"
    )
