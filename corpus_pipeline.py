"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the shared folder, so a failure never recomputes an earlier
stage. All stages except the last preserve their input columns. Nulls, duplicate rows and similar
edge cases are handled as documented by each stage's operator; empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    drop_common_lines,
    drop_near_duplicates,
    filter_by_rules,
    mix_sources,
    pack_documents,
)
from starload.llm.jobs import TRAINING_MIX, read_documents, training_vocabulary
from starload.runtime import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with no text."""
    return filter_by_rules(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update `n_chars`. No rows are dropped."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Empty texts are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, preserving ids and dropping empty texts."""
    return mix_sources(docs, **TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each chunk with its token ids and position."""
    return pack_documents(docs, training_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir` and return the packed chunks."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
