"""Detect duplicate dealer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.functions.text import ascii_lower, has_text, normalize_text
from starload.operators.components import connected_components
from starload.operators.joins import lookup, with_group_aggregates
from starload.operators.near_texts import find_similar_pairs
from starload.plans.car_sales import DEALER, read_gold, read_landing
from starload.runtime import materialize


def near_duplicate_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealer pairs with different IDs and names within edit distance 2, ignoring ASCII case.

    Matching runs on distinct names and finds every pair. Each row is then joined to matching names,
    to their other IDs, and finally to those IDs' rows, so rows with the same ID are never paired.
    """
    dealers_df = (
        read_gold(spark, data_dir)
        .members(DEALER)
        .filter(has_text("dealer_id") & has_text("dealer_name"))
        .select(ascii_lower("dealer_name").alias("name"), DEALER.key, "dealer_id")
    )
    exact_matches_df = (
        dealers_df.groupBy("name")
        .agg((F.min("dealer_id") != F.max("dealer_id")).alias("shared"))
        .filter("shared")
        .select(F.col("name").alias("text_a"), F.col("name").alias("text_b"))
        .withColumn("distance", F.lit(0))
    )
    name_pairs_df = materialize(
        find_similar_pairs(dealers_df, "name").unionByName(exact_matches_df)
    )
    left_df = dealers_df.toDF("text_a", "a", "id_a")
    right_df = dealers_df.toDF("text_b", "b", "id_b")
    id_a, id_b = F.col("id_a"), F.col("id_b")
    name_matches_df = materialize(lookup(left_df, name_pairs_df, ["text_a"], "inner"))
    id_matches_df = lookup(
        right_df.drop("b").distinct(), name_matches_df, ["text_b"], "inner"
    ).filter(F.when(F.col("distance") == 0, id_a < id_b).otherwise(id_a != id_b))
    return lookup(
        right_df, materialize(id_matches_df), ["text_b", "id_b"], "inner"
    ).select(
        F.least("a", "b").alias("key_a"),
        F.greatest("a", "b").alias("key_b"),
        "distance",
    )


def dealer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster dealer IDs that ever shared a name, to track renames and ID changes.

    Name matching ignores ASCII case, whitespace and punctuation.
    """
    dealers_df = read_gold(spark, data_dir).members(DEALER).select(*DEALER.columns)
    names_df = materialize(
        read_landing(spark, data_dir)
        .select(*DEALER.columns)
        .unionByName(dealers_df)
        .filter(has_text("dealer_id"))
        .distinct()
        .select(
            "dealer_id",
            F.nullif(normalize_text("dealer_name"), F.lit("")).alias("name"),
        )
    )
    clusters_df = connected_components(names_df, "dealer_id", "name").withColumnRenamed(
        "root", "master_id"
    )
    return with_group_aggregates(
        clusters_df, ["master_id"], row_count().alias("cluster_size")
    )
