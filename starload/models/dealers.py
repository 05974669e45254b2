"""Dealer similarity, segmentation and car model recommendations, based on sales mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import epoch_seconds
from starload.functions.numbers import row_count
from starload.operators.frames import mode_by_key
from starload.operators.joins import lookup
from starload.operators.kmeans import k_means
from starload.operators.neighbours import nearest_neighbours
from starload.operators.ordering import with_row_number
from starload.plans.car_sales import highest_batch, read_sales
from starload.runtime import materialize

NUM_PEERS = 5
NUM_SEGMENTS = 5
NUM_RECOMMENDATIONS = 10

# The catalogue changes over time, so a sale's recommendation weight decays with this half-life.
HALF_LIFE_DAYS = 120

_SECONDS_PER_DAY = 86_400


def _dealer_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("dealer_id").isNotNull() & F.col("model_id").isNotNull())


def dealer_peers(
    spark: SparkSession, data_dir: str, orders: int = 6, block_size: int = 512
) -> DataFrame:
    """Find each dealer's five approximate nearest neighbours by model mix, for benchmarking.

    Scores are exact cosine similarities of the sales counts per model, but the search is
    approximate: dealers are sorted in several `orders` and compared within blocks of `block_size`
    in each. Increase either to improve recall at a higher compute cost.
    """
    model_counts = (
        _dealer_sales(read_sales(spark, data_dir))
        .groupBy("dealer_id", "model_id")
        .count()
    )
    peers = nearest_neighbours(
        model_counts.toDF("item", "feature", "weight"), NUM_PEERS, orders, block_size
    )
    return peers.select("item", "neighbour", "rank", "similarity").toDF(
        "dealer_id", "peer_id", "peer_rank", "similarity"
    )


def dealer_segments(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Cluster dealers into five segments with k-means on their sales shares per model category.

    `distance` is the distance from a dealer's share vector to its segment's centroid.
    """
    counts = materialize(
        _dealer_sales(read_sales(spark, data_dir))
        .groupBy("dealer_id", "model_category")
        .agg(row_count().alias("rows"))
    )
    category_index = with_row_number(
        counts.select("model_category").distinct(), "axis", ["model_category"]
    )
    counts_by_index = F.map_from_entries(F.collect_list(F.struct("axis", "rows")))
    shares = F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.lit(category_index.count())),
        lambda index: F.coalesce(F.col("rows_by_axis")[index], F.lit(0))
        / F.col("row_count"),
    )
    profiles = materialize(
        lookup(counts, category_index, ["model_category"])
        .groupBy("dealer_id")
        .agg(F.sum("rows").alias("row_count"), counts_by_index.alias("rows_by_axis"))
        .select("dealer_id", "row_count", shares.alias("shares"))
    )
    return k_means(profiles, "shares", NUM_SEGMENTS, seed).select(
        "dealer_id", "row_count", F.col("cluster").alias("segment"), "distance"
    )


def recommend_models(sales: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Recommend the `top_k` models each dealer has not sold, ranked by its peers' recent sales.

    Peers are dealers with the same main category. The overall market acts as an extra low-weight
    peer, which breaks ties and provides a fallback when a dealer's peers sell few models.
    """
    landed_seconds = epoch_seconds(F.col("landed_at")).cast("double")
    age_seconds = F.lit(sales.agg(F.max(landed_seconds)).first()[0]) - landed_seconds
    dealer_models = materialize(
        sales.groupBy("dealer_id", "model_id", "model_category").agg(
            row_count().alias("rows"),
            F.sum(F.pow(0.5, age_seconds / (HALF_LIFE_DAYS * _SECONDS_PER_DAY))).alias(
                "recent"
            ),
        )
    )
    # Square-root damping keeps the largest dealer from dominating its peers' recommendations.
    dealer_sizes = dealer_models.groupBy("dealer_id").agg(
        row_count().alias("models"), F.sqrt(F.sum("rows")).alias("damping")
    )
    peer_groups = mode_by_key(
        dealer_models, "dealer_id", "model_category", weight="rows"
    )
    dealers = materialize(
        dealer_sizes.join(peer_groups.toDF("dealer_id", "peers"), "dealer_id")
    )
    demand = materialize(
        lookup(dealer_models, dealers, ["dealer_id"])
        .groupBy("peers", "model_id")
        .agg(F.sum(F.col("recent") / F.col("damping")).alias("demand"))
    )
    market_demand = demand.agg(F.sum("demand")).first()[0] or 1.0
    market_scores = demand.groupBy("model_id").agg(
        (F.sum("demand") / market_demand).alias("score")
    )
    peer_scores = demand.join(market_scores, "model_id").select(
        "peers", "model_id", (F.col("demand") + F.col("score")).alias("score")
    )

    # For a dealer with n models, the best unsold ones are within the first n + top_k ranks, so join
    # only those ranks. The catalogue size bounds the length of each ranking.
    def rank_by_score(*partition_cols: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "model_id")
        )

    rankings = peer_scores.unionByName(market_scores, allowMissingColumns=True)
    rankings = materialize(rankings.withColumn("place", rank_by_score("peers")))
    candidate_ranks = dealers.select(
        "dealer_id",
        F.explode(F.array("peers", F.lit(None))).alias("peers"),
        F.explode(F.sequence(F.lit(1), F.col("models").cast("int") + top_k)).alias(
            "place"
        ),
    )
    candidates = lookup(
        candidate_ranks, rankings, ["peers", "place"], "inner", null_safe=True
    )
    return (
        candidates.select("dealer_id", "model_id", "score")
        .unionByName(
            dealer_models.select("dealer_id", "model_id", "rows"),
            allowMissingColumns=True,
        )
        .repartition("dealer_id")
        .groupBy("dealer_id", "model_id")
        .agg(F.max("score").alias("score"), F.count("rows").alias("sold"))
        .filter(F.col("sold") == 0)
        .select(
            "dealer_id",
            rank_by_score("dealer_id").alias("model_rank"),
            "model_id",
            "score",
        )
        .filter(F.col("model_rank") <= top_k)
    )


def dealer_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten models that each dealer has not sold, training on all but the latest batch.

    That batch is held out so the recommendations can be evaluated against what dealers sold next.
    """
    sales = read_sales(spark, data_dir)
    training = sales.filter(F.col("batch_no") < F.lit(highest_batch(sales)))
    return recommend_models(_dealer_sales(training))
