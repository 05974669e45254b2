"""Entity resolution for dealers: one golden record per business, across all of its dealer ids.

A name match alone is not enough, since unrelated dealers share names. Two ids match if

* any of their accepted names are within edit distance 2, and they share a branch or the ids differ
  only in case, spacing and punctuation; or
* they share an accepted name, sell a similar model mix, and one started after the other stopped (a
  handover). A name that such dealers use concurrently is a placeholder and implies no handover.

Matches are transitive. Each rule produces match keys that the matching ids share, and handover
detection compares an id only with the previous id that used its name.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.functions.text import has_text, normalize_text
from starload.operators.components import connected_components
from starload.operators.frames import mode_by_key, union_all
from starload.operators.joins import lookup, with_group_aggregates
from starload.operators.near_texts import find_similar_pairs
from starload.plans.car_sales import DEALER, read_gold, read_sales
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore

BUSINESSES = "businesses"
CROSSWALK = "crosswalk"

# Handover thresholds: minimum sales per id, minimum cosine similarity between the model mixes, and
# maximum gap in days between the two active periods.
HANDOVER_SALES = 5
HANDOVER_SIMILARITY = 0.6
HANDOVER_DAYS = 366

# Some rows arrive months late, so an id's active period excludes its first and last 10% of rows.
_ACTIVITY_QUANTILES = [0.1, 0.9]


def dealer_golden_record(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve dealer ids into businesses and write one golden record per business.

    A business takes the id with the most sales and that id's latest name. The `crosswalk` table,
    written alongside the records, maps every dealer id to its business.
    """
    sales = read_sales(spark, data_dir).filter(has_text("dealer_id"))
    dealer_dim = (
        read_gold(spark, data_dir).members(DEALER).filter(has_text("dealer_id"))
    )
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/dealers")
    with store.publishing():
        name_variants = materialize(_aggregate_name_variants(sales, dealer_dim))
        components = connected_components(
            materialize(_build_match_keys(name_variants, sales)),
            "dealer_id",
            "evidence",
        )
        profiles = materialize(
            _build_dealer_profiles(name_variants).join(components, "dealer_id")
        )
        golden_records = materialize(_build_golden_records(profiles))
        crosswalk = lookup(
            profiles, golden_records.select("root", "business_id"), ["root"]
        )
        store.write(CROSSWALK, crosswalk.select("dealer_id", "business_id"))
        store.write(BUSINESSES, golden_records.drop("root"))
    return store.read(BUSINESSES)


def _aggregate_name_variants(sales: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    """Aggregate sales per dealer id and name variant, flagging accepted names as `held`.

    A name is accepted if it is in the gold dimension or covers at least half of the id's sales on
    some day. A rename thus counts from its first day at any dealer size, while a stray typo does not.
    """
    sources = [
        sales,
        dealer_dim.select(*DEALER.columns, F.lit(True).alias("registered")),
    ]
    daily = (
        union_all(sources)
        .groupBy(*DEALER.columns, _landed_day())
        .agg(
            F.count("landed_at").alias("sale_rows"),
            total("revenue").alias("revenue"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            (F.count("registered") > 0).alias("registered"),
        )
    )
    normalized_name = F.nullif(normalize_text("dealer_name"), F.lit(""))
    is_accepted = F.col("registered") | (2 * F.col("sale_rows") >= F.col("day_rows"))
    return (
        with_group_aggregates(
            daily, ["dealer_id", "day"], F.sum("sale_rows").alias("day_rows")
        )
        .groupBy(*DEALER.columns, normalized_name.alias("name"))
        .agg(
            *_activity_aggregates(),
            F.max(is_accepted & normalized_name.isNotNull()).alias("held"),
            F.max(F.when(is_accepted, F.col("last_landed_at"))).alias("held_until"),
        )
    )


def _landed_day() -> Column:
    return F.unix_date(F.col("landed_at").cast("date")).alias("day")


def _build_match_keys(name_variants: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the keys that link ids of one business, plus a null key per id to keep unmatched ids."""
    names = name_variants.filter("held").select("dealer_id", "name").distinct()
    # For each pair of similar names, ids with the name that sorts last also get the other name.
    name_pairs = materialize(
        find_similar_pairs(names, "name").select(
            "text_a", F.col("text_b").alias("name")
        )
    )
    aliases = lookup(names, name_pairs, ["name"], "inner").select("dealer_id", "text_a")
    similar_names = materialize(names.union(aliases))

    branches = (
        sales.filter(has_text("branch_id")).select("dealer_id", "branch_id").distinct()
    )
    named_branches = lookup(
        branches, similar_names, ["dealer_id"], "inner", probe=sales
    )

    def select_match_keys(df: DataFrame, kind: str, match_value: Column) -> DataFrame:
        key = F.struct(F.lit(kind).alias("kind"), "name", match_value.alias("shared"))
        return df.select("dealer_id", key.alias("evidence"))

    return union_all(
        [
            select_match_keys(named_branches, "branch", F.col("branch_id")),
            select_match_keys(similar_names, "id", normalize_text("dealer_id")),
            select_match_keys(
                _find_handovers(names, sales), "handover", F.col("successor")
            ),
            name_variants.select("dealer_id"),
        ]
    )


def _find_handovers(names: DataFrame, sales: DataFrame) -> DataFrame:
    """Return two rows per handover, one for each id, keyed by `name` and `successor`."""
    model_counts = materialize(
        sales.dropna(subset="model_id")
        .groupBy("dealer_id", "model_id", "model_category")
        .count()
    )
    active_periods = (
        sales.groupBy("dealer_id")
        .agg(
            F.percentile(_landed_day(), _ACTIVITY_QUANTILES).alias("bulk"),
            row_count().alias("sales"),
        )
        .filter(F.col("sales") >= HANDOVER_SALES)
        .select(
            "dealer_id",
            F.col("bulk")[0].alias("began"),
            F.col("bulk")[1].alias("ended"),
        )
        .join(
            mode_by_key(model_counts, "dealer_id", "model_category", "count"),
            "dealer_id",
        )
    )
    candidate_pairs = materialize(
        _find_successive_ids(materialize(names.join(active_periods, "dealer_id")))
    )
    pair_members = candidate_pairs.withColumn(
        "dealer_id", F.explode(F.array("predecessor", "successor"))
    )
    is_successor = F.col("dealer_id") == F.col("successor")
    old = F.col("old")
    new = F.col("new")
    return (
        pair_members.join(model_counts, "dealer_id")
        .groupBy(*candidate_pairs.columns, "model_id")
        .agg(
            total(F.when(~is_successor, F.col("count"))).cast("double").alias("old"),
            total(F.when(is_successor, F.col("count"))).cast("double").alias("new"),
        )
        .groupBy(*candidate_pairs.columns)
        .agg(
            (F.sum(old * new) / F.sqrt(F.sum(old * old) * F.sum(new * new))).alias(
                "cosine"
            )
        )
        .filter(F.col("cosine") >= HANDOVER_SIMILARITY)
        .withColumn("dealer_id", F.explode(F.array("predecessor", "successor")))
    )


def _find_successive_ids(active_periods: DataFrame) -> DataFrame:
    """Pair consecutive ids in each (name, main category) group that has no overlapping periods.

    Disjoint periods must fit in the group's date range, so larger groups are pruned before sorting.
    """
    group_keys = ["name", "model_category"]
    start_day = F.col("began")
    end_day = F.col("ended")
    # Deduplicate variants of one id: their periods overlap, and other match keys link them.
    longest_period = F.max(
        F.struct((end_day - start_day).alias("span"), "dealer_id", start_day, end_day)
    )
    active_periods = materialize(
        active_periods.groupBy(*group_keys, normalize_text("dealer_id"))
        .agg(longest_period.alias("holder"))
        .select(*group_keys, "holder.*")
    )
    fits_range = F.sum(F.col("span") + 1) <= F.max(end_day) - F.min(start_day) + 1
    candidate_groups = (
        active_periods.groupBy(*group_keys)
        .agg((fits_range & (row_count() > 1)).alias("fit"))
        .filter("fit")
    )
    window = Window.partitionBy(*group_keys).orderBy(start_day, "dealer_id")
    gap_days = start_day - F.max(end_day).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup(active_periods, materialize(candidate_groups), group_keys, "semi")
        .withColumns(
            {"predecessor": F.lag("dealer_id").over(window), "pause": gap_days}
        )
        .withColumn("least_pause", F.min("pause").over(Window.partitionBy(*group_keys)))
        .filter((F.col("least_pause") > 0) & (F.col("pause") <= HANDOVER_DAYS))
        .select("name", "predecessor", F.col("dealer_id").alias("successor"))
    )


def _activity_aggregates() -> list[Column]:
    return [
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("revenue").alias("revenue"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.max("registered").alias("registered"),
    ]


def _build_dealer_profiles(name_variants: DataFrame) -> DataFrame:
    """Return each id's activity and latest accepted name. A single sale is not enough to rename it."""
    is_confirmed = F.col("held") & ((F.col("sale_rows") > 1) | F.col("registered"))
    name_priority = F.struct(
        is_confirmed, "held", "held_until", "sale_rows", "dealer_name"
    )
    best_name = F.max(F.when(has_text("dealer_name"), name_priority))["dealer_name"]
    return name_variants.groupBy("dealer_id").agg(
        best_name.alias("dealer_name"), *_activity_aggregates()
    )


def _build_golden_records(profiles: DataFrame) -> DataFrame:
    sort_key = F.struct((-F.col("sale_rows")).alias("idleness"), *DEALER.columns)
    name_sort_key = F.when(F.col("dealer_name").isNotNull(), sort_key)
    return profiles.groupBy("root").agg(
        F.min(sort_key)["dealer_id"].alias("business_id"),
        F.min(name_sort_key)["dealer_name"].alias("business_name"),
        row_count().alias("dealer_ids"),
        *_activity_aggregates(),
    )
