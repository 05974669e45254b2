"""Mix sources to target weights, using full epochs plus a quality-weighted sample for the remainder.

See Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): sorting by an
exponential key divided by the weight yields a weighted sample without replacement.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, row_hash, hash_to_uniform
from starload.llm.rows import (
    ROW_KEY,
    WORD,
    select_with_row_key,
    unwrap_documents,
    wrap_documents,
)
from starload.operators.joins import lookup
from starload.operators.ordering import (
    Running,
    with_row_number,
    with_running_aggregates,
)
from starload.runtime import materialize, materialize_result

# Adds a `weight` column to a DataFrame with one row per `source` and a `source_size` column.
Weighting = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-6

_SAMPLING_ORDER = ["key", *ROW_KEY]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name, using `default` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source") == name, weight) for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights by cycling through `pattern`, with sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        index = ((F.col("rank") - 1) % len(pattern)).cast("int")
        weight = F.get(F.lit([float(value) for value in pattern]), index)
        ranked = with_row_number(flagged, "rank", ["unnamed", "source"])
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def prose_quality(text: Column) -> Column:
    """Score 1 for only letters and whitespace, decaying steeply with the share of other characters."""
    n_other_chars = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]"))
    return F.pow(1 - F.try_divide(n_other_chars, F.length(text)), 8)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Callable[[Column], Column] = prose_quality,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (`doc_id`, `text`, `source`) the mix includes.

    A total of `budget` times the corpus word count is allocated to the sources by weight. Each
    target is capped at `max_epochs` times the source size; the excess is redistributed, or left
    unused if no source has capacity. A source first contributes as many full epochs as fit. For the
    remainder, documents are sampled by `quality`, a function of the text, while doing so brings the
    source closer to its target. It therefore ends within half a document of the target, and no text
    is truncated. Sampling is deterministic given the rows and `seed`.

    Returns one row per row of `docs`: `ROW_KEY`, `source`, `size` in words, the sampling `key`,
    `source_size`, `target`, `copies`, and `taken` (the total words across all copies).

    A text that is null or has no words gets zero copies. A null source is treated as its own
    source. Rows with the same id, text and source are all counted and sampled as a unit. A null or
    non-positive quality gets the minimum sampling weight. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = select_with_row_key(docs, "text", "source").select(
        *ROW_KEY,
        "source",
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        _exponential_key(quality(text), seed).alias("key"),
    )
    return materialize_result(
        docs.sparkSession,
        partial(_build_sampling_plan, sized, weighting, budget, max_epochs),
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    quality: Callable[[Column], Column] = prose_quality,
    seed: int = 0,
    **options: float,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, replicated per `plan_mix` with the same arguments.

    Each source's sample is a prefix of its sampling order, so the last sampled document is a cutoff
    that determines all copy counts. Each document's key is recomputed and compared with the cutoff,
    so `quality` must be deterministic. No text is shuffled if one row per source can be broadcast.
    """
    plan = plan_mix(docs, weighting, quality=quality, seed=seed, **options)
    sort_key = F.struct(*_SAMPLING_ORDER)
    cutoff = F.max(F.struct("copies", sort_key.alias("place"))).alias("last")
    source_cutoffs = materialize(
        plan.filter(F.col("copies") > 0).groupBy("source").agg(cutoff)
    )

    text, source = (F.col("doc")[name].cast("string") for name in ("text", "source"))
    keyed = (
        wrap_documents(docs, "text", "source")
        .filter(text.rlike(WORD))
        .withColumns({"source": source, "key": _exponential_key(quality(text), seed)})
    )
    copies = F.col("last.copies").cast("int") - (sort_key > F.col("last.place")).cast(
        "int"
    )
    with_cutoffs = lookup(
        keyed, source_cutoffs, ["source"], "inner", null_safe=True, probe=plan
    )
    return unwrap_documents(
        with_cutoffs.select("doc", F.explode(F.array_repeat(F.lit(0), copies)))
    )


def _exponential_key(quality: Column, seed: int) -> Column:
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return -F.log(hash_to_uniform(row_hash(ROW_KEY, seed))) / weight


def _build_sampling_plan(
    sized: DataFrame, weighting: Weighting, budget: float, max_epochs: float
) -> DataFrame:
    sampling_units = materialize(
        sized.groupBy(*sized.columns)
        .agg(row_count().alias("rows"))
        .withColumn("words", F.col("size") * F.col("rows"))
    )
    sources = sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(weighting(materialize(sources)), budget, max_epochs)
    running_totals = with_running_aggregates(
        sampling_units,
        ["source"],
        _SAMPLING_ORDER,
        before={"earlier": Running.total(F.col("words"))},
    )
    epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("earlier") + F.col("words") / 2 <= remainder
    copies = F.when(F.col("size") > 0, epochs + is_sampled.cast("int")).otherwise(0)
    return (
        lookup(
            running_totals, targets, ["source"], null_safe=True, probe=sampling_units
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            *ROW_KEY,
            "source",
            "size",
            "key",
            "source_size",
            "target",
            copies.alias("copies"),
        )
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget as a `target` per source, based on its `source_size` and `weight`.

    The words per unit of weight are increased until no additional source reaches its cap. Only
    aggregates are collected to the driver, so this scales to any number of sources.
    """
    sources = materialize(sources)
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_epochs)
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * rate > cap
        total_size, n_capped, capped_words, uncapped_weight, min_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.min(F.coalesce(weight, F.lit(-1))),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("every source needs a weight of zero or more")
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(weight * rate, cap).alias("target")
            return sources.select("source", "source_size", target)
        rate = max(rate, (budget * total_size - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped
