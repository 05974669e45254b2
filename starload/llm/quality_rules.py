"""Quality rules whose thresholds follow each language and source, in built-in functions only.

Documents are measured once. The measurements go into quantile sketches per language and source,
whose quartiles set fences around what is usual there, and each document is joined to its fences.

A sketch counts values in buckets that grow by a fixed factor (Masson et al., "DDSketch", 2019). It
has about a thousand rows at most, and sketches merge by adding counts, so the thresholds are the
same however the corpus is divided, and those of several crawls can be combined.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.llm.rows import (
    ROW_KEY,
    SPACES,
    WORD,
    join_decisions,
    select_with_row_key,
    unwrap_documents,
)
from starload.operators.joins import lookup
from starload.runtime import materialize

GROUP = ["lang", "source"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = r"[#*$%&|<>]"

# A sketch gives values to within 1%, and takes all below the floor for the floor.
_BUCKET_GROWTH = 1.02
_BUCKET_FLOOR = 1e-4


@dataclass(frozen=True)
class Rule:
    """Rejects the documents whose ratio of two counts is unusual for their language and source.

    Attributes:
        name: What `failed_rules` calls the rule.
        count: The column of `measure` to divide.
        per: The column of `measure` to divide by.
        min_spread: The least distance assumed between the quartiles. Without it, a ratio that is
            zero in most documents would allow nothing else.
        two_sided: Whether a ratio can also be too low.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        """The ratio of a measured document; 0 if there is nothing to divide by."""
        return F.coalesce(F.try_divide(self.count, self.per), F.lit(0.0))


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", min_spread=0.04),
    Rule("capitals", "n_capitals", "word_chars", min_spread=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_word_lines", min_spread=0.17),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.15),
)


def compute_quality_metrics(
    docs: DataFrame, *, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Count what the rules look at, in one pass over the whole texts.

    Returns one row per row of `docs`, with `ROW_KEY`, `lang`, `source` and:

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols`, the characters of `#*$%&|<>`, and `n_capitals`, the upper-case letters;
    - `n_word_lines`, the lines with a word, and `n_dup_lines`, those equal to an earlier one;
    - `n_repeat_words`, the words in any run of three words that occurs twice or more;
    - `base_failed`: there are fewer than `min_words`, or over `max_repeat_percent` are repeats.
    """
    text = F.coalesce("text", F.lit(""))
    word_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = select_with_row_key(docs, "text", *GROUP).withColumns(
        {"words": F.array_remove(F.split(text, SPACES), ""), "lines": word_lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_word_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    counted = split.select(
        *ROW_KEY,
        *GROUP,
        *(value.cast("bigint").alias(name) for name, value in counts.items()),
    )
    n_words = F.col("n_words")
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return counted.withColumn("base_failed", (n_words < min_words) | repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated runs of three. Sorting finds them in n log n for any text."""

    def run_at(start: Column) -> Column:
        return F.xxhash64(*(F.get(words, start + step) for step in range(3)))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(run: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["run"] for step in (-1, 1))
            return run["run"].eqNullSafe(before) | run["run"].eqNullSafe(after)

        return F.filter(ordered, has_twin)["start"]

    def covered(runs: Column) -> Column:
        placed = F.transform(
            runs, lambda run, at: F.struct(run.alias("run"), at.alias("start"))
        )
        starts = _let(F.sort_array(placed), repeated_starts)
        places = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        all_distinct = F.size(F.array_distinct(runs)) == F.size(runs)
        return F.when(all_distinct, 0).otherwise(F.size(F.array_distinct(places)))

    all_runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), run_at)
    return F.when(F.size(words) > 3, _let(all_runs, covered)).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Sketch each rule's ratios per language and source, over the documents that pass the base.

    Returns `lang`, `source`, `rule`, `bucket` and `documents`. The union of such tables is again
    a sketch.
    """

    def entry(rule: Rule) -> Column:
        bucket = F.round(
            F.log(_BUCKET_GROWTH, F.greatest(rule.ratio, F.lit(_BUCKET_FLOOR)))
        )
        return F.struct(
            F.lit(rule.name).alias("rule"), bucket.cast("int").alias("bucket")
        )

    return (
        measured.filter(~F.col("base_failed"))
        .select(*GROUP, F.inline(F.array(*map(entry, rules))))
        .groupBy(*GROUP, "rule", "bucket")
        .agg(row_count().alias("documents"))
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Give each `lang` and `source` its `fences`: per rule, the `low` and `high` ratio that pass.

    They lie `reach` times the distance between the quartiles outside of those, so a clean source
    loses nothing, where a fixed percentile would always cut some. A source with fewer than
    `min_documents` in a language takes the fences of the merged sketches of that language, and a
    language with fewer takes those of the corpus.
    """
    levels = materialize(_fences_by_level(sketches, rules, reach))
    level = F.col("level")
    reliable = F.col("documents") >= min_documents
    of_sources = levels.filter(level == 0).select(
        *GROUP, F.when(reliable, F.col("fences"))
    )
    of_languages = levels.filter((level == 1) & reliable).select("lang", "fences")
    of_corpus = [
        _fence_literals(row.fences.asDict())
        for row in levels.filter(level == 3).limit(1).collect()
    ]
    return lookup(
        of_sources.toDF(*GROUP, "own"), of_languages, ["lang"], null_safe=True
    ).select(*GROUP, F.coalesce("own", "fences", *of_corpus).alias("fences"))


def _fences_by_level(
    sketches: DataFrame, rules: Sequence[Rule], reach: float
) -> DataFrame:
    """The fences of each source (`level` 0), of each language (1) and of the corpus (3)."""
    place = ["rule", "bucket"]
    level = F.grouping("lang") * 2 + F.grouping("source")
    merged = sketches.groupingSets(
        [[*GROUP, *place], ["lang", *place], place], *GROUP, *place
    ).agg(level.alias("level"), F.sum("documents").alias("documents"))
    whole = Window.partitionBy("level", *GROUP, "rule")
    total, so_far = (
        F.sum("documents").over(window) for window in (whole, whole.orderBy("bucket"))
    )

    def fence(rule: Rule) -> Column:
        def quantile(rank: float) -> Column:
            reached = (F.col("rule") == rule.name) & (
                F.col("so_far") >= rank * F.col("total")
            )
            return F.pow(F.lit(_BUCKET_GROWTH), F.min(F.when(reached, F.col("bucket"))))

        lower, upper = quantile(0.25), quantile(0.75)
        margin = reach * F.greatest(upper - lower, F.lit(rule.min_spread))
        low = lower - margin if rule.two_sided else F.lit(-math.inf)
        return F.struct(low.alias("low"), (upper + margin).alias("high")).alias(
            rule.name
        )

    return (
        merged.withColumns({"total": total, "so_far": so_far})
        .groupBy("level", *GROUP)
        .agg(
            F.max("total").alias("documents"),
            F.struct(*map(fence, rules)).alias("fences"),
        )
    )


def _fence_literals(fences: dict) -> Column:
    return F.struct(
        *(
            F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")).alias(name)
            for name, (low, high) in fences.items()
        )
    )


def apply_quality_rules(
    measured: DataFrame, fences: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `failed_rules`, the names of the `thresholds` that a document is beyond, and `kept`.

    A ratio on a fence passes, and so does any ratio of a language and source that has no fences.
    """

    def failure(rule: Rule) -> Column:
        fence = F.col("fences")[rule.name]
        return F.when(
            ~rule.ratio.between(fence["low"], fence["high"]), F.lit(rule.name)
        )

    return (
        lookup(measured, fences, GROUP, null_safe=True)
        .select(
            *measured.columns,
            F.array_compact(F.array(*map(failure, rules))).alias("failed"),
        )
        .withColumnRenamed("failed", "failed_rules")
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **fencing: float
) -> DataFrame:
    """`measure` documents with `doc_id`, `text`, `lang` and `source`, and `judge` them.

    The thresholds come from these same documents; `fencing` goes to `thresholds`. Every row gets a
    row of its own and counts in the sketches, also a repeated one or one without an id. A null
    text has no words and fails. A null language or source is one like any other. Other columns are
    ignored.
    """
    measured = materialize(compute_quality_metrics(docs))
    fences = materialize(compute_thresholds(sketch(measured, rules), rules, **fencing))
    return apply_quality_rules(measured, fences, rules)


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **fencing: float
) -> DataFrame:
    """The rows of `docs` that `apply_rules` keeps, unchanged."""
    rejected = (
        apply_rules(docs, rules, **fencing).filter(~F.col("kept")).select(*ROW_KEY)
    )
    return unwrap_documents(join_decisions(docs, rejected, "text", *GROUP, how="anti"))
