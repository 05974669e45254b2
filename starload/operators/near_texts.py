"""Fuzzy matching: find all string pairs within edit distance 2 without a cross join.

Each string gets signatures such that any two strings within two edits share at least one. Only
those candidate pairs are compared. Signatures retain nearly all of a string, so a common word such
as "Motors" does not by itself produce candidates.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.frames import estimate_task_count
from starload.operators.joins import lookup
from starload.runtime import materialize

MAX_EDITS = 2

# Each string explodes into hundreds of rows, so even a small batch justifies its own task.
_TEXTS_PER_TASK = 200

_TEXTS_PER_BLOCK = 256

# Up to this length, a string's signatures are all its variants with at most two characters deleted.
_SHORT_TEXT_LENGTH = 64

# That is quadratic in the length, so longer strings have whole character classes deleted instead.
# An edit involves at most two characters, so four classes cover any two edits.
_CHARACTER_CLASSES = 12
_DELETED_CLASS_MASKS = [
    sum(1 << class_id for class_id in class_ids)
    for class_ids in combinations(range(_CHARACTER_CLASSES), 2 * MAX_EDITS)
]


def find_similar_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all pairs `text_a` < `text_b` in `text_col` whose Levenshtein `distance` is 1 or 2."""
    text = F.col("text")
    num_partitions = estimate_task_count(df, _TEXTS_PER_TASK)
    repartitioned = (
        df.select(F.col(text_col).alias("text"))
        .dropna()
        .repartition(num_partitions, text)
    )
    unique_texts = materialize(
        repartitioned.distinct().select(F.xxhash64(text).alias("id"), text)
    )

    short_signatures = _character_deletion_signatures(
        unique_texts.filter(F.length(text) <= _SHORT_TEXT_LENGTH)
    )
    long_signatures = _class_deletion_signatures(
        unique_texts.filter(F.length(text) > _SHORT_TEXT_LENGTH - MAX_EDITS)
    )
    candidates = materialize(
        _candidate_pairs(materialize(short_signatures.unionByName(long_signatures)))
    )
    pairs = lookup(candidates, unique_texts.toDF("id_a", "a"), ["id_a"], "inner")
    pairs = lookup(
        pairs, unique_texts.toDF("id_b", "b"), ["id_b"], "inner", probe=candidates
    )
    return pairs.select(
        F.least("a", "b").alias("text_a"),
        F.greatest("a", "b").alias("text_b"),
        F.levenshtein("a", "b", MAX_EDITS).alias("distance"),
    ).filter(F.col("distance") > 0)


def _candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return the distinct pairs `id_a` < `id_b` that share a signature.

    Most signatures belong to a single string and are filtered out first. Strings with a frequent
    signature are split into blocks, so each pair of blocks can be joined in a separate task.
    """
    shared_signatures = materialize(
        signatures.groupBy("signature")
        .agg(
            (F.min("id") < F.max("id")).alias("is_shared"),
            F.ceil(row_count() / _TEXTS_PER_BLOCK).cast("int").alias("blocks"),
        )
        .filter("is_shared")
    )
    matched = materialize(lookup(signatures, shared_signatures, ["signature"], "inner"))
    block_id = F.pmod(F.hash("id"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = matched.select("signature", "id", block_id, all_block_ids).toDF(
        "signature", "id_a", "row", "column"
    )
    right = left.toDF("signature", "id_b", "column", "row")
    return (
        left.join(right.hint("merge"), ["signature", "row", "column"])
        .filter(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )


def _character_deletion_signatures(df: DataFrame) -> DataFrame:
    """Build signatures by deleting one character, then an earlier one. Position 0 deletes nothing.

    Deleting any character in a run of repeats gives the same result, so only the last is needed.
    """

    def char_at(pos: Column) -> Column:
        return F.substr("text", pos, F.lit(1))

    def delete_char_at(pos: Column) -> Column:
        return F.when(pos == 0, F.col("text")).otherwise(
            F.overlay("text", F.lit(""), pos, 1)
        )

    later_pos = F.col("later")
    earlier_pos = F.col("earlier")
    return (
        df.withColumn("later", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .filter((later_pos == 0) | (char_at(later_pos) != char_at(later_pos + 1)))
        .withColumn("text", delete_char_at(later_pos))
        .withColumn(
            "earlier",
            F.explode(F.sequence(F.lit(0), F.greatest(later_pos - 1, F.lit(0)))),
        )
        .select("id", F.xxhash64(delete_char_at(earlier_pos)).alias("signature"))
    )


def _class_deletion_signatures(df: DataFrame) -> DataFrame:
    def is_retained(char: Column) -> Column:
        return F.bit_get("deleted", F.ascii(char) % _CHARACTER_CLASSES) == 0

    masks = F.expr(f"array({', '.join(map(str, _DELETED_CLASS_MASKS))})")
    return (
        df.withColumn("characters", F.split("text", ""))
        .withColumn("deleted", F.explode(masks))
        .select(
            "id",
            F.xxhash64("deleted", F.filter("characters", is_retained)).alias(
                "signature"
            ),
        )
    )
