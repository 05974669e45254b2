"""Build document row keys and join operator decisions back to the source rows.

Operators compute decisions on narrow tables without the text. The join key is `doc_id` plus a hash
of the columns a decision depends on, so it matches the right row even with duplicate or null ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.bloom import split_by_bloom_filter
from starload.operators.frames import union_all

# A word is a sequence of any characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

ROW_KEY = ["doc_id", "row_hash"]


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def as_text(name: str) -> Column:
    """Cast a column to string, preserving its name."""
    return F.col(name).cast("string").alias(name)


def select_with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `ROW_KEY` and the given columns, casting the latter to string."""
    return docs.select(doc_id(), _row_hash(columns), *map(as_text, columns))


def wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest each row in a `doc` struct and add the same `ROW_KEY` as `select_with_row_key`.

    Nesting prevents name collisions between the document's columns and any added later.
    """
    return docs.select(F.struct("*").alias("doc"), doc_id(), _row_hash(columns))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join `decisions`, keyed by `select_with_row_key(docs, *columns)`, to the wrapped documents.

    `how` is left, inner or anti. `decisions` should be materialized and, unless `how` is anti, must
    have at most one row per `ROW_KEY`. A Bloom filter lets most unmatched documents skip the
    shuffle, since text accounts for nearly all of a corpus's size.
    """
    candidates, unmatched = split_by_bloom_filter(
        wrap_documents(docs, *columns), decisions, ROW_KEY
    )
    renamed = decisions.withColumnsRenamed(
        {"doc_id": "_doc_id", "row_hash": "_row_hash"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (
        F.col("row_hash") == F.col("_row_hash")
    )
    # Use a sort-merge join: arrays in decisions can far exceed Spark's Parquet-based size estimate.
    joined = candidates.join(renamed.hint("merge"), join_condition, how).drop(
        "_doc_id", "_row_hash"
    )
    return joined if how == "inner" else union_all([joined, unmatched])


def unwrap_documents(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct from `wrap_documents`, adding or replacing the given `columns`."""
    doc = F.col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    return wrapped.select(doc.alias("doc")).select("doc.*")


def _row_hash(columns: tuple[str, ...]) -> Column:
    # xxhash64 skips nulls, so include a null flag for each column.
    null_flags = (F.col(name).isNull() for name in columns)
    return F.xxhash64(*map(as_text, columns), *null_flags).alias("row_hash")
