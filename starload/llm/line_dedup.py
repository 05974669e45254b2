"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import map_texts
from starload.llm.rows import (
    ROW_KEY,
    join_decisions,
    select_with_row_key,
    unwrap_documents,
)
from starload.operators.frames import find_column
from starload.operators.joins import lookup
from starload.runtime import materialize, materialize_result

# The two halves of a line's 128-bit hash.
_LINE_KEY = ["key_high", "key_low"]
_LINE_SCHEMA = (
    "doc_id bigint, row_hash bigint, position int, key_high bigint, key_low bigint"
)


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the highest-`doc_id` document containing it.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    ASCII letters. A normalized line is common if it has at least `min_chars` code points and occurs
    in at least `min_documents` documents. Finding common lines shuffles only hashes and positions;
    the texts are shuffled once, to join with the positions to drop.

    Returns every row of `docs` with `text` rebuilt from the remaining lines, plus `n_lines` (the
    original line count) and `n_dropped`. Existing columns with those names are overwritten, and all
    others are preserved.

    A null or empty text counts as one empty line and is left unchanged. A text whose lines are all
    dropped becomes empty. Rows that share an id count as one document, as do all rows with a null
    id, which sorts below every other id.
    """
    return unwrap_documents(
        _rebuild_documents(docs, min_chars, min_documents),
        text=F.col("rebuilt"),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.coalesce(F.array_size("positions"), F.lit(0)).cast("bigint"),
    )


def drop_common_lines(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, but return only the input columns.

    If `docs` has an `n_chars` column, it is recomputed for texts that change.
    """
    updates = {"text": F.col("rebuilt")}
    if col_name := find_column(docs, "n_chars"):
        length = F.length("rebuilt").cast(docs.schema[col_name].dataType)
        updates[col_name] = F.when(
            F.col("positions").isNull(), F.col("doc")[col_name]
        ).otherwise(length)
    return unwrap_documents(
        _rebuild_documents(docs, min_chars, min_documents), **updates
    )


def _rebuild_documents(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return each `doc` with its `lines`, the `positions` to drop and the `rebuilt` text."""
    dropped_positions_df = materialize_result(
        docs.sparkSession, partial(_dropped_positions, docs, min_chars, min_documents)
    )
    text = F.col("doc.text").cast("string")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    rebuilt_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    return (
        join_decisions(docs, dropped_positions_df, "text")
        .withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))
        .withColumn(
            "rebuilt", F.when(F.col("positions").isNull(), text).otherwise(rebuilt_text)
        )
    )


def _dropped_positions(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the `positions` of the lines to drop for each affected row."""
    lines_df = materialize(
        map_texts(
            select_with_row_key(docs, "text"),
            partial(_hash_lines, min_chars),
            _LINE_SCHEMA,
        )
    )
    doc_key = F.struct("doc_id")
    common_lines_df = materialize(
        lines_df.groupBy(*_LINE_KEY)
        .agg(
            F.count_distinct(doc_key).alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        lookup(lines_df, common_lines_df, _LINE_KEY, "inner")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )


def _hash_lines(min_chars: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Hash each normalized line of at least `min_chars` code points, returning one row per line."""
    lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    line_indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
    doc_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
    line_bytes = (
        normalized.take(line_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hash_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, line_bytes)), np.int64
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices) for name in ROW_KEY},
            "position": (line_indices - lines.offsets.to_numpy()[doc_indices]).astype(
                np.int32
            ),
            "key_high": hash_halves[0::2],
            "key_low": hash_halves[1::2],
        }
    )
