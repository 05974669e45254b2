"""Pseudonymize personal data (PII) with surrogates that are consistent across the corpus.

Mentions are deduplicated into entities, so a frequent entity is processed only once. Each gets a
candidate surrogate derived from a secret key. Joins then reject candidates that collide with a real
value in the corpus or with another entity's surrogate, and the affected entities are retried.
"""

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starload.llm.batches import Batches, map_batches, map_texts
from starload.llm.entities import canonicalize, find_mentions
from starload.llm.lookalikes import lay_out, generate_surrogate
from starload.llm.rows import (
    ROW_KEY,
    join_decisions,
    select_with_row_key,
    unwrap_documents,
)
from starload.operators.frames import union_all
from starload.operators.joins import lookup
from starload.runtime import materialize, materialize_result

_ENTITY_KEY = ["kind", "value"]

# `gap_start` and `gap_bytes` give the byte range between a mention and the previous one.
_MENTION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(ROW_KEY, pa.int64()),
        **dict.fromkeys(
            ["start", "end", "gap_start", "gap_bytes", "end_byte"], pa.int32()
        ),
        **dict.fromkeys([*_ENTITY_KEY, "written"], pa.string()),
    }
)


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace names, email and network addresses, phone and account numbers, and secrets.

    All mentions of an entity map to one surrogate, regardless of spacing, case or document, and it
    is formatted to match each mention. Distinct entities get distinct surrogates, and none equals a
    value detected in the corpus. A surrogate is determined by `key` and the entity, unless a
    collision forces a retry. If no key is given, one is derived from the full set of entities; this
    is deterministic, but only as secret as the entities themselves.

    Returns every row of `docs` with updated `text` and an `entities` column that lists each
    mention's `start` and `end` (code point offsets in the original text), `kind` and `surrogate`.
    An existing `entities` column is overwritten; all others are preserved. The tables mapping real
    values to surrogates are deleted before returning.

    Text with no mentions, including null or empty text, is unchanged and has no entities. Duplicate
    rows and rows with a null id are processed normally.
    """
    edits = materialize_result(
        docs.sparkSession, partial(_build_replacements, docs, key)
    )
    text = F.col("doc.text").cast("string")

    # Slice by bytes so the cost does not grow with the offset in long texts.
    def apply_edits(content: Column) -> Column:
        def prepend_gap(edit: Column) -> Column:
            gap = F.substr(content, edit["gap_start"] + 1, edit["gap_bytes"])
            return F.concat(gap.cast("string"), edit["surrogate"])

        suffix = F.substr(content, F.element_at("edits", -1)["end_byte"] + 1).cast(
            "string"
        )
        return F.concat_ws("", F.transform("edits", prepend_gap), suffix)

    def to_entity(edit: Column) -> Column:
        return F.struct(
            *(edit[name].alias(name) for name in ("start", "end", "kind", "surrogate"))
        )

    rewritten_text = F.transform(F.array(text.cast("binary")), apply_edits)[0]
    return unwrap_documents(
        join_decisions(docs, edits, "text"),
        text=F.when(F.col("edits").isNull(), text).otherwise(rewritten_text),
        entities=F.coalesce(F.transform("edits", to_entity), F.array()),
    )


def _build_replacements(docs: DataFrame, key: bytes | None) -> DataFrame:
    """Return the spans and surrogates for each row with mentions, sorted by position."""
    texts = select_with_row_key(docs, "text")
    mentions = materialize(
        map_texts(texts, _detect_mentions, from_arrow_schema(_MENTION_SCHEMA))
    )
    entities = materialize(mentions.select(*_ENTITY_KEY).distinct())
    surrogates = assign_surrogates(entities, key or _derive_key(entities))
    replacements = lookup(mentions, surrogates, _ENTITY_KEY, "inner")
    edit = F.struct(
        "start", "end", "kind", "surrogate", "gap_start", "gap_bytes", "end_byte"
    )
    return (
        map_batches(replacements, _format_surrogates, replacements.schema)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a collision-free `surrogate` to each (`kind`, `value`) pair.

    `entities` should be materialized and distinct. If several entities generate the same candidate,
    it is assigned to the one that sorts first.
    """
    reserved = [entities.select("value").toDF("surrogate")]
    pending = entities
    assignments = []
    for attempt in count():
        candidates = materialize(
            map_batches(
                pending,
                partial(_generate_candidates, key, attempt),
                "kind string, value string, surrogate string",
            )
        )
        first_entity = F.min(F.struct(*_ENTITY_KEY)).alias("by")
        deduped = materialize(candidates.groupBy("surrogate").agg(first_entity))
        collisions = lookup(
            union_all(reserved), deduped.select("surrogate"), ["surrogate"], "semi"
        )
        accepted = materialize(
            deduped.join(collisions, "surrogate", "anti").select("by.*", "surrogate")
        )
        assignments.append(accepted)
        reserved.append(accepted.select("surrogate"))
        if accepted.count() == candidates.count():
            break
        pending = candidates.join(accepted, _ENTITY_KEY, "anti").select(*_ENTITY_KEY)
    return union_all(assignments)


def _derive_key(entities: DataFrame) -> bytes:
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), *_ENTITY_KEY)) for seed in range(4))
    return repr(tuple(entities.agg(*digests).first())).encode()


def _detect_mentions(docs: pa.RecordBatch) -> pa.RecordBatch:
    records = []
    for row, text, mentions in find_mentions(docs["text"]):
        row_key = [docs[name][row].as_py() for name in ROW_KEY]
        prev_end = end_byte = 0
        for start, end, kind in mentions:
            raw_value = text[start:end]
            gap = (end_byte, len(text[prev_end:start].encode()))
            prev_end = end
            end_byte = sum(gap) + len(raw_value.encode())
            entity = kind, canonicalize(kind, raw_value)
            records.append((*row_key, start, end, *gap, end_byte, *entity, raw_value))
    return pa.RecordBatch.from_struct_array(
        pa.array(records, pa.struct(_MENTION_SCHEMA))
    )


def _generate_candidates(key: bytes, attempt: int, batches: Batches) -> Batches:
    for batch in batches:
        candidates = [
            generate_surrogate(key, row["kind"], row["value"], attempt)
            for row in batch.to_pylist()
        ]
        yield batch.append_column("surrogate", pa.array(candidates, pa.string()))


def _format_surrogates(batches: Batches) -> Batches:
    for batch in batches:
        formatted = map(
            lay_out,
            *(batch[name].to_pylist() for name in ("kind", "written", "surrogate"))
        )
        surrogates = pa.array(formatted, pa.string())
        yield batch.drop_columns("surrogate").append_column("surrogate", surrogates)
