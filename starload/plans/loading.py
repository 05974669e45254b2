"""Load steps for individual gold tables. Each detects whether a load is initial or incremental."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_hash
from starload.operators.bloom import BroadcastBloomFilter
from starload.operators.dimension import (
    Dimension,
    empty_dimension,
    distinct_member_versions,
    upsert_members,
)
from starload.operators.frames import (
    repartition_for_write,
    empty_frame,
    find_column,
    union_all,
)
from starload.operators.increments import checksum
from starload.operators.joins import lookup, is_estimated_broadcastable
from starload.operators.merge import newer_by, upsert
from starload.plans.periods import (
    archive_table,
    record_closure,
    quarantine_closed_period_rows,
)
from starload.plans.star import Star, StarTables
from starload.runtime import run_in_parallel, materialize
from starload.sources.store import TableStore
from starload.sources.versions import partition_predicate, collect_partition_names

_FACT_LAYOUT = "fact_partitioning"
_FIRST_INPUT = "first_input"
_RESERVED_KEYS = "reserved_keys"

# Above this ratio of stored to incoming rows, approximation error dominates the estimated share
# of new rows, so the incoming rows are assumed to be mostly new.
_ESTIMATED_UP_TO = 4

_KEY_HASH = "_key_hash"
_ROW_HASH = "_row_hash"
_IS_STORED = "_is_stored"
_BEFORE = "_before"
_CHANGED = "_changed"

# Keys this high are sentinels. Generated keys never reach them, and could overflow beyond them.
_PLACEHOLDER_KEYS_FROM = 2**62


def reserve_keys(gold: TableStore, star: Star, facts: DataFrame) -> None:
    """Record the maximum surrogate keys in `facts` so that new members do not reuse its keys.

    An externally built fact table may contain orphaned keys that are missing from the dimension.
    A new member assigned such a key would inherit the former member's sales.
    """
    non_sentinel_keys = {
        key: F.when(F.col(key) < _PLACEHOLDER_KEYS_FROM, F.col(key))
        for key in star.keys
    }
    max_keys = (
        facts.agg(
            *(F.max(non_sentinel_keys[key]).alias(key) for key in non_sentinel_keys)
        )
        .first()
        .asDict()
    )
    with gold.publishing():
        gold.marks[_RESERVED_KEYS] = max_keys


def clear_reserved_keys(gold: TableStore) -> None:
    """Clear the keys recorded by `reserve_keys`. Call once the fact table has no orphaned keys."""
    with gold.publishing():
        gold.marks.pop(_RESERVED_KEYS, None)


def get_reserved_key(gold: TableStore, dimension: Dimension) -> int | None:
    """Return the maximum key that `reserve_keys` recorded for the dimension, if any."""
    return gold.marks.get(_RESERVED_KEYS, {}).get(dimension.key)


def with_stored_partitioning(gold: TableStore, star: Star) -> Star:
    """Return `star` with the fact partitioning recorded in `gold`, if there is one."""
    return (
        star.with_layout(gold.marks[_FACT_LAYOUT])
        if _FACT_LAYOUT in gold.marks
        else star
    )


def load_dimension(
    gold: TableStore,
    star: Star,
    dimension: Dimension,
    silver: DataFrame,
    feeds: Mapping[str, DataFrame] | None = None,
) -> None:
    """Upsert the members in `silver` into a dimension table, creating it if needed.

    If the dimension's feed is not in `feeds`, its columns stay unchanged, or null for new members.
    """
    recency_columns = star.recency if dimension.attributes else ()
    if dimension.table in gold:
        members_df = gold.read(dimension.table)
    else:
        members_df = empty_dimension(silver, dimension)
    update_if = None
    if star.stores_recency and recency_columns:
        members_df = _add_missing_columns(members_df, silver, recency_columns)
        update_if = newer_by([*recency_columns, *dimension.attributes])
    merged_df = upsert_members(
        members_df,
        distinct_member_versions(silver, dimension, recency_columns),
        dimension,
        latest_by=recency_columns,
        update_if=update_if,
        reserved_key=get_reserved_key(gold, dimension),
        feed=(feeds or {}).get(dimension.feed.name) if dimension.feed else None,
    )
    gold.write(dimension.table, merged_df)


def load_fact(gold: TableStore, tables: StarTables, silver: DataFrame) -> None:
    """Create the fact table with one row per silver row, or merge `silver` into it if it exists.

    A retry of the initial load is detected by its input checksum and skipped. Merging it would
    overwrite every version of a sale with the measures of the latest one.
    """
    star = tables.star

    def compute_input_checksum() -> list[int]:
        return silver.agg(
            checksum([*star.business_ids, *star.measures, *star.recency])
        ).first()[0]

    with _fact_transaction(gold, tables):
        if star.fact_table not in gold:
            keyed_df = tables.with_keys(_select_fact_inputs(silver, star))
            gold.marks[_FIRST_INPUT], _ = run_in_parallel(
                gold.spark,
                compute_input_checksum,
                lambda: insert_facts(gold, tables, keyed_df),
            )
        elif (
            _FIRST_INPUT not in gold.marks
            or gold.marks[_FIRST_INPUT] != compute_input_checksum()
        ):
            merge_fact(gold, tables, silver)


def insert_facts(gold: TableStore, tables: StarTables, keyed_df: DataFrame) -> None:
    """Append every row of `keyed_df` to the fact table without checking for duplicates."""
    star = tables.star
    facts = _assign_partitions(keyed_df.select(*star.stored_columns), tables)
    with _fact_transaction(gold, tables):
        partitions = (
            collect_partition_names(facts, star.partition_column)
            if star.fact_table in gold
            else set()
        )
        _overwrite_fact_partitions(
            gold,
            star,
            partitions,
            _read_fact_partitions(gold, star, partitions, facts),
            facts,
        )


def merge_fact(
    gold: TableStore, tables: StarTables, silver: DataFrame, *, mostly_new: bool = False
) -> set[str]:
    """Upsert the latest silver row per composite key and return the partitions the rows map to.

    Only those partitions are read, and only the ones with new or changed rows are rewritten.
    Unless both sides are small, hashes are compared first to limit the upsert to the keys that
    need it. The remaining facts are copied without a shuffle.

    Set `mostly_new` to skip the scan that estimates the share of new rows. It is only a
    performance hint and does not affect the result.
    """
    star = tables.star
    partition_column = tables.star.partition_column
    with _fact_transaction(gold, tables):
        keyed_df = tables.with_keys(
            _select_fact_inputs(
                quarantine_closed_period_rows(gold, tables, silver), star
            )
        )
        incoming_df = materialize(
            keyed_df.select(*star.fact_columns, *star.recency), gold.spark
        )
        target_partitions = collect_partition_names(
            _assign_partitions(incoming_df, tables), partition_column
        )
        stored_df = _read_fact_partitions(gold, star, target_partitions, incoming_df)
        bloom_filter, bypassed_are_new = _keys_to_upsert(
            stored_df, incoming_df, star, mostly_new
        )
        upsert_df, bypassed_df = _split_for_upsert(incoming_df, bloom_filter, star)
        matched_df, _ = _split_for_upsert(stored_df, bloom_filter, star)
        merged_df = _materialize_upsert(
            matched_df if bloom_filter is None else materialize(matched_df),
            upsert_df,
            tables,
        )
        changed_partitions, insert_dfs = (
            collect_partition_names(merged_df.filter(_CHANGED), partition_column),
            [],
        )
        if bypassed_are_new:
            insert_dfs.append(
                _assign_partitions(_align_to_schema(bypassed_df, merged_df), tables)
            )
            # A target partition with no merged rows must have inserts, so it needs no scan.
            if (
                unchanged_partitions := collect_partition_names(
                    merged_df, partition_column
                )
                - changed_partitions
            ):
                unchanged_partitions -= collect_partition_names(
                    insert_dfs[0], partition_column
                )
            changed_partitions = target_partitions - unchanged_partitions
        if changed_partitions or star.fact_table not in gold:
            _, retained_df = _split_for_upsert(
                _read_fact_partitions(gold, star, changed_partitions, incoming_df),
                bloom_filter,
                star,
            )
            output_df = merged_df.filter(
                partition_predicate(
                    merged_df.schema, partition_column, changed_partitions
                )
            ).drop(_CHANGED)
            _overwrite_fact_partitions(
                gold,
                star,
                changed_partitions,
                retained_df,
                union_all([output_df, *insert_dfs]),
            )
            gold.marks.pop(_FIRST_INPUT, None)
    return target_partitions


def _key_hash(star: Star) -> Column:
    return F.xxhash64(*(F.col(key).cast("bigint") for key in star.keys)).alias(
        _KEY_HASH
    )


def _keys_to_upsert(
    stored_df: DataFrame, incoming_df: DataFrame, star: Star, mostly_new: bool
) -> tuple[BroadcastBloomFilter | None, bool]:
    """Return a Bloom filter of keys to upsert (None for all) and whether bypassed rows are new.

    Two kinds of incoming rows can bypass the upsert: those with a unique new key, and duplicates
    of stored rows. The filter excludes the more common kind; false positives are merged correctly.
    """
    if is_estimated_broadcastable(stored_df) and is_estimated_broadcastable(
        incoming_df
    ):
        return None, False
    stored_df = _add_missing_columns(stored_df, incoming_df, star.stored_columns)
    shared_columns = [
        name for name in incoming_df.columns if find_column(stored_df, name)
    ]
    hashes_df = union_all(
        df.select(*shared_columns, F.lit(df is stored_df).alias(_IS_STORED))
        for df in (stored_df, incoming_df)
    ).select(_key_hash(star), row_hash(shared_columns).alias(_ROW_HASH), _IS_STORED)
    is_stored = F.col(_IS_STORED)
    if not mostly_new:
        hash_columns = (
            F.when(condition, F.col(_ROW_HASH))
            for condition in (is_stored, ~is_stored, F.lit(True))
        )
        stored_distinct, incoming_distinct, total_distinct = hashes_df.agg(
            *map(F.approx_count_distinct, hash_columns)
        ).first()
        mostly_new = (
            stored_distinct > _ESTIMATED_UP_TO * incoming_distinct
            or 2 * (total_distinct - stored_distinct) >= incoming_distinct
        )

    stored_count = F.count_if(is_stored)
    incoming_count = F.count_if(~is_stored)
    if mostly_new:
        needs_upsert = stored_count + incoming_count > 1
    else:
        is_ambiguous = F.lit(not star.recency) & (incoming_count > 1)
        needs_upsert = (
            (stored_count == 0) | (F.min(_ROW_HASH) != F.max(_ROW_HASH)) | is_ambiguous
        )
    keys_df = hashes_df.groupBy(_KEY_HASH).agg(
        ((incoming_count > 0) & needs_upsert).alias("is_due")
    )
    return (
        BroadcastBloomFilter(
            materialize(keys_df.filter("is_due").select(_KEY_HASH)), [_KEY_HASH]
        ),
        mostly_new,
    )


def _split_for_upsert(
    rows: DataFrame, bloom_filter: BroadcastBloomFilter | None, star: Star
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by key into upsert candidates and rows that bypass the upsert."""
    if bloom_filter is None:
        return rows, rows.filter(F.lit(False))
    upsert_df, bypassed_df = bloom_filter.split(rows.select("*", _key_hash(star)))
    return upsert_df.drop(_KEY_HASH), bypassed_df.drop(_KEY_HASH)


def _align_to_schema(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns shared with `reference_df`, matching its casing and data types."""
    shared_fields = [
        field for field in reference_df.schema if find_column(rows, field.name)
    ]
    return rows.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in shared_fields)
    )


def _materialize_upsert(
    matched_df: DataFrame, incoming_df: DataFrame, tables: StarTables
) -> DataFrame:
    """Upsert `incoming_df` into `matched_df`, flag changed rows, and materialize the result."""
    star, update_if = tables.star, None
    if star.stores_recency:
        matched_df = _add_missing_columns(matched_df, incoming_df, star.recency)
        update_if = newer_by([*star.recency, *star.measures])
    value_struct = F.struct(
        F.lit(True), *(name for name in star.stored_columns if name not in star.keys)
    )
    merged_df = upsert(
        matched_df.withColumn(_BEFORE, value_struct),
        incoming_df,
        star.keys,
        latest_by=star.recency,
        update_if=update_if,
    )
    flagged_df = merged_df.withColumn(
        _CHANGED, ~F.col(_BEFORE).eqNullSafe(value_struct)
    ).drop(_BEFORE)
    return materialize(_assign_partitions(flagged_df, tables))


def close_period(
    gold: TableStore,
    tables: StarTables,
    dimension: Dimension,
    attribute: str,
    before: date,
) -> None:
    """Archive the facts whose date `attribute` is earlier than `before`, in one release.

    Subsequent merges quarantine late-arriving rows for the closed period instead of loading them.
    """
    star = tables.star
    with _fact_transaction(gold, tables):
        closed_keys_df = record_closure(gold, tables, dimension, attribute, before)

        def filter_facts(
            join_type: str, partitions: set[str] | None = None
        ) -> DataFrame:
            facts = gold.read(star.fact_table, partitions)
            return lookup(facts, closed_keys_df, [dimension.key], join_type).select(
                *facts.columns
            )

        affected_partitions = collect_partition_names(
            filter_facts("semi"), star.partition_column
        )
        archive_columns = StarTables(star, gold.read).whole_facts().columns
        gold.append(
            archive_table(star),
            filter_facts("semi", affected_partitions).select(*archive_columns),
        )
        if affected_partitions:
            _overwrite_fact_partitions(
                gold,
                star,
                affected_partitions,
                filter_facts("anti", affected_partitions),
            )


def write_fact(gold: TableStore, tables: StarTables, facts: DataFrame) -> None:
    """Overwrite the entire fact table with `facts`, using the star's partitioning."""
    star = tables.star
    with gold.publishing():
        output_df = _repartition_facts(_assign_partitions(facts, tables), star)
        gold.write(
            star.fact_table,
            output_df,
            star.partition_column,
            bundle=_uses_bundles(star),
        )
        gold.marks[_FACT_LAYOUT] = star.layout


@contextmanager
def _fact_transaction(gold: TableStore, tables: StarTables) -> Iterator[None]:
    """Publish partition updates, first rewriting the fact table if its partitioning differs."""
    table_name = tables.star.fact_table
    layout = tables.star.layout
    with gold.publishing():
        if table_name in gold and gold.marks.get(_FACT_LAYOUT, "unknown") != layout:
            version = gold.version(table_name)
            columns = [
                column
                for column in version.schema.names
                if column != version.partition_by
            ]
            write_fact(gold, tables, gold.read(table_name).select(*columns))
        gold.marks[_FACT_LAYOUT] = layout
        yield


def _select_fact_inputs(silver: DataFrame, star: Star) -> DataFrame:
    return silver.select(*star.business_ids, *star.measures, *star.recency)


def _overwrite_fact_partitions(
    gold: TableStore,
    star: Star,
    partitions: set[str],
    retained_df: DataFrame,
    *added_dfs: DataFrame,
) -> None:
    """Overwrite the given partitions. `retained_df` is already partitioned and is not shuffled."""
    output_df = union_all(
        [retained_df, *(_repartition_facts(df, star) for df in added_dfs)]
    )
    partition_column = star.partition_column
    gold.replace_partitions(
        star.fact_table,
        output_df,
        partition_column,
        partitions,
        bundle=_uses_bundles(star),
    )


def _read_fact_partitions(
    gold: TableStore, star: Star, partitions: set[str], reference_df: DataFrame
) -> DataFrame:
    """Read fact partitions. A missing table is read as empty, with the types of `reference_df`."""
    if star.fact_table in gold:
        return gold.read(star.fact_table, partitions)
    return empty_frame(gold.spark, reference_df.select(*star.stored_columns).schema)


def _assign_partitions(facts: DataFrame, tables: StarTables) -> DataFrame:
    partitioning = tables.star.partitioning
    return facts if partitioning is None else partitioning.assign(facts, tables)


def _repartition_facts(facts: DataFrame, star: Star) -> DataFrame:
    return (
        facts
        if star.partitioning is None
        else repartition_for_write(facts, star.partition_column)
    )


def _uses_bundles(star: Star) -> bool:
    return star.partitioning is not None and star.partitioning.bundles


def _add_missing_columns(
    rows: DataFrame, reference_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add any of `names` missing from `rows` as null columns, typed as in `reference_df`."""
    missing_fields = [
        field
        for field in reference_df.select(*names).schema
        if not find_column(rows, field.name)
    ]
    return rows.select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
    )
