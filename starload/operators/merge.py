"""DataFrame upsert: update matched rows, insert new rows and keep unmatched target rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from starload.operators.frames import find_column, require_columns
from starload.operators.joins import hot_keys, as_struct, salted_join

# Decides whether a matched row is updated, given the target and source rows as structs.
UpdateCondition = Callable[[Column, Column], Column]

_HASH = "_merge_hash"
_KEY = "_merge_key"
_STORED = "_stored"
_INCOMING = "_incoming"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    latest_by: Sequence[str] = (),
    update: Mapping[str, str] | None = None,
    update_if: UpdateCondition | None = None,
) -> DataFrame:
    """Merge `source` into `target` using a null-safe match on `keys`.

    All target rows are kept, including duplicates. Matched rows that satisfy `update_if` are
    updated in the columns both sides share or, if given, only those in `update`, a mapping of
    target to source columns. Unmatched source rows are inserted, with null in any columns that the
    source lacks.

    Duplicate source keys are resolved by taking the greatest row by `latest_by`, with the other
    columns breaking ties. Without `latest_by`, duplicates are ambiguous and the job fails.

    Each side is shuffled once. The source is pre-aggregated and hot target keys are salted.
    """
    require_columns(target, [*keys, *(update or {})], "target")
    require_columns(source, [*keys, *latest_by, *(update or {}).values()], "source")
    key_names = {find_column(target, key): key for key in keys}
    value_cols = [name for name in target.columns if name not in key_names]
    insert_map = {name: name for name in value_cols if find_column(source, name)}
    update_map = (
        insert_map
        if update is None
        else {find_column(target, t): s for t, s in update.items()}
    )
    if not update_map.keys() <= set(value_cols):
        raise ValueError("an update cannot change the keys that it matches on")

    join_keys = _join_key_columns(
        target.select(*keys).schema, source.select(*keys).schema
    )
    existing = target.withColumns(join_keys).select(
        *join_keys, F.lit(True).alias(_STORED), *value_cols
    )
    incoming = (
        source.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(_select_source_row(source, keys, latest_by))
    )
    joined = salted_join(
        existing, incoming, [*join_keys], "full", hot_keys(existing, [*join_keys])
    )

    source_row = F.col(_INCOMING)
    should_update = source_row.isNotNull()
    if update_if is not None:
        should_update &= update_if(F.struct(*value_cols), source_row)

    def merge_column(name: str) -> Column:
        if name in key_names:
            return F.col(_KEY)[key_names[name]]
        value = F.col(name)
        if name in update_map:
            value = F.when(should_update, source_row[update_map[name]]).otherwise(value)
        if source_col := update_map.get(name) or insert_map.get(name):
            value = F.when(F.col(_STORED).isNull(), source_row[source_col]).otherwise(
                value
            )
        return value

    return joined.select(*(merge_column(name).alias(name) for name in target.columns))


def newer_by(order_by: Sequence[str]) -> UpdateCondition:
    """Build a condition that the source row exceeds the target row on `order_by`, nulls lowest."""

    def is_newer(target_row: Column, source_row: Column) -> Column:
        old, new = (
            F.struct(*(row[n].alias(n) for n in order_by))
            for row in (target_row, source_row)
        )
        return new > old

    return is_newer


def _join_key_columns(
    target_keys: StructType, source_keys: StructType
) -> dict[str, Column]:
    """Build the keys for source deduplication and the join, so both share one shuffle and sort.

    The hash comes first because it is cheap to sort by. Hashes are type-dependent, hence the cast.
    """
    for target_field, source_field in zip(target_keys, source_keys, strict=True):
        types = {target_field.dataType, source_field.dataType}
        if len(types) > 1 and not all(
            isinstance(dtype, IntegralType) for dtype in types
        ):
            raise ValueError(
                f"the key {target_field.simpleString()} comes as {source_field.dataType.simpleString()}"
            )
    key = as_struct(target_keys.names).cast(target_keys.toNullable())
    return {_HASH: F.hash(key), _KEY: key}


def _select_source_row(
    source: DataFrame, keys: Sequence[str], latest_by: Sequence[str]
) -> Column:
    """Build an aggregate picking the latest row per key. Without `latest_by`, duplicates fail."""
    excluded_cols = {name.lower() for name in (*keys, *latest_by)}
    row = F.struct(
        *latest_by,
        *(name for name in source.columns if name.lower() not in excluded_cols),
    )
    if latest_by:
        return F.max(row).alias(_INCOMING)
    num_rows = F.count(F.lit(1))
    error_message = F.format_string(
        "ambiguous merge: the source has %d rows for %s", num_rows, F.to_json(_KEY)
    )
    return (
        F.when(num_rows > 1, F.raise_error(error_message))
        .otherwise(F.first(row))
        .alias(_INCOMING)
    )
