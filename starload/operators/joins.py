"""Equi-joins that handle key skew by broadcasting or salting."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starload.functions.numbers import row_count
from starload.operators.frames import column, shuffle_partitions
from starload.runtime import materialize

# A key is hot once it would fill one share, defined as half a shuffle partition. The sample used
# to detect hot keys is sized so that one share corresponds to this many rows.
_SAMPLED_ROWS_PER_SHARE = 100

# Salts can hash to the same partition, so using several per share balances tasks more evenly.
_SALTS_PER_SHARE = 4

_KEY = "_join_key"
_HOT_KEY = "_hot_key"
_SALT_COUNT = "_ways"
_SALT = "_salt"


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: compressed for stored data, usually high for derived data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Whether the estimate is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the size estimate and variable-length data each fit the broadcast threshold.

    Long, repeated strings compress very well in Parquet, so their uncompressed size is measured.
    """
    if not is_estimated_broadcastable(rows):
        return False
    var_length_cols = []
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            var_length_cols.append(column(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            var_length_cols.append(column(field.name).cast("string"))
    if not var_length_cols:
        return True
    sizes = rows.agg(*(F.sum(F.octet_length(col)) for col in var_length_cols)).first()
    return sum(size or 0 for size in sizes) <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def as_struct(names: Sequence[str]) -> Column:
    """Pack the columns into a struct. Struct fields compare null-safely, including in joins."""
    return F.struct(*(F.col(name).alias(name) for name in names))


class KeySample:
    """A lazily materialized sample of `rows`, reused to detect hot keys across multiple joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = keys

    @cached_property
    def _stored(self) -> tuple[DataFrame, int]:
        sample, size = _sample(self._rows.select(*self._keys))
        return materialize(sample), size

    def hot_keys(self, on: Sequence[str]) -> DataFrame | None:
        """Detect hot keys like the module-level `hot_keys`, using the cached sample."""
        return (
            None
            if is_estimated_broadcastable(self._rows)
            else _hot_keys_from_sample(*self._stored, on)
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    probe: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` that has few rows per key.

    The table is broadcast if its size allows; otherwise this uses `salted_join`. `how` is left,
    inner, semi or anti. With `null_safe`, null keys match each other. Hot key detection takes two
    extra passes over `rows`, so either materialize it or pass a cheaper source as `probe`, such as
    the scan it was derived from.
    """
    if null_safe:
        if isinstance(probe, KeySample):
            raise ValueError("a null-safe lookup takes a DataFrame as its probe")
        join_key = as_struct(on)
        return lookup(
            rows.withColumn(_KEY, join_key),
            table.withColumn(_KEY, join_key).drop(*on),
            [_KEY],
            how,
            probe=None if probe is None else probe.select(join_key.alias(_KEY)),
        ).drop(_KEY)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(on), how)
    if is_estimated_broadcastable(table):
        # Force a sort-merge join, or Spark would auto-broadcast the table based on its estimate.
        table = table.hint("merge")
    if isinstance(probe, KeySample):
        hot_keys_df = probe.hot_keys(on)
    else:
        hot_keys_df = hot_keys(rows if probe is None else probe, on)
    return salted_join(rows, table, on, how, hot_keys_df)


def hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Find the keys too frequent for one task, along with the number of tasks each needs.

    Returns None if there are no hot keys. Each one fills at least half a shuffle partition, so
    there are at most about two per partition regardless of the data.
    """
    return (
        None
        if is_estimated_broadcastable(rows)
        else _hot_keys_from_sample(*_sample(rows.select(*on)), on)
    )


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], all_rows: int, tasks: int | None
) -> DataFrame | None:
    """Detect hot keys like `hot_keys`, given the row count `all_rows` and the number of `tasks`."""
    return _hot_keys_from_sample(*_sample(rows.select(*on), all_rows, tasks), on, tasks)


def _share_count(rows: DataFrame, tasks: int | None) -> int:
    return 2 * (tasks or shuffle_partitions(rows.sparkSession))


def _sample(
    rows: DataFrame, all_rows: int | None = None, tasks: int | None = None
) -> tuple[DataFrame, int]:
    """Return a sample large enough to detect hot keys, and its expected row count."""
    all_rows = max(rows.count() if all_rows is None else all_rows, 1)
    size = min(all_rows, _share_count(rows, tasks) * _SAMPLED_ROWS_PER_SHARE)
    return rows.sample(size / all_rows, seed=0), size


def _hot_keys_from_sample(
    sample: DataFrame, size: int, on: Sequence[str], tasks: int | None = None
) -> DataFrame | None:
    hot_keys_df = materialize(
        sample.groupBy(as_struct(on).alias(_HOT_KEY))
        .agg(
            F.ceil(row_count() * _share_count(sample, tasks) / size)
            .cast("int")
            .alias(_SALT_COUNT)
        )
        .filter(F.col(_SALT_COUNT) > 1)
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def split_by_hot_keys(
    rows: DataFrame, on: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a hot key and those without."""

    def filter_by_hot_keys(how: str) -> DataFrame:
        keyed = rows.withColumn(_HOT_KEY, as_struct(on))
        return keyed.join(F.broadcast(hot_keys_df), _HOT_KEY, how).drop(_HOT_KEY)

    return filter_by_hot_keys("semi"), filter_by_hot_keys("anti")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its rows across several tasks.

    The table's rows for a hot key are replicated for every salt, so the result is identical to an
    unsalted join. For a full join, every hot key must occur in `rows`.

    A row's salt is derived from its position in a deterministically ordered partition, so a task
    retried after executor loss assigns the same salts.
    """
    if hot_keys_df is None:
        return rows.join(table, list(on), how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        keyed = side.withColumn(_HOT_KEY, as_struct(on))
        return keyed.join(F.broadcast(hot_keys_df), _HOT_KEY, "left").drop(_HOT_KEY)

    num_salts = F.col(_SALT_COUNT) * _SALTS_PER_SHARE
    indexed = _ensure_deterministic_order(rows).withColumn(
        _SALT, F.monotonically_increasing_id()
    )
    row_salt = F.coalesce(F.pmod(F.hash(_SALT), num_salts) + 1, F.lit(0))
    all_salts = F.coalesce(F.sequence(F.lit(1), num_salts), F.array(F.lit(0)))
    salted = with_salt_count(indexed).withColumn(_SALT, row_salt)
    replicated = (
        with_salt_count(table).withColumn(_SALT, F.explode(all_salts)).drop(_SALT_COUNT)
    )
    joined = salted.join(replicated.hint("merge"), [*on, _SALT], how)
    if how == "full":
        # Drop unmatched replicas, since their key matched under another salt.
        joined = joined.filter((F.col(_SALT) == 0) | num_salts.isNotNull())
    return joined.drop(_SALT, _SALT_COUNT)


def _ensure_deterministic_order(rows: DataFrame) -> DataFrame:
    """Sort within partitions if the plan has a shuffle. Scan order is already deterministic."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    if not re.search(r"\bExchange ", plan):
        return rows
    hashable_cols = (
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in rows.dtypes
    )
    null_flags = (column(name).isNull() for name in rows.columns)
    return rows.sortWithinPartitions(F.xxhash64(*hashable_cols, *null_flags))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a whole group to one task."""
    rows = materialize(rows)
    return lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys, null_safe=True)
