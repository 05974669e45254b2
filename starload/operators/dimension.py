"""Dimension definitions, surrogate key assignment and SCD Type 1 upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.operators.frames import (
    column,
    empty_frame,
    find_column,
    latest_per_key,
    require_columns,
    union_all,
)
from starload.operators.joins import lookup, is_estimated_broadcastable
from starload.operators.merge import UpdateCondition, upsert
from starload.operators.ordering import with_row_number
from starload.runtime import run_in_parallel, materialize


@dataclass(frozen=True)
class Feed:
    """A reference table that supplies additional dimension attributes, such as a calendar.

    Attributes:
        name: The name under which the table is passed to a load.
        columns: DDL for the columns other than the business id, e.g. "full_date date, note string".
        latest_by: Ordering columns for deduplication. The greatest row per id is the latest.
    """

    name: str
    columns: str
    latest_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The schema of the columns that the feed supplies."""
        return StructType.fromDDL(self.columns)


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are identified by `business_id`.

    Member columns come from the `attributes` of the landed rows and from an optional `feed`.
    New members get all of them. If `update` is set, existing members update only those columns.
    """

    name: str
    business_id: str
    attributes: tuple[str, ...] = ()
    feed: Feed | None = None
    update: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} cannot be part of a table name")

    def updates(self, name: str) -> bool:
        """Return whether a load may overwrite this column for an existing member."""
        return self.update is None or name.lower() in map(str.lower, self.update)

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The name of the surrogate key column in both the dimension and fact tables."""
        return f"dim_{self.name}_key"

    @property
    def columns(self) -> tuple[str, ...]:
        """The business id and attribute column names."""
        return (self.business_id, *self.attributes)


def distinct_member_versions(
    df: DataFrame, dimension: Dimension, recency_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct id and attribute combinations in `df` with their latest `recency_cols`.

    This is a hash aggregate, so picking each member's latest version only sorts the reduced output.
    """
    if not recency_cols:
        return df.select(*dimension.columns).distinct()
    *leading_cols, last_col = recency_cols
    return df.groupBy(*dimension.columns, *leading_cols).agg(
        F.max(last_col).alias(last_col)
    )


def empty_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return an empty dimension table with column types taken from `df` and the feed schema."""
    base_df = df.select(
        F.lit(None).cast("bigint").alias(dimension.key), *dimension.columns
    )
    feed_fields = dimension.feed.schema if dimension.feed else []
    return empty_frame(df.sparkSession, StructType([*base_df.schema, *feed_fields]))


def upsert_members(
    members: DataFrame,
    incoming: DataFrame,
    dimension: Dimension,
    *,
    latest_by: Sequence[str] = (),
    update_if: UpdateCondition | None = None,
    reserved_key: int | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Apply an SCD Type 1 upsert: existing members keep their keys and get the incoming attributes.

    New members are assigned keys in id order, above both the maximum key and `reserved_key`. Only
    the new ids are sorted, unless all the data fits in one task. Incoming members are also enriched
    with their latest `feed` row, if any. See `upsert` for the other options.
    """
    id_cols = [dimension.business_id]
    key = dimension.key
    feed_cols = dimension.feed.schema.names if dimension.feed else []
    update_cols = list(filter(dimension.updates, dimension.attributes))
    require_columns(members, [key, *id_cols, *update_cols], "target")
    source_cols = {name.lower() for name in (*dimension.attributes, *feed_cols)}
    if unknown := [
        name for name in dimension.update or () if name.lower() not in source_cols
    ]:
        raise ValueError(f"the source has no column {', '.join(unknown)}")

    incoming, max_key = run_in_parallel(
        members.sparkSession,
        lambda: materialize(incoming),
        lambda: members.agg(F.max(key)).first()[0],
    )
    key_offset = max({max_key, reserved_key} - {None}, default=0)
    update = {
        name: name for name in (*update_cols, *latest_by) if find_column(members, name)
    }
    merge = partial(
        upsert, keys=id_cols, latest_by=latest_by, update=update, update_if=update_if
    )
    if is_estimated_broadcastable(members) and is_estimated_broadcastable(incoming):
        window = Window.orderBy(*id_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_key = key_offset + F.count_if(F.col(key).isNull()).over(window)
        merged = merge(members, incoming).withColumn(key, F.coalesce(key, next_key))
    else:
        new_keys = allocate_surrogate_keys(members, incoming, dimension, key_offset)
        merged = merge(members, lookup(incoming, new_keys, id_cols, null_safe=True))
    if feed is None:
        return merged
    require_columns(members, filter(dimension.updates, feed_cols), "target")
    require_columns(feed, [*id_cols, *dimension.feed.latest_by, *feed_cols], "source")
    versions = feed.select(*id_cols, *dimension.feed.latest_by, *feed_cols)
    latest = latest_per_key(versions, id_cols, dimension.feed.latest_by).join(
        incoming, id_cols, "semi"
    )
    enriched = merged.join(
        latest.select(*id_cols, F.struct(*feed_cols).alias("_fed")), id_cols, "left"
    )

    def apply_feed_value(name: str) -> Column:
        if name.lower() not in map(str.lower, feed_cols):
            return column(name)
        use_feed = F.col("_fed").isNotNull() & (
            F.lit(dimension.updates(name)) | (F.col(key) > key_offset)
        )
        return F.when(use_feed, F.col("_fed")[name]).otherwise(column(name)).alias(name)

    return enriched.select(*map(apply_feed_value, merged.columns))


def allocate_surrogate_keys(
    members: DataFrame, incoming: DataFrame, dimension: Dimension, key_offset: int
) -> DataFrame:
    """Assign sequential keys above `key_offset`, in id order, to incoming ids not in `members`."""
    id_col, key = dimension.business_id, dimension.key
    new_ids = incoming.select(id_col).subtract(members.select(id_col).distinct())
    return with_row_number(new_ids, key, [id_col]).withColumn(
        key, F.col(key) + key_offset
    )


def classify_members(
    members: DataFrame, df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Pair each member version in `df` with every surrogate key of its id, or null if it is new."""
    id_cols = [dimension.business_id]
    versions = materialize(distinct_member_versions(df, dimension))
    existing = lookup(
        members.select(*id_cols, dimension.key),
        versions,
        id_cols,
        "inner",
        null_safe=True,
    )
    new = lookup(
        versions, members.select(*id_cols).distinct(), id_cols, "anti", null_safe=True
    )
    return union_all([existing, new])


def min_key_per_id(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the minimum key per non-null id, so duplicate ids cannot fan out the fact join."""
    return (
        members.filter(F.col(dimension.business_id).isNotNull())
        .groupBy(dimension.business_id)
        .agg(F.min(dimension.key).alias(dimension.key))
    )
