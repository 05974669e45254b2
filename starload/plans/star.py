"""Star schema definition and lookups between business IDs and surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import month_start
from starload.operators.dimension import Dimension, min_key_per_id
from starload.operators.joins import KeySample, estimated_bytes, lookup
from starload.operators.silver import Derivation, apply_derivations

# Composite key that identifies a member in a table holding members of all dimensions.
MEMBER_COLUMNS = ["dimension", "member_id"]


@dataclass(frozen=True)
class KeyRanges:
    """Partition the fact table by ranges of one dimension's surrogate key.

    Keys are immutable, so a fact row never changes partition. By default each key (e.g. each day)
    gets its own partition, and small partitions share files. Ranges are assigned round-robin to
    `max_partitions` partitions, which caps the count even with sparse or outlying keys. A prime
    value avoids skew when the gaps between keys are powers of two.
    """

    kind: ClassVar[str] = "key_ranges"
    bundles: ClassVar[bool] = True

    dimension: Dimension
    keys_per_range: int = 1
    max_partitions: int = 4093
    column: str = "key_range"

    @property
    def rule(self) -> str:
        """The SQL expression that computes a fact row's partition."""
        return f"pmod({self.dimension.key} div {self.keys_per_range}, {self.max_partitions})"

    def assign(self, facts: DataFrame, tables: StarTables) -> DataFrame:
        """Add the partition column to `facts`."""
        return facts.withColumn(self.column, F.expr(self.rule))


@dataclass(frozen=True)
class Months:
    """Partition the fact table by the month of a dimension's date attribute.

    If that attribute is corrected later, the fact table must be rewritten before the next merge.
    """

    kind: ClassVar[str] = "months"
    bundles: ClassVar[bool] = False

    dimension: Dimension
    attribute: str
    column: str = "month_start"

    def assign(self, facts: DataFrame, tables: StarTables) -> DataFrame:
        """Add the partition column to `facts`."""
        month = month_start(F.col(self.attribute)).alias(self.column)
        month_by_key = tables.members(self.dimension).select(self.dimension.key, month)
        facts = facts.drop(self.column)
        return lookup(facts, month_by_key, [self.dimension.key]).select(
            *facts.columns, self.column
        )


PARTITIONINGS = {
    partitioning.kind: partitioning for partitioning in (KeyRanges, Months)
}


@dataclass(frozen=True)
class Star:
    """The definition of a star schema and its load settings.

    Attributes:
        name: The silver table name. The fact table is named `fact_<name>`.
        dimensions: The dimensions whose surrogate keys define the fact table's grain.
        measures: The silver columns stored in the fact table. They break `recency` ties, in order.
        derivations: The derived columns that silver adds to the landing data.
        recency: The columns that order versions of a member or fact row; the greatest is the
            latest. If empty, the load is strict and fails when it encounters two versions.
        stores_recency: Whether to also store the recency columns in the gold tables, so that a
            stale, late-arriving row cannot overwrite a newer one.
        partitioning: The fact partitioning, which lets a merge rewrite only affected partitions.
    """

    name: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    derivations: tuple[Derivation, ...] = ()
    recency: tuple[str, ...] = ()
    stores_recency: bool = False
    partitioning: KeyRanges | Months | None = None

    def __post_init__(self) -> None:
        names = [
            name.lower() for name in (*self.keys, *self.flat_columns, *self.recency)
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"a column can play only one part in a star: {', '.join(duplicates)}"
            )
        if not self.dimensions:
            raise ValueError("a star needs a dimension")
        if self.stores_recency and not self.recency:
            raise ValueError("there are no recency columns to store")
        if self.partitioning and self.partitioning.dimension not in self.dimensions:
            raise ValueError(
                "the fact can only be divided by one of its own dimensions"
            )

    @property
    def fact_table(self) -> str:
        """The name of the fact table."""
        return f"fact_{self.name}"

    @property
    def dimension_tables(self) -> list[str]:
        """The names of the dimension tables."""
        return [dimension.table for dimension in self.dimensions]

    @property
    def tables(self) -> list[str]:
        """The names of all gold tables, with the fact table last."""
        return [*self.dimension_tables, self.fact_table]

    @property
    def keys(self) -> list[str]:
        """The surrogate key columns, which together identify a fact row."""
        return [dimension.key for dimension in self.dimensions]

    @property
    def business_ids(self) -> list[str]:
        """The business ID columns, in the same order as `keys`."""
        return [dimension.business_id for dimension in self.dimensions]

    @property
    def fact_columns(self) -> list[str]:
        """The measure columns followed by the surrogate key columns."""
        return [*self.measures, *self.keys]

    @property
    def stored_columns(self) -> list[str]:
        """The columns of a new fact table, excluding its partition column."""
        return [*self.fact_columns, *(self.recency if self.stores_recency else ())]

    @property
    def partition_column(self) -> str | None:
        """The fact table's partition column, or None if it is unpartitioned."""
        return self.partitioning.column if self.partitioning else None

    @property
    def view(self) -> str:
        """The name of the view that joins the fact table to all dimensions of the same release."""
        return f"star_{self.name}"

    @property
    def layout(self) -> dict | None:
        """The partition spec, as a JSON object that changes if any row would change partition."""
        if (spec := self.partitioning) is None:
            return None
        return {"kind": spec.kind, **vars(spec), "dimension": spec.dimension.name}

    def with_layout(self, layout: Mapping | None) -> Star:
        """Return a copy of this star schema with the partitioning specified by `layout`."""
        if layout is None:
            return replace(self, partitioning=None)
        fields = {**layout, "dimension": self.dimension(layout.get("dimension"))}
        if (kind := fields.pop("kind", None)) not in PARTITIONINGS:
            raise ValueError(
                f"kind must be one of {', '.join(PARTITIONINGS)}, not {kind!r}"
            )
        return replace(self, partitioning=PARTITIONINGS[kind](**fields))

    def dimension(self, name: str) -> Dimension:
        """Return the dimension with the given name."""
        for dimension in self.dimensions:
            if dimension.name == name:
                return dimension
        raise ValueError(
            f"{self.name} can only use one of its own dimensions, not {name!r}"
        )

    @property
    def flat_columns(self) -> list[str]:
        """The business IDs and attributes of all dimensions, followed by the measures."""
        dimension_columns = (
            name for dimension in self.dimensions for name in dimension.columns
        )
        return [*dimension_columns, *self.measures]

    def silver(self, landing: DataFrame) -> DataFrame:
        """Add the derived silver columns to `landing`."""
        return apply_derivations(landing, self.derivations)

    def mentions(self, df: DataFrame, *columns: str) -> DataFrame:
        """Unpivot to one row per non-null ID, with `columns`, `dimension` and `member_id`."""
        ids = [
            F.col(dimension.business_id).alias(dimension.name)
            for dimension in self.dimensions
        ]
        return df.unpivot([*columns], ids, *MEMBER_COLUMNS).filter(
            F.col("member_id").isNotNull()
        )


@dataclass(frozen=True)
class StarTables:
    """Access to the tables of a star schema, resolved by name through `read`.

    Lookups never fan out rows. Unless stated otherwise, unmatched rows get nulls.
    """

    star: Star
    read: Callable[[str], DataFrame]

    def members(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table."""
        return self.read(dimension.table)

    def facts(self) -> DataFrame:
        """Read the fact table's measures and surrogate keys."""
        return self.read(self.star.fact_table).select(*self.star.fact_columns)

    def whole_facts(self) -> DataFrame:
        """Read all fact table columns except the partition column."""
        facts = self.read(self.star.fact_table)
        return (
            facts.drop(self.star.partition_column) if self.star.partitioning else facts
        )

    def with_keys(self, df: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Look up surrogate keys by business ID in the given dimensions (default: all).

        A null ID gets a null key, even if the dimension has a member with a null ID. Small
        dimensions are joined first, so their IDs can be pruned before a large join shuffles.
        """
        keys = {
            d: min_key_per_id(self.members(d), d)
            for d in dimensions or self.star.dimensions
        }
        keyed_df = df
        sample = KeySample(df, [dimension.business_id for dimension in keys])
        for dimension in sorted(keys, key=lambda d: estimated_bytes(keys[d])):
            keyed_df = lookup(
                keyed_df, keys[dimension], [dimension.business_id], probe=sample
            )
        return keyed_df.select(*df.columns, *(dimension.key for dimension in keys))

    def describe(
        self,
        facts: DataFrame,
        dimension: Dimension,
        *columns: str,
        sample: KeySample | None = None,
    ) -> DataFrame:
        """Join dimension `columns` by surrogate key onto rows derived from the fact table.

        Hot keys are detected from `sample` if given, otherwise from the stored fact table.
        """
        members = self.members(dimension).select(dimension.key, *columns)
        probe = sample or self.read(self.star.fact_table)
        return lookup(facts, members, [dimension.key], probe=probe)

    def identify(self, facts: DataFrame, dimension: Dimension) -> DataFrame:
        """Look up each row's business ID by surrogate key, dropping rows without one."""
        joined_df = self.describe(facts, dimension, dimension.business_id)
        return joined_df.filter(F.col(dimension.business_id).isNotNull())

    def joined(self, columns: Mapping[Dimension, Sequence[str]]) -> DataFrame:
        """Join the given columns of each dimension onto the stored fact table.

        Large dimensions are joined first, so rows are shuffled while they are still narrow.
        """
        facts = self.read(self.star.fact_table)
        sample = KeySample(facts, [dimension.key for dimension in columns])
        for dimension in sorted(
            columns, key=lambda d: -estimated_bytes(self.members(d))
        ):
            facts = self.describe(facts, dimension, *columns[dimension], sample=sample)
        return facts

    def with_ids(self) -> DataFrame:
        """Return the fact table with the business ID for each surrogate key."""
        return self.joined({d: [d.business_id] for d in self.star.dimensions})

    def flat(self) -> DataFrame:
        """Denormalize the fact table, replacing surrogate keys with business IDs and attributes."""
        denormalized_df = self.joined({d: d.columns for d in self.star.dimensions})
        return denormalized_df.select(*self.star.flat_columns)
