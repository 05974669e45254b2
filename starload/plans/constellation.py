"""Fact constellations: multiple fact tables that share conformed, role-playing dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dimension import (
    Dimension,
    empty_dimension,
    min_key_per_id,
    upsert_members,
)
from starload.operators.frames import union_all
from starload.operators.joins import KeySample, lookup
from starload.runtime import parallel_map
from starload.sources.store import TableStore


@dataclass(frozen=True)
class Role:
    """A dimension role that maps a source business id `column` to a foreign `key` in the fact."""

    dimension: Dimension
    column: str
    key: str


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per source row, holding measures and one foreign key per role."""

    name: str
    roles: tuple[Role, ...]
    measures: tuple[str, ...]

    @property
    def table(self) -> str:
        """The name of the fact table."""
        return f"fact_{self.name}"


@dataclass(frozen=True)
class Constellation:
    """Fact tables with conformed dimensions: an id has the same key in every fact and role.

    Fact sources supply only business ids, so descriptive columns come from each dimension's feed.
    """

    facts: tuple[Fact, ...]

    def __post_init__(self) -> None:
        table_names = [
            definition.table for definition in (*self.dimensions, *self.facts)
        ]
        if len(set(table_names)) < len(table_names):
            raise ValueError("two different facts or dimensions have the same name")
        if any(dimension.attributes for dimension in self.dimensions):
            raise ValueError(
                "a shared dimension is described by a feed, not by attributes"
            )

    @property
    def dimensions(self) -> list[Dimension]:
        """The distinct dimensions referenced by the facts."""
        return list(
            dict.fromkeys(role.dimension for fact in self.facts for role in fact.roles)
        )

    def load(self, gold: TableStore, sources: Mapping[str, DataFrame]) -> None:
        """Upsert the dimensions, rebuild the fact tables, and publish them in one release.

        `sources` maps each fact and feed name to its DataFrame. These are read several times, so
        they should be materialized. Surrogate keys are stable across loads.
        """

        def load_dimension(dimension: Dimension) -> None:
            role_id_dfs = [
                sources[fact.name].select(
                    F.col(role.column).alias(dimension.business_id)
                )
                for fact in self.facts
                for role in fact.roles
                if role.dimension == dimension
            ]
            ids_df = union_all(role_id_dfs).distinct()
            table_exists = dimension.table in gold
            members_df = (
                gold.read(dimension.table)
                if table_exists
                else empty_dimension(ids_df, dimension)
            )
            feed_df = sources[dimension.feed.name] if dimension.feed else None
            gold.write(
                dimension.table,
                upsert_members(members_df, ids_df, dimension, feed=feed_df),
            )

        def load_fact(fact: Fact) -> None:
            id_columns = [role.column for role in fact.roles]
            fact_df = sources[fact.name].select(*fact.measures, *id_columns)
            key_sample = KeySample(fact_df, id_columns)
            for role in fact.roles:
                keys_df = min_key_per_id(
                    gold.read(role.dimension.table), role.dimension
                )
                keyed_df = lookup(
                    fact_df,
                    keys_df.toDF(role.column, role.key),
                    [role.column],
                    probe=key_sample,
                )
                fact_df = keyed_df.drop(role.column)
            gold.write(fact.table, fact_df)

        with gold.publishing():
            parallel_map(gold.spark, load_dimension, self.dimensions)
            parallel_map(gold.spark, load_fact, self.facts)
