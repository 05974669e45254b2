"""Storage and load orchestration for the silver and gold layers of a star schema."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension
from starload.operators.frames import distinct_values, require_columns
from starload.plans.loading import (
    load_dimension,
    load_fact,
    merge_fact,
    reserve_keys,
    with_stored_partitioning,
    write_fact,
)
from starload.plans.star import Star, StarTables
from starload.runtime import parallel_map, run_in_parallel, resolve_output_folder
from starload.sources.catalog import query_path, quote_identifier
from starload.sources.store import TableStore

DIMENSIONS_STAGE = "dimensions"
FACT_STAGE = "fact"

_BATCH_WATERMARK = "highest_batch"
_SILVER_SOURCE = "source"

# Source tables referenced by the dimensions' feeds, keyed by name.
Feeds = Mapping[str, DataFrame] | None


class LoadStep(NamedTuple):
    """One stage of a batch load: `DIMENSIONS_STAGE` or `FACT_STAGE`."""

    batch: int
    stage: str

    @property
    def mark(self) -> str:
        """The key of the gold watermark that tracks the last batch to complete this stage."""
        return f"{self.stage}_through_batch"


def layer_schema_name(layer: str, root: str) -> str:
    """Return a schema name for `layer` that is unique to the warehouse's root folder."""
    return f"{layer}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


class Warehouse:
    """The stored tables of `star`, registered in two schemas that are created if missing.

    Gold also exposes `star.view`, which joins the fact table to its dimensions. The view switches
    to a new release atomically, so queries against it never mix tables from different runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        star: Star,
        silver_path: str,
        gold_path: str,
        silver_schema: str = "silver",
        gold_schema: str = "gold",
    ) -> None:
        self.spark = spark
        self.star = star
        self.silver = TableStore(spark, silver_path, silver_schema)
        self.gold = TableStore(spark, gold_path, gold_schema, views=self._joined_star)

    @classmethod
    def at(
        cls, spark: SparkSession, star: Star, out_dir: str | None = None
    ) -> Warehouse:
        """Open the warehouse in `out_dir`, or create one in the shared folder if it is omitted.

        Schema names are derived from the path, so one session can hold multiple warehouses.
        """
        root = resolve_output_folder(spark, out_dir)
        schemas = layer_schema_name("silver", root), layer_schema_name("gold", root)
        return cls(spark, star, f"{root}/silver", f"{root}/gold", *schemas)

    @classmethod
    def for_upkeep(
        cls, spark: SparkSession, existing: StarTables, out_dir: str | None = None
    ) -> Warehouse:
        """Like `at`, but use the stored fact table's partitioning, falling back to `existing`."""
        warehouse = cls.at(spark, existing.star, out_dir)
        warehouse.star = with_stored_partitioning(warehouse.gold, existing.star)
        return warehouse

    def _joined_star(self, gold: TableStore) -> dict[str, str]:
        """Build the view SQL once all tables exist, keeping the first of any same-named columns."""
        star = self.star
        if not all(name in gold for name in star.tables):
            return {}
        columns: dict[str, str] = {}
        for name in (star.fact_table, *star.dimension_tables):
            for column in gold.version(name).schema.names:
                columns.setdefault(column.lower(), quote_identifier(name, column))
        fact, *dimension_subqueries = (
            f"({gold.pinned(name)}) {quote_identifier(name)}"
            for name in (star.fact_table, *star.dimension_tables)
        )
        joins = (
            f"LEFT JOIN {subquery} USING ({quote_identifier(key)})"
            for subquery, key in zip(dimension_subqueries, star.keys, strict=True)
        )
        return {
            star.view: f"SELECT {', '.join(columns.values())} FROM {fact} {' '.join(joins)}"
        }

    def tables(self, otherwise: StarTables | None = None) -> StarTables:
        """Return the gold tables with unpublished changes; missing ones come from `otherwise`."""

        def read(name: str) -> DataFrame:
            return (
                self.gold if name in self.gold or otherwise is None else otherwise
            ).read(name)

        return StarTables(self.star, read)

    def registered_tables(self) -> StarTables:
        """Return the currently published gold tables, read by name from the catalog."""
        return StarTables(self.star, cache(self.gold.table))

    def load(
        self, landing: DataFrame, feeds: Feeds = None, *, adopt: bool = False
    ) -> None:
        """Rebuild silver from `landing` and load gold from it, on an initial or subsequent run.

        Tables that another tool has registered under the gold table names are rejected unless
        `adopt` is set. If it is, the names are repointed to the loaded copies only on success.
        """
        with self.gold.publishing():
            if adopt:
                self._adopt_registered()
            self.load_gold(self.refresh_silver(landing), feeds)

    def load_gold(self, silver: DataFrame, feeds: Feeds = None) -> None:
        """Upsert the dimensions, create or upsert the fact table, and publish them together."""
        with self.gold.publishing():
            self.load_dimensions(silver, feeds=feeds)
            load_fact(self.gold, self.tables(), silver)

    def run_task(self, task: str, feeds: Feeds = None) -> None:
        """Load one gold table from stored silver; `task` is a dimension name or `FACT_STAGE`.

        The fact load reads the dimensions from the catalog. If any stored dependency is missing,
        the task raises without making changes.
        """
        silver = self.stored_silver()
        if task != FACT_STAGE:
            self.load_dimensions(silver, self.star.dimension(task), feeds=feeds)
            return
        for name in self.star.dimension_tables:
            self.gold.version(name)
        load_fact(self.gold, self.registered_tables(), silver)

    def refresh_silver(
        self, landing: DataFrame, source: str | None = None
    ) -> DataFrame:
        """Overwrite the silver table from `landing` and read it back by path.

        `source` identifies the state of the landing files and is recorded as `silver_source`.
        """
        with self.silver.publishing():
            self.silver.write(self.star.name, self.star.silver(landing))
            self.silver.marks[_SILVER_SOURCE] = source
        return self.stored_silver()

    @property
    def silver_source(self) -> str | None:
        """The source identifier recorded by the last silver refresh."""
        return self.silver.marks.get(_SILVER_SOURCE)

    def stored_silver(self) -> DataFrame:
        """Read the current silver table by path."""
        return query_path(self.spark, self.silver.path(self.star.name))

    def append_silver(self, landing: DataFrame, batch_column: str) -> DataFrame:
        """Append batches above the watermark to an append-only silver table and return the table.

        The rows and the batch watermark are published atomically, so an interruption cannot leave
        them out of sync.
        """
        silver = self.silver
        table_name = f"{self.star.name}_batches"
        if _BATCH_WATERMARK in silver.marks:
            landing = landing.filter(
                F.col(batch_column) > silver.marks[_BATCH_WATERMARK]
            )
        with silver.publishing():
            appended_df = silver.append(table_name, self.star.silver(landing))
            (max_batch,) = appended_df.agg(F.max(batch_column)).first()
            if max_batch is not None:
                silver.marks[_BATCH_WATERMARK] = max_batch
        return silver.read(table_name)

    def load_dimensions(
        self, silver: DataFrame, *dimensions: Dimension, feeds: Feeds = None
    ) -> None:
        """Upsert the given dimensions (default: all) in parallel."""
        load = partial(load_dimension, self.gold, self.star, silver=silver, feeds=feeds)
        with self.gold.publishing():
            parallel_map(self.spark, load, dimensions or self.star.dimensions)

    def adopt(
        self, existing: StarTables, table_names: Iterable[str] | None = None
    ) -> None:
        """Copy the named externally built tables (default: all) into the warehouse.

        Tables that already exist in the warehouse are skipped.
        """
        gold, star = self.gold, self.star
        tasks = []
        for name in (name for name in table_names or star.tables if name not in gold):
            if name == star.fact_table:
                facts = existing.whole_facts()
                tasks.append(
                    partial(write_fact, gold, StarTables(star, existing.read), facts)
                )
                tasks.append(partial(reserve_keys, gold, star, facts))
            else:
                tasks.append(partial(gold.write, name, existing.read(name)))
        if tasks:
            with gold.publishing():
                run_in_parallel(self.spark, *tasks)

    def _adopt_registered(self) -> None:
        gold, star = self.gold, self.star
        required_columns = {d.table: [d.key, *d.columns] for d in star.dimensions}
        required_columns[star.fact_table] = star.fact_columns
        registered = {
            name: gold.take_over(name) for name in required_columns if name not in gold
        }
        for name, df in registered.items():
            require_columns(df, required_columns[name], f"registered table {name}")
        self.adopt(StarTables(star, registered.__getitem__))

    def load_batches(
        self, silver: DataFrame, batch_column: str, feeds: Feeds = None
    ) -> None:
        """Merge pending batches into gold in order. Call again to resume after an interruption."""
        for step in self.pending_steps(silver, batch_column):
            self.run_step(silver, batch_column, step, feeds)
        if self.star.fact_table not in self.gold:
            # No data has landed yet; create empty tables so readers can still query them.
            self.load_gold(silver)

    def pending_steps(self, silver: DataFrame, batch_column: str) -> list[LoadStep]:
        """Return the remaining steps for the batches in `silver`, based on stored watermarks."""
        marks = self.gold.marks
        batches = distinct_values(silver, batch_column)
        steps = (
            LoadStep(batch, stage)
            for batch in batches
            for stage in (DIMENSIONS_STAGE, FACT_STAGE)
        )
        return [
            step
            for step in steps
            if step.mark not in marks or step.batch > marks[step.mark]
        ]

    def run_step(
        self, silver: DataFrame, batch_column: str, step: LoadStep, feeds: Feeds = None
    ) -> None:
        """Run one load step and publish its tables together with the updated watermark."""
        batch_df = silver.filter(F.col(batch_column) == step.batch)
        with self.gold.publishing():
            if step.stage == DIMENSIONS_STAGE:
                self.load_dimensions(batch_df, feeds=feeds)
            else:
                merge_fact(self.gold, self.tables(), batch_df)
            self.gold.marks[step.mark] = step.batch
