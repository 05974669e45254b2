"""Catalog registration for a store's tables. Each entry switches to a new release atomically.

Unpartitioned and append-only tables are registered as external tables. All others are views over
pinned tables, which are immutable and have names derived from their folders. A view that joins the
pinned tables of several table versions switches them all at once.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from starload.sources import catalog
from starload.sources.versions import LOAD_NO, WHOLE_TABLE, TableVersion


class TableRegistry:
    """Registers the tables under `root` in `schema`, creating the schema if it is missing."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema.split(".")
        self._tag = _digest(root)[:8]
        self._registered: dict[str, TableVersion | str] = {}
        self._claimed: set[str] = set()
        self._pinned: set[str] = set()
        catalog.create_schema(spark, schema, f"{root}/_schema")

    def full_name(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return catalog.quote_identifier(*self._schema, name)

    def claim(self, name: str, adopted: bool = False) -> None:
        """Raise if `name` belongs to another tool's table, unless that table is being `adopted`."""
        if name not in self._claimed:
            catalog.require_replaceable(
                self._spark, self.full_name(name), self._root, adopted
            )
            if not adopted:
                self._claimed.add(name)

    def register(self, name: str, version: TableVersion) -> None:
        """Create or update the catalog entry `name` so that it points to `version`."""
        registered = self._registered.get(name)
        table = self.full_name(name)
        partition_col = version.partition_by
        if version == registered:
            return
        same_layout = (
            registered is not None
            and replace(registered, folders=version.folders) == version
        )
        if partition_col is None:
            location = self._locations(version)[WHOLE_TABLE]
            if same_layout:
                catalog.set_table_location(self._spark, table, location)
            else:
                catalog.register_table(self._spark, table, version.schema, location)
        elif partition_col == LOAD_NO:
            if not same_layout:
                location = f"{self._root}/{name}"
                catalog.register_table(
                    self._spark, table, version.schema, location, partition_col
                )
            catalog.add_partitions(
                self._spark, table, partition_col, self._locations(version)
            )
        else:
            catalog.register_view(self._spark, table, self.pin(name, version))
        self._registered[name] = version

    def register_view(self, name: str, query: str) -> None:
        """Create or replace the view `name` with a query built on the SQL returned by `pin`."""
        if query != self._registered.get(name):
            self.claim(name)
            catalog.register_view(self._spark, self.full_name(name), query)
            self._registered[name] = query

    def pin(self, name: str, version: TableVersion) -> str:
        """Register pinned tables for `version` and return a query unaffected by later releases."""
        queries = []
        for pinned_name, folder, predicate in self._parts(name, version):
            table = self.full_name(pinned_name)
            if pinned_name not in self._pinned:
                partition_col = version.partition_by if folder == name else None
                location = f"{self._root}/{folder}"
                catalog.create_table(
                    self._spark, table, version.schema, location, partition_col
                )
                if partition_col is not None:
                    catalog.add_partitions(
                        self._spark, table, partition_col, self._locations(version)
                    )
                self._pinned.add(pinned_name)
            queries.append(f"SELECT * FROM {table} WHERE {predicate}")
        return " UNION ALL ".join(queries)

    def unpin_all_but(self, releases: Iterable[Mapping[str, TableVersion]]) -> None:
        """Drop from the catalog any pinned tables that none of the given releases references."""
        in_use = {
            pinned_name
            for tables in releases
            for name, version in tables.items()
            for pinned_name, *_ in self._parts(name, version)
        }
        for row in self._spark.sql(
            f"SHOW TABLES IN {catalog.quote_identifier(*self._schema)}"
        ).collect():
            name = row.tableName
            if re.search(rf"__{self._tag}[0-9a-f]{{12}}$", name) and name not in in_use:
                catalog.drop(self._spark, self.full_name(name))
                self._pinned.discard(name)

    def _parts(
        self, name: str, version: TableVersion
    ) -> Iterator[tuple[str, str, str]]:
        """Yield (table name, folder, row predicate) for each pinned table of `version`."""

        def build_pinned_name(content: object) -> str:
            return f"{name.lower()}__{self._tag}{_digest((version.schema.json(), content))[:12]}"

        if version.partition_by is None:
            yield build_pinned_name(version.folders), version.folders[
                WHOLE_TABLE
            ], "true"
            return
        for folder, predicate in version.bundle_filters().items():
            yield build_pinned_name(folder), folder, predicate
        if version.own_folders() or not version.folders:
            yield build_pinned_name(sorted(version.own_folders().items())), name, "true"

    def _locations(self, version: TableVersion) -> dict[str, str]:
        return {
            value: f"{self._root}/{folder}"
            for value, folder in version.own_folders().items()
        }


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()
