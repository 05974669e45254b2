"""Versioned, copy-on-write Parquet tables with atomic commits.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses the table. Every
write therefore goes to a new folder, and each release has a small numbered manifest that lists the
current folders::

    root/dim_dealer/v7-3fa9c2d1/               a version of a table
    root/fact_sales/v7-81be04aa/key_range=4/   a version of one partition
    root/fact_sales/v8-5c07d9e3/               a bundle of small partitions
    root/landing_sales/load_no=7/              rows appended to a plain Parquet folder
    root/_releases/0000000007/release.json

A release is published with a single folder rename, so the file system must support atomic renames.
"""

import json
import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
)

from starload.operators.frames import empty_frame, scanned_bytes, union_all
from starload.runtime import scratch_scope
from starload.sources.files import HadoopFileSystem
from starload.sources.registry import TableRegistry
from starload.sources.versions import (
    LOAD_NO,
    WHOLE_TABLE,
    TableVersion,
    collect_partition_names,
)

# Below this Parquet input size, a write has too few rows to fill a file for each of many partitions.
BUNDLE_BYTES_SETTING = "spark.starload.bundleBytes"
_DEFAULT_BUNDLE_BYTES = 1 << 30

# Limit the number of bundles per table, since each one adds a separate scan to every query.
_MAX_BUNDLES = 16

_OLDEST_RELEASE = "oldest_release"
_ADOPTED = "adopted_tables"

_log = logging.getLogger(__name__)


class CompetingLoadError(RuntimeError):
    """A concurrent load published first, so this load was computed from a stale snapshot."""


class TableStore:
    """A snapshot of the tables under `root` as of `release`, or the latest release when opened.

    A store sees its own writes but not later writes by others. If `schema` is given, the store
    keeps its tables registered in that catalog schema, followed by its views. `views` takes the
    store and returns a mapping of view names to SQL over its `pinned` tables. `marks` holds small
    JSON metadata values, such as the last batch loaded, that are published with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        release: int | None = None,
        views: Callable[["TableStore"], Mapping[str, str]] = lambda _: {},
    ) -> None:
        if schema is not None and release is not None:
            raise ValueError(
                "the catalog follows the latest release and cannot be set back"
            )
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.absolute(root)
        self.schema = schema
        self._views = views
        self._publishing = False
        self._written: set[str] = set()
        self._registry = (
            None if schema is None else TableRegistry(spark, self.root, schema)
        )
        self._open(int(self._files.last_name(f"{self.root}/_releases") or 0))
        if release is not None:
            if not self.marks.get(_OLDEST_RELEASE, 0) <= release <= self.release:
                raise ValueError(
                    f"release {release} of {root} is retired or not yet published"
                )
            self._open(release)
        self._register()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def version(self, name: str) -> TableVersion:
        """Return the current schema and folder layout of a table."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._tables[name]

    def path(self, name: str, partition: str = WHOLE_TABLE) -> str:
        """Return the path of the Parquet folder that holds a table or one of its partitions."""
        return f"{self.root}/{self.version(name).folders[partition]}"

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or of the given partitions, unaffected by later loads."""
        version = self.version(name)
        reader = self.spark.read.schema(version.schema)
        if version.partition_by is None:
            return reader.parquet(self.path(name))
        dfs, by_parent = [], defaultdict(list)
        for folder, predicate in version.bundle_filters(partitions).items():
            dfs.append(reader.parquet(f"{self.root}/{folder}").filter(predicate))
        for partition, folder in version.own_folders(partitions).items():
            if folder in self._appends:
                staged_df = reader.parquet(f"{self.root}/{self._appends[folder]}")
                dfs.append(staged_df.withColumn(LOAD_NO, F.lit(int(partition))))
            else:
                path = f"{self.root}/{folder}"
                by_parent[posixpath.dirname(path)].append(path)
        dfs += [
            reader.option("basePath", base).parquet(*by_parent[base])
            for base in by_parent
        ]
        return union_all(dfs) if dfs else empty_frame(self.spark, version.schema)

    def read_like(
        self,
        name: str,
        template_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the columns of `template_df` from a table, or no rows if it does not exist yet."""
        if name not in self:
            return empty_frame(self.spark, template_df.schema)
        return self.read(name, partitions).select(*template_df.columns)

    def table(self, name: str) -> DataFrame:
        """Read the published version of a table through the catalog."""
        return self.spark.table(self._catalog().full_name(name))

    def pinned(self, name: str) -> str:
        """Return a SQL query for the table's current snapshot, unaffected by later releases."""
        return self._catalog().pin(name, self.version(name))

    def take_over(self, name: str) -> DataFrame:
        """Adopt another tool's external table so this store can use its name, and return its rows.

        The catalog entry is replaced when a table is published under that name. The original files
        are not modified.
        """
        self._catalog().claim(name, adopted=True)
        with self.publishing():
            self.marks[_ADOPTED] = sorted({*self.marks.get(_ADOPTED, ()), name})
            return self.table(name)

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Publish the block's writes and `marks` atomically as one release, or nothing on failure.

        Raises `CompetingLoadError` if another writer has published since this store was opened.
        Blocks may be nested, and a write outside any block is published as its own release.
        """
        if self._publishing:
            yield
            return
        self._publishing = True
        try:
            with scratch_scope(self.spark):
                yield
            self._claim_names()
            self._publish()
        finally:
            self._publishing = False
            self._open(self.release)
        self._register()

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        bundle: bool = False,
    ) -> None:
        """Create or overwrite a table, optionally partitioned by an integer or date column.

        With `bundle`, the partitions of a small write share one folder, which avoids small files
        in a finely partitioned table. Each partition can still be read and replaced individually.
        """
        with self.publishing():
            self._tables[name] = self._write_version(name, df, partition_by, bundle)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        replaced: Collection[str],
        *,
        bundle: bool = False,
        arranged: bool = False,
    ) -> None:
        """Overwrite the `replaced` partitions with `df`, leaving all other files untouched.

        Set `arranged` if `df` is already clustered by partition, to skip the sort when bundling.
        """
        with self.publishing():
            if name in self:
                retained = self.version(name).folders.keys() - set(replaced)
                bundle &= (
                    len(self.version(name).bundle_filters(retained)) < _MAX_BUNDLES
                )
            new_version = self._write_version(name, df, partition_by, bundle, arranged)
            self._add_partitions(name, new_version, replaced)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the plain Parquet folder `root/name`, at most once per release.

        The rows are staged and only moved there on publish. Until then, they can be read through
        the returned DataFrame.
        """
        with self.publishing():
            staging_dir = f"_staged/{uuid.uuid4().hex}"
            df.write.parquet(f"{self.root}/{staging_dir}")
            load_no = str(self.release + 1)
            folder = f"{name}/{LOAD_NO}={load_no}"
            schema = StructType([*df.schema, StructField(LOAD_NO, IntegerType())])
            self._add_partitions(
                name, TableVersion(schema.toNullable(), LOAD_NO, {load_no: folder})
            )
            self._appends[folder] = staging_dir
            return self.spark.read.schema(df.schema).parquet(
                f"{self.root}/{staging_dir}"
            )

    def retire(self, keep: int) -> tuple[list[str], list[str]]:
        """Expire all but the latest `keep` releases and return the removed and orphaned paths.

        Folders that no retained release references are removed only if this store instance wrote
        them. Those from other runs are reported as orphaned; the storage owner can safely delete them.
        """
        if keep < 1 or self._publishing:
            raise ValueError("retiring needs a published release to keep")
        oldest = max(self.release - keep + 1, self.marks.get(_OLDEST_RELEASE, 1))
        with self.publishing():
            self.marks[_OLDEST_RELEASE] = oldest
        releases = [
            self._tables_of(self._manifest(n)) for n in range(oldest, self.release + 1)
        ]
        if self._registry is not None:
            self._registry.unpin_all_but(releases)
        versions = (version for tables in releases for version in tables.values())
        in_use = {folder for version in versions for folder in version.folders.values()}
        removed, orphaned = [], []
        for version_dir, folder in self._superseded(oldest, in_use):
            path = f"{self.root}/{folder}"
            if version_dir in self._written:
                self._files.remove(path)
                removed.append(path)
            else:
                orphaned.append(path)
        return removed, orphaned

    def _superseded(self, oldest: int, in_use: set[str]) -> Iterator[tuple[str, str]]:
        """Yield (version folder, folder) for each unused folder written up to release `oldest`."""
        partly_in_use = {posixpath.dirname(folder) for folder in in_use}
        for name in self._tables:
            for child in self._files.names(f"{self.root}/{name}"):
                version_dir = f"{name}/{child}"
                release_no = child.removeprefix("v").partition("-")[0]
                if (
                    not release_no.isdigit()
                    or int(release_no) > oldest
                    or version_dir in in_use
                ):
                    continue
                if version_dir not in partly_in_use:
                    yield version_dir, version_dir
                    continue
                for partition in self._files.names(f"{self.root}/{version_dir}"):
                    if "=" in partition and f"{version_dir}/{partition}" not in in_use:
                        yield version_dir, f"{version_dir}/{partition}"

    def _write_version(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        bundle: bool,
        arranged: bool = False,
    ) -> TableVersion:
        folder = f"{name}/v{self.release + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        self._written.add(folder)
        if partition_by is None:
            df.write.parquet(path)
            return TableVersion(df.schema.toNullable(), None, {WHOLE_TABLE: folder})
        if not isinstance(df.schema[partition_by].dataType, IntegralType | DateType):
            raise ValueError(
                f"{partition_by} must be an integer or a date to divide a table by"
            )
        fields = sorted(df.schema, key=lambda column: column.name == partition_by)
        schema = StructType(fields).toNullable()
        threshold_bytes = int(
            self.spark.conf.get(BUNDLE_BYTES_SETTING, str(_DEFAULT_BUNDLE_BYTES))
        )
        if bundle and scanned_bytes(df) < threshold_bytes:
            (df if arranged else df.sortWithinPartitions(partition_by)).write.parquet(
                path
            )
            partitions = collect_partition_names(
                self.spark.read.schema(schema).parquet(path), partition_by
            )
            folders = dict.fromkeys(sorted(partitions), folder)
            return TableVersion(
                schema, partition_by, folders, {folder: len(partitions)}
            )
        df.write.partitionBy(partition_by).parquet(path)
        partition_dirs = (child for child in self._files.names(path) if "=" in child)
        folders = {
            child.partition("=")[2]: f"{folder}/{child}" for child in partition_dirs
        }
        return TableVersion(schema, partition_by, folders)

    def _add_partitions(
        self, name: str, new: TableVersion, replaced: Collection[str] = ()
    ) -> None:
        """Merge new partitions into a table. Any added columns read as null in the old partitions."""
        old = self._tables.get(name, TableVersion(new.schema, new.partition_by))
        if old.partition_by != new.partition_by:
            raise ValueError(
                f"{name} is divided by {old.partition_by}, not {new.partition_by}"
            )
        new_columns = {column.simpleString() for column in new.schema}
        if missing := [
            c.simpleString() for c in old.schema if c.simpleString() not in new_columns
        ]:
            raise ValueError(f"the new rows of {name} lack {', '.join(missing)}")
        retained = {
            value: folder
            for value, folder in old.folders.items()
            if value not in replaced
        }
        if conflicts := sorted(retained.keys() & new.folders.keys()):
            raise ValueError(
                f"the new rows of {name} fall in partitions that stay: {conflicts}"
            )
        folders, bundles = retained | new.folders, old.bundles | new.bundles
        bundles = {
            folder: bundles[folder] for folder in bundles.keys() & folders.values()
        }
        self._tables[name] = TableVersion(
            new.schema, new.partition_by, folders, bundles
        )

    def _release_folder(self, release: int) -> str:
        return f"{self.root}/_releases/{release:010d}"

    def _manifest(self, release: int) -> dict:
        if release == 0:
            return {"tables": {}, "marks": {}, "appends": {}}
        return json.loads(
            self._files.read_text(f"{self._release_folder(release)}/release.json")
        )

    @staticmethod
    def _tables_of(manifest: dict) -> dict[str, TableVersion]:
        return {
            name: TableVersion(
                **table | {"schema": StructType.fromJson(table["schema"])}
            )
            for name, table in manifest["tables"].items()
        }

    def _open(self, release: int) -> None:
        """Load a release and move any appends still staged, e.g. after a crash, into place."""
        manifest = self._manifest(release)
        self.release = release
        self.marks: dict = manifest["marks"]
        self._appends: dict[str, str] = {}
        self._tables = self._tables_of(manifest)
        for folder, staging_dir in manifest["appends"].items():
            self._files.move_if_absent(
                f"{self.root}/{staging_dir}", f"{self.root}/{folder}"
            )

    def _publish(self) -> None:
        tables = {
            name: vars(version) | {"schema": version.schema.jsonValue()}
            for name, version in self._tables.items()
        }
        manifest = {"tables": tables, "marks": self.marks, "appends": self._appends}
        staging_path = f"{self.root}/_staged/{uuid.uuid4().hex}"
        self._files.write_text(f"{staging_path}/release.json", json.dumps(manifest))
        if not self._files.move_if_absent(
            staging_path, self._release_folder(self.release + 1)
        ):
            raise CompetingLoadError(
                f"another load has published release {self.release + 1} of {self.root}"
            )
        self.release += 1
        _log.info(
            "published release %d of %s with marks %s",
            self.release,
            self.root,
            self.marks,
        )

    def _catalog(self) -> TableRegistry:
        if self._registry is None:
            raise ValueError(f"{self.root} was opened without a schema")
        return self._registry

    def _claim_names(self) -> None:
        if self._registry is not None:
            for name in self._tables:
                self._registry.claim(name, name in self.marks.get(_ADOPTED, ()))

    def _register(self) -> None:
        """Register this release in the catalog, in table name order so dim_* precedes fact_*."""
        if self._registry is None:
            return
        self._claim_names()
        for name, version in sorted(self._tables.items()):
            self._registry.register(name, version)
        for name, query in self._views(self).items():
            self._registry.register_view(name, query)
