"""Table version metadata that maps partitions to folders at a point in time."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from starload.sources.catalog import literal, quote_identifier

# Partition column of append-only tables: the number of the release that added the row.
LOAD_NO = "load_no"

# Spark's partition name for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sentinel partition name for an unpartitioned table.
WHOLE_TABLE = ""


def partition_name(column: str | None) -> Column:
    """Return an expression for each row's partition name when partitioning by `column`."""
    if column is None:
        return F.lit(WHOLE_TABLE)
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


def collect_partition_names(df: DataFrame, column: str | None) -> set[str]:
    """Collect the distinct partition names in `df` when partitioning by `column`."""
    if column is None:
        return set() if df.isEmpty() else {WHOLE_TABLE}
    names_df = df.select(column).distinct().select(partition_name(column))
    return {name for (name,) in names_df.collect()}


def partition_predicate(
    schema: StructType, column: str | None, partitions: Collection[str]
) -> str:
    """Build a SQL predicate that selects the given partitions and allows data skipping."""
    if column is None:
        return str(WHOLE_TABLE in partitions)
    values = sorted(set(partitions) - {NULL_PARTITION})
    if isinstance(schema[column].dataType, DateType):
        values = [f"DATE{literal(value)}" for value in values]
    predicates = (
        [f"{quote_identifier(column)} IN ({', '.join(values)})"] if values else []
    )
    if NULL_PARTITION in partitions:
        predicates.append(f"{quote_identifier(column)} IS NULL")
    return " OR ".join(predicates) or "false"


@dataclass(frozen=True)
class TableVersion:
    """A table's schema and the folder of each partition, relative to the store root.

    A partition either has a dedicated folder or shares a bundle with others from the same write.
    `bundles` records each bundle's original partition count, as some may have been replaced since.
    """

    schema: StructType
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    bundles: dict[str, int] = field(default_factory=dict)

    def own_folders(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map each unbundled partition to its folder, optionally limited to `partitions`."""
        return {
            partition: folder
            for partition, folder in self.folders.items()
            if folder not in self.bundles
            and (partitions is None or partition in partitions)
        }

    def bundle_filters(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, str]:
        """Map each bundle holding any of `partitions` (default: all) to a SQL filter for them."""
        partitions_by_bundle = defaultdict(list)
        for partition, folder in self.folders.items():
            if folder in self.bundles and (
                partitions is None or partition in partitions
            ):
                partitions_by_bundle[folder].append(partition)
        return {
            folder: (
                "true"
                if len(names) == self.bundles[folder]
                else partition_predicate(self.schema, self.partition_by, names)
            )
            for folder, names in partitions_by_bundle.items()
        }
