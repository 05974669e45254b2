"""Parse CSV files into typed rows, tagging each malformed line with a rejection reason."""

from collections.abc import Callable, Mapping
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starload.functions.csv import field_value, parse_integer, split_fields, split_lines
from starload.functions.dates import from_instant
from starload.functions.text import ascii_lower
from starload.sources.files import HadoopFileSystem

# Maps the lowercase names in a file's header to its column names, or to null if the file is
# rejected.
HeaderRule = Callable[[Column], Column]

# Large files are distributed across tasks in chunks of this many lines.
_LINES_PER_CHUNK = 256


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path` as one row of `file_name`, `arrived_at` and `content`.

    Spark skips empty files and those whose names start with a dot or an underscore. These are
    included with empty content so that they are logged like any other file with an invalid header.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    loaded_df = files.select(
        F.col("path").alias("file_name"),
        from_instant(F.col("modificationTime")).alias("arrived_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
    input_paths = {urlsplit(uri).path for uri in files.inputFiles()}
    skipped_files = [
        (uri, modified_ms)
        for uri, size, modified_ms in HadoopFileSystem(spark).listing(path)
        if size == 0 or urlsplit(uri).path not in input_paths
    ]
    if not skipped_files:
        return loaded_df
    skipped_df = spark.createDataFrame(
        skipped_files, "file_name string, changed bigint"
    )
    arrived_at = from_instant(F.timestamp_millis("changed"))
    return loaded_df.union(skipped_df.select("file_name", arrived_at, F.lit("")))


def exact_header(schema: StructType) -> HeaderRule:
    """Return a rule that accepts only headers matching the schema's column names, in order."""
    return lambda names: F.when(
        names == F.lit([name.lower() for name in schema.names]), names
    )


def header_by_name(
    required: list[str], aliases: Mapping[str, str] | None = None
) -> HeaderRule:
    """Return a rule that accepts any header with all `required` columns and no duplicates.

    `aliases` maps alternative lowercase spellings to canonical column names.
    """

    def resolve_alias(name: Column) -> Column:
        return F.coalesce(
            *(F.when(name == alias, target) for alias, target in aliases.items()), name
        )

    def validate_header(names: Column) -> Column:
        if aliases:
            names = F.transform(names, resolve_alias)
        has_required = F.size(F.array_except(F.lit(required), names)) == 0
        return F.when(
            has_required & (F.size(F.array_distinct(names)) == F.size(names)), names
        )

    return validate_header


def with_header(files: DataFrame, rule: HeaderRule) -> DataFrame:
    """Add each file's column names as `header`, which is null if the file is rejected."""
    names = F.split(ascii_lower(split_lines(F.col("content"), limit=2)[0]), ",")
    return files.withColumn("header", names).withColumn("header", rule(F.col("header")))


def parse_lines(files: DataFrame, schema: StructType, rule: HeaderRule) -> DataFrame:
    """Parse files into one row per line, skipping empty lines and valid headers.

    Each row has its file's columns except `content`, its `line_no` and the schema's columns. A
    malformed line also has its `raw_line` and a `reason` naming the first failed check: header,
    quotes, field_count or number. Both are null for valid lines.
    """
    file_cols = [name for name in files.columns if name != "content"]
    expected = F.lit([name.lower() for name in schema.names])
    header = F.col("header")
    fields = F.col("fields")
    raw_line = F.col("raw_line")
    positions = F.transform(
        expected, lambda name: F.array_position(header, name).cast("int")
    )
    split_files = with_header(files, rule).select(
        *file_cols,
        split_lines(F.col("content")).alias("lines"),
        F.when(header.isNotNull(), F.size(header)).alias("width"),
        positions.alias("places"),
    )
    lines = (
        split_files.select(
            *file_cols, "width", "places", F.posexplode("lines").alias("at", "raw_line")
        )
        .filter((raw_line != "") & ((F.col("at") > 0) | F.col("width").isNull()))
        .repartition("file_name", F.floor(F.col("at") / _LINES_PER_CHUNK))
        .withColumn("fields", split_fields(raw_line))
        .withColumns(
            {
                name: field_value(F.get(fields, F.col("places")[index] - 1))
                for index, name in enumerate(schema.names)
            }
        )
    )
    has_cast_error = F.lit(False)
    for field in schema:
        if not isinstance(field.dataType, StringType):
            has_cast_error |= (
                F.col(field.name).isNotNull() & _cast_field(field).isNull()
            )
    reason = (
        F.when(F.col("width").isNull(), "header")
        .when(fields.isNull(), "quotes")
        .when(F.size(fields) != F.col("width"), "field_count")
        .when(has_cast_error, "number")
    )
    return lines.withColumn("reason", reason).select(
        *file_cols,
        (F.col("at") + 1).alias("line_no"),
        *(_cast_field(field).alias(field.name) for field in schema),
        "reason",
        F.when(F.col("reason").isNotNull(), raw_line).alias("raw_line"),
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if isinstance(field.dataType, IntegerType):
        return parse_integer(raw_value)
    return raw_value.try_cast(field.dataType)
