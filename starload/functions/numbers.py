"""Arithmetic, aggregate and hash expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 52


def ratio(numerator: Column | str, denominator: str, strict: bool = False) -> Column:
    """Return the quotient as a double. Division by zero is null, or fails the job if `strict`."""
    quotient = F.try_divide(numerator, denominator)
    if not strict:
        return quotient
    zero_division_error = F.raise_error(f"cannot divide by {denominator}: it is 0")
    return F.when(F.col(denominator) == 0, zero_division_error).otherwise(quotient)


def total(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def row_count() -> Column:
    """Count the rows in a group."""
    return F.count(F.lit(1))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash that, unlike plain `xxhash64`, distinguishes (null, 1) from (1, null)."""
    return F.xxhash64(
        F.lit(seed), *columns, *(F.col(name).isNull() for name in columns)
    )


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 64 - _DOUBLE_BITS) + 0.5) / float(
        1 << _DOUBLE_BITS
    )


def salted_row_hash(columns: Sequence[str]) -> Column:
    """Hash rows salted with their partition id, spreading even duplicates from different partitions.

    The hash depends on a row's values and partition but not on its position within the partition,
    so a task retried after executor loss routes every row to the same destination.
    """
    return F.xxhash64(F.spark_partition_id(), *columns)
