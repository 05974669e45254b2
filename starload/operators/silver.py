"""Column derivations that transform landing rows into silver rows without a shuffle."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import ratio
from starload.functions.text import prefix_before
from starload.operators.frames import find_column


@dataclass(frozen=True)
class Prefix:
    """A category derived from the substring of `source` before the first `delimiter`."""

    name: str
    source: str
    delimiter: str

    def column(self) -> Column:
        """Return the prefix expression."""
        return prefix_before(self.source, self.delimiter)


@dataclass(frozen=True)
class Ratio:
    """A ratio of two columns. Division by zero returns null, or fails the load if `strict`."""

    name: str
    numerator: str
    denominator: str
    strict: bool = False

    def column(self) -> Column:
        """Return the ratio expression."""
        return ratio(self.numerator, self.denominator, self.strict)


@dataclass(frozen=True)
class Cast:
    """A cast of an existing column to `data_type`."""

    name: str
    data_type: str

    def column(self) -> Column:
        """Return the cast expression."""
        return F.col(self.name).cast(self.data_type)


Derivation = Prefix | Ratio | Cast


def apply_derivations(df: DataFrame, derivations: Iterable[Derivation]) -> DataFrame:
    """Apply the derivations in order.

    An existing column, matched case-insensitively, is replaced in place and keeps its casing.
    """
    for derivation in derivations:
        column_name = find_column(df, derivation.name) or derivation.name
        df = df.withColumn(column_name, derivation.column())
    return df
