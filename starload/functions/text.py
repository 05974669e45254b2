"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_PUNCTUATION = r"[\x00-\x7F&&[^a-z0-9]]"


def prefix_before(text: Column | str, delimiter: str) -> Column:
    """Return the text before the first literal `delimiter`, or the whole text if there is none."""
    return F.substring_index(text, delimiter, 1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII letters and remove non-alphanumeric ASCII, preserving other characters."""
    return F.regexp_replace(ascii_lower(text), _ASCII_PUNCTUATION, "")


def has_text(column: str) -> Column:
    """Return whether the column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def join_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in order; empty if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
