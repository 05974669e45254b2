"""Column expressions for parsing CSV text. Multiline records are not supported.

Spark's CSV reader silently repairs stray quotes and does not report line numbers. These
expressions validate each line independently, so a malformed line can be quarantined with a reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A-?[0-9]++\z"


def split_lines(content: Column, limit: int = -1) -> Column:
    """Split file content on LF or CRLF, stripping any leading byte-order mark.

    A positive `limit` caps the number of elements; the last one holds the rest of the file.
    """
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.split(without_bom.otherwise(content), r"\r?\n", limit)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), raw_fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty, whether quoted or not."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_integer(value: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit int; null if invalid or out of range."""
    return F.when(value.rlike(_INTEGER), value.try_cast("int"))
