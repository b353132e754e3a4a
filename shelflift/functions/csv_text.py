"""Strict validation and parsing of single-line RFC 4180 CSV records.

``from_csv`` tolerates stray quotes and accepts numbers such as ``1e3``, so these expressions are
needed to detect malformed lines. All regex quantifiers are possessive: matching takes linear time
and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required text format for each data type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]++",
    LongType: r"-?[0-9]++",
    DecimalType: r"-?[0-9]++(?:\.[0-9]++)?",
    BooleanType: r"(?i:true|false)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Check that the line is one correctly quoted record of ``num_fields`` fields; false if null."""
    return line.isNotNull() & line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )


def split_raw_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field; null if it is empty."""
    unquoted = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``; null if it is malformed, invalid or out of range.

    Decimals are rounded half away from zero to the scale of their type.
    """
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
