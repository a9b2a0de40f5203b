"""Strict validation, parsing and schema inference for CSV lines.

Spark's ``from_csv`` accepts stray quotes, padding and loosely formatted numbers, gives no rejection reason,
and misparses lines that follow a multi-megabyte line. Lines are instead validated with regular expressions,
then split and cast. Fields are comma-delimited, may be double-quoted and never span lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from fareline.feeds import YELLOW

# Yellow CSV files predate the airport fee.
YELLOW_CSV_SCHEMA = StructType(
    [field for field in YELLOW.schema if field.name != "airport_fee"]
)

# Possessive quantifiers never backtrack, which keeps matching linear on malformed input of any length.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_PATTERN = '[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_PATTERN})'
_INTEGER_PATTERN = "-?[0-9]{1,18}"
_NUMBER_PATTERN = "-?[0-9]++(?:[.][0-9]++)?"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_INFERRED_TYPES = {
    "empty": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def parse_lines(lines: DataFrame, schema: StructType = YELLOW_CSV_SCHEMA) -> DataFrame:
    """Parse ``line_text``, adding the schema's typed columns and a rejection ``reason``.

    The reason is the first failed check among ``field_count``, ``timestamp`` and ``number``, or null for
    a valid line. Empty fields, quoted or not, become null. Whitespace is not trimmed.
    """
    if unsupported := [
        field.name for field in schema if field.dataType not in _INFERRED_TYPES.values()
    ]:
        raise ValueError(
            f"only string, bigint, double and timestamp_ntz columns can be checked, not {unsupported}"
        )

    def build_patterns(data_type: DataType, pattern: str) -> dict[str, str]:
        return {
            field.name: _nullable_field_pattern(pattern)
            for field in schema
            if field.dataType == data_type
        }

    line = F.col("line_text")
    timestamp_patterns = build_patterns(TimestampNTZType(), _TIMESTAMP_PATTERN)
    numeric_patterns = build_patterns(DoubleType(), _NUMBER_PATTERN) | build_patterns(
        LongType(), _INTEGER_PATTERN
    )

    def line_matches(patterns: dict[str, str]) -> Column:
        return _full_match(
            line, ",".join(patterns.get(name, _FIELD_PATTERN) for name in schema.names)
        )

    # Fast path: most lines are valid and only evaluate the first pattern.
    format_error = (
        F.when(line_matches(timestamp_patterns | numeric_patterns), None)
        .when(~line_matches({}), "field_count")
        .when(~line_matches(timestamp_patterns), "timestamp")
        .otherwise("number")
    )
    raw_exprs = {
        name: f"nullif(get(_fields, {position}), '')"
        for position, name in enumerate(schema.names)
    }
    cast_exprs = [
        f"try_cast({raw_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]
    # A timestamp can match the format but still be invalid, in which case the cast returns null.
    has_invalid_ts = (
        " OR ".join(
            f"(`{name}` IS NULL AND {raw_exprs[name]} IS NOT NULL)"
            for name in timestamp_patterns
        )
        or "false"
    )
    reason_expr = f"if(NOT _misshapen <=> 'field_count' AND ({has_invalid_ts}), 'timestamp', _misshapen) AS reason"
    return (
        lines.withColumns({"_misshapen": format_error, "_fields": split_fields(line)})
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", reason_expr)
        .drop("_misshapen", "_fields")
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    # Lines never contain a newline, so it is safe to use as a temporary field delimiter.
    unquoted = F.regexp_replace(
        terminated, f'"({_QUOTED_CONTENT_PATTERN})",|({_UNQUOTED_PATTERN}),', "\n$1$2"
    )
    parsed_fields = F.split(
        F.substr(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(2)), "\n"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        _full_match(terminated, f"(?:{_FIELD_PATTERN},)++"), parsed_fields
    )


def is_data_line() -> Column:
    """Return a predicate on numbered lines that excludes headers and empty lines."""
    return F.expr("line_no > 1 AND line_text != ''")


def infer_field_types(
    lines: DataFrame,
    num_fields: int = len(YELLOW_CSV_SCHEMA),
    per: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Count non-empty values and infer the narrowest type that fits them, per file and field number.

    Uses every data line with ``num_fields`` correctly quoted fields. Files with no such lines still appear in the output.
    """
    value = F.col("value")
    # Each type has its own bit flag, so a field's type can be inferred from the bitwise OR of its values' flags.
    type_flag = (
        F.when(value == "", 0)
        .when(_full_match(value, _INTEGER_PATTERN), 1)
        .when(_full_match(value, _NUMBER_PATTERN), 2)
        .when(
            _full_match(value, _TIMESTAMP_PATTERN)
            & value.try_cast("timestamp_ntz").isNotNull(),
            4,
        )
        .otherwise(8)
    )
    return (
        lines.withColumn(
            "fields", F.when(is_data_line(), split_fields(F.col("line_text")))
        )
        .withColumn(
            "fields",
            F.expr(
                f"if(size(fields) = {num_fields}, fields, array_repeat('', {num_fields}))"
            ),
        )
        .select(*per, F.posexplode("fields").alias("position", "value"))
        .groupBy(*per, "position")
        .agg(
            F.bit_or(type_flag).alias("kinds"),
            F.count_if(value != "").alias("value_count"),
        )
        .selectExpr(
            *per,
            "position + 1 AS field_no",
            "CASE WHEN kinds = 0 THEN 'empty' WHEN kinds = 1 THEN 'bigint' WHEN kinds <= 3 THEN 'double'"
            " WHEN kinds = 4 THEN 'timestamp' ELSE 'string' END AS inferred_type",
            "value_count",
        )
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema with lowercase names from the files' shared header and the narrowest types that fit all lines."""
    headers = lines.filter("line_no = 1").select(
        split_fields(F.lower("line_text")).alias("names")
    )
    header, other_header = headers.agg(F.min("names"), F.max("names")).first()
    if header is None or header != other_header:
        raise ValueError(
            f"the files do not share one header: {header} and {other_header}"
        )
    field_types = dict(
        infer_field_types(lines, len(header), per=())
        .select("field_no", "inferred_type")
        .collect()
    )
    schema = StructType()
    for field_no, name in enumerate(header, 1):
        schema.add(
            re.sub(r"[^a-z0-9]+", "_", name) or f"field_{field_no}",
            _INFERRED_TYPES[field_types[field_no]],
        )
    return schema


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _nullable_field_pattern(pattern: str) -> str:
    return f'(?:{pattern}|"(?:{pattern})?"|)'
