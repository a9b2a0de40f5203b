"""Conform input files to a declared schema, with checks for schema drift and lossy casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructType,
)

# Beyond this magnitude, doubles cannot represent every integer exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def conform_to_schema(
    df: DataFrame, target_schema: StructType | None, *passthrough_cols: str
) -> DataFrame:
    """Select and cast the columns of ``target_schema`` in order, followed by ``passthrough_cols``.

    Name matching is case-sensitive. Missing columns become typed nulls and extra columns are dropped.
    If ``target_schema`` is None, ``df`` is returned unchanged. Casts can lose data, so check
    ``lossy_cast_conditions`` first.
    """
    if target_schema is None:
        return df
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"cast({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in target_schema
    ]
    return df.selectExpr(*casts, *passthrough_cols)


def detect_schema_drift(
    source_schema: StructType, target_schema: StructType
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the names of the columns that conforming would drop and of those it would fill with nulls."""
    dropped = tuple(
        name for name in source_schema.names if name not in target_schema.names
    )
    missing = tuple(
        name for name in target_schema.names if name not in source_schema.names
    )
    return dropped, missing


def lossy_cast_conditions(
    source_schema: StructType, target_schema: StructType
) -> dict[str, str]:
    """Map each column with a potentially lossy cast to a SQL predicate matching values the cast would change."""
    conditions = {
        field.name: _lossy_cast_condition(
            f"`{field.name}`", source_schema[field.name].dataType, field.dataType
        )
        for field in target_schema
        if field.name in source_schema.names
    }
    return {name: condition for name, condition in conditions.items() if condition}


def _lossy_cast_condition(
    column: str, source_type: DataType, target_type: DataType
) -> str | None:
    if source_type == target_type or isinstance(source_type, NullType):
        return None
    if isinstance(target_type, DoubleType) and isinstance(
        source_type, (IntegralType, FloatType)
    ):
        out_of_range = (
            f"{column} NOT BETWEEN -{_MAX_EXACT_DOUBLE_INT} AND {_MAX_EXACT_DOUBLE_INT}"
        )
        return out_of_range if isinstance(source_type, LongType) else None
    if isinstance(target_type, LongType) and isinstance(
        source_type, (DoubleType, FloatType)
    ):
        return f"NOT (rint({column}) = {column} AND {column} >= -pow(2, 63) AND {column} < pow(2, 63))"
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    if isinstance(source_type, StringType):
        return f"{column} IS NOT NULL AND {cast_expr} IS NULL"
    return f"NOT (try_cast({cast_expr} AS {source_type.simpleString()}) <=> {column})"
