"""Schema evolution: merging new fields into a schema, and losslessly casting rows to a target schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeflux.functions.columns import column
from lakeflux.functions.text import iso_timestamp, whole_number

Parsers = Mapping[str, Callable[[Column], Column]]

_BIGINT_DIGITS = 19


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def merge_types(existing: DataType, incoming: DataType) -> DataType:
    """Recursively add new fields from `incoming` to `existing`. On conflict, `existing` takes precedence.

    Field names are matched case-insensitively, as in Spark tables.
    """
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(merge_types(existing.elementType, incoming.elementType))
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        return existing
    merged: dict[str, StructField] = {}
    for field in [*existing, *incoming]:
        base_field = merged.get(field.name.lower(), field)
        merged[field.name.lower()] = StructField(
            base_field.name, merge_types(base_field.dataType, field.dataType)
        )
    return StructType(list(merged.values()))


def _parse_string(text: Column, target: DataType) -> Column:
    if isinstance(target, TimestampNTZType):
        return iso_timestamp(text)
    if isinstance(target, IntegralType):
        return whole_number(text, _BIGINT_DIGITS).try_cast(target)
    converted = text.try_cast(target)
    if isinstance(target, DecimalType):
        return F.when(
            text.rlike(rf"\A-?[0-9]+(\.[0-9]{{0,{target.scale}}}0*)?\z"), converted
        )
    if isinstance(target, DateType):
        return F.when(converted.cast("string") == text, converted)
    return converted


def _try_lossless_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to the target type, returning null if the cast would be lossy."""
    if isinstance(source, StringType):
        return _parse_string(value, target)
    if isinstance(source, (StructType, ArrayType, MapType)) and isinstance(
        target, StringType
    ):
        return F.to_json(value)
    converted = value.try_cast(target)
    if isinstance(source, (MapType, NullType)) or isinstance(target, StringType):
        return converted
    return F.when(converted.try_cast(source) == value, converted)


def _convert_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    source_fields = _fields_by_name(source)
    values = []
    for field in target:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            value = F.lit(None).cast(field.dataType)
        else:
            value = _convert(
                get_field(source_field.name),
                source_field.dataType,
                field.dataType,
                field.name,
            )
        values.append(value.alias(field.name))
    return values


def _convert(value: Column, source: DataType, target: DataType, name: str) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_convert_fields(value.getField, source, target)),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda item: _convert(item, source.elementType, target.elementType, name),
        )
    if (
        isinstance(source, MapType)
        and isinstance(target, MapType)
        and source.keyType == target.keyType
    ):
        return F.transform_values(
            value,
            lambda _, item: _convert(item, source.valueType, target.valueType, name),
        )
    message = F.concat(
        F.lit(f"A value of {name} does not fit {target.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(_try_lossless_cast(value, source, target), F.raise_error(message)),
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` exactly to `schema`. Missing fields become null; an invalid or lossy cast fails the job."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(_convert_fields(column, df.schema, schema))


def _build_cast_expressions(
    df: DataFrame, schema: StructType, parsers: Parsers
) -> dict[str, Column]:
    target_fields = _fields_by_name(schema)
    cast_exprs = {}
    for field in df.schema:
        target = target_fields.get(field.name.lower(), field).dataType
        if field.name in parsers:
            cast_exprs[field.name] = parsers[field.name](column(field.name)).try_cast(
                target
            )
        elif isinstance(target, AtomicType) and target != field.dataType:
            cast_exprs[field.name] = _try_lossless_cast(
                column(field.name), field.dataType, target
            )
    return cast_exprs


def cast_or_null(
    df: DataFrame, schema: StructType, parsers: Parsers | None = None
) -> DataFrame:
    """Cast columns that have an atomic type in `schema`, returning null for invalid or lossy casts.

    `parsers` overrides the built-in conversion for the given columns.
    """
    return df.withColumns(_build_cast_expressions(df, schema, parsers or {}))


def first_uncastable_column(
    df: DataFrame, schema: StructType, parsers: Parsers | None = None
) -> Column:
    """Return the name of the first column that `cast_or_null` would fail to cast, or null if all casts succeed."""
    cast_failures = [
        F.when(column(name).isNotNull() & value.isNull(), name)
        for name, value in _build_cast_expressions(df, schema, parsers or {}).items()
    ]
    return F.coalesce(*cast_failures, F.lit(None).cast("string"))
