"""Parsing, schema inference and field profiling for JSON objects in a string column."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeflux.functions.columns import ARRIVAL_COL
from lakeflux.functions.json import (
    STRICT_JSON_OPTIONS,
    TAG,
    CORRUPT_RECORD_COL,
    infer_json_type,
    parse_tagged_object,
    quote_numbers,
    tag_json,
    untag_json,
)
from lakeflux.operators.frames import with_column_evaluated_once

logger = logging.getLogger(__name__)

JSON_OBJECT_COL = "json_object"

_END_SENTINEL = "_end_of_text"
_RESERVED_NAMES = frozenset({"", ARRIVAL_COL, CORRUPT_RECORD_COL})

# Matches a quoted field name (left unchanged) or a type name emitted by `schema_of_variant`.
_SCHEMA_TOKEN_PATTERN = re.compile(r"`(?:[^`]|``)*`|\b(OBJECT(?=<)|DECIMAL\(\d+,\d+\))")
_STORED_TYPES = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE"}
# Maximum nesting depth for per-value type inference in objects with duplicate keys.
_MAX_REPAIR_DEPTH = 4


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in dict.fromkeys(names)]
    )


def with_json_object(
    df: DataFrame, text: Column, fields: Sequence[str] = (), probed: Sequence[str] = ()
) -> DataFrame:
    """Add `json_object`, a struct of `fields` as strings, or null unless `text` is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is parsed
    as the middle element of an array, between two sentinels holding its checksum. The text is a single value
    only if both sentinels are found in place and there is no parse error.

    The struct also includes the `probed` fields, which are cheaper to read but only suitable for null checks.
    """
    envelope_schema = (
        StructType()
        .add(
            "items", ArrayType(_build_string_schema([*fields, *probed, _END_SENTINEL]))
        )
        .add(CORRUPT_RECORD_COL, "string")
    )
    checksum = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_END_SENTINEL}":"'), checksum, F.lit('"}'))
    items = F.concat_ws(",", sentinel, quote_numbers(text, fields), sentinel)
    document = F.concat(F.lit('{"items":['), items, F.lit("]}"))
    parsed = with_column_evaluated_once(
        df, JSON_OBJECT_COL, F.from_json(document, envelope_schema, STRICT_JSON_OPTIONS)
    )
    header, payload, trailer = (
        F.expr(f"get({JSON_OBJECT_COL}.items, {index})") for index in range(3)
    )
    is_valid = (
        F.col(JSON_OBJECT_COL)[CORRUPT_RECORD_COL].isNull()
        & (header[_END_SENTINEL] == checksum)
        & (trailer[_END_SENTINEL] == header[_END_SENTINEL])
    )
    return parsed.withColumn(JSON_OBJECT_COL, F.when(is_valid, payload))


def _build_representative_variant(value: Column, max_depth: int) -> Column:
    """Build a variant with the same schema as a tagged value that the variant parser rejects for duplicate keys.

    A nested value that still has duplicate keys after `max_depth` levels is typed as a string and loaded as JSON.
    """
    is_nested = value.rlike(r"\A\s*[\[{]")
    scalar_json = F.when(value.startswith(TAG), '""').otherwise(
        F.coalesce(F.substring_index(value, TAG, -1), F.lit("null"))
    )
    parsed = F.try_parse_json(
        F.when(is_nested, untag_json(value)).otherwise(scalar_json)
    )
    if not max_depth:
        return F.coalesce(parsed, F.parse_json(F.lit('""')))
    items = F.transform(
        F.from_json(value, "array<string>"),
        lambda item: _build_representative_variant(item, max_depth - 1),
    )
    fields = F.transform_values(
        parse_tagged_object(value),
        lambda _, field: _build_representative_variant(field, max_depth - 1),
    )
    repaired = F.when(value.startswith("["), F.to_variant_object(items)).otherwise(
        F.to_variant_object(fields)
    )
    return F.coalesce(parsed, repaired)


def infer_merged_schema(text: Column, allow_duplicate_keys: bool = True) -> Column:
    """Aggregate well-formed JSON objects into a merged schema string for `parse_inferred_schema`.

    Disabling `allow_duplicate_keys` gives a much smaller query plan, but skips objects with duplicate keys
    (see `has_duplicate_keys`).
    """
    parsed = F.try_parse_json(text)
    return F.schema_of_variant_agg(
        F.coalesce(
            parsed, _build_representative_variant(tag_json(text), _MAX_REPAIR_DEPTH)
        )
        if allow_duplicate_keys
        else parsed
    )


def has_duplicate_keys(text: Column) -> Column:
    """Check whether a well-formed JSON object has duplicate keys at any depth."""
    return text.isNotNull() & F.try_parse_json(text).isNull()


def _to_storable_type(data_type: DataType) -> DataType | None:
    if isinstance(data_type, ArrayType):
        element_type = _to_storable_type(data_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    if not isinstance(data_type, StructType):
        return (
            StringType()
            if isinstance(data_type, (VariantType, NullType))
            else data_type
        )
    fields: dict[str, StructField] = {}
    for field in sorted(data_type, key=lambda field: field.name != field.name.lower()):
        if field.name.lower() in fields or field.name.lower() in _RESERVED_NAMES:
            logger.warning(
                "The JSON field %r is not loaded, because its name is taken.",
                field.name,
            )
        elif (field_type := _to_storable_type(field.dataType)) is not None:
            fields[field.name.lower()] = StructField(field.name, field_type)
    return StructType(list(fields.values())) if fields else None


def parse_inferred_schema(schema_string: str | None) -> StructType:
    """Parse the result of `infer_merged_schema`. Decimals become doubles, and mixed-type values are variants."""
    if not schema_string or not schema_string.startswith("OBJECT"):
        return StructType()
    ddl = _SCHEMA_TOKEN_PATTERN.sub(
        lambda token: (
            _STORED_TYPES[token[1].partition("(")[0]] if token[1] else token[0]
        ),
        schema_string,
    )
    return DataType.fromDDL(ddl)


def to_storable_schema(schema: StructType) -> StructType:
    """Convert variant and null types to strings, and drop empty structs and fields with conflicting names."""
    return _to_storable_type(schema) or StructType()


def find_conflicting_names(
    inferred_schema: StructType, loaded_schema: StructType
) -> list[str]:
    """Return the top-level fields that are not loaded because their name is reserved or differs only in case."""
    unavailable_names = _RESERVED_NAMES | {name.lower() for name in loaded_schema.names}
    return [
        name
        for name in inferred_schema.names
        if name not in loaded_schema.names and name.lower() in unavailable_names
    ]


def profile_fields(df: DataFrame, text: Column, period_col: str) -> DataFrame:
    """Profile each top-level field of the JSON objects in `text`, grouped by `period_col`.

    Returns `field_name`; `inferred_type`; `filled` and `unfilled`, the number of objects in the period with and
    without a value for the field; and `is_new`, true if no earlier period has the field.
    """
    objects = with_json_object(df, text).filter(F.col(JSON_OBJECT_COL).isNotNull())
    fields = objects.select(
        period_col,
        F.posexplode_outer(parse_tagged_object(tag_json(text))).alias(
            "_place", "field_name", "_value"
        ),
    )
    typed_fields = fields.withColumn("_kind", infer_json_type(F.col("_value")))
    # Count each object once: on its first field, or under a null field name if it is empty.
    field_stats = typed_fields.groupBy(period_col, "field_name").agg(
        F.collect_set("_kind").alias("_kinds"),
        F.count("_kind").alias("filled"),
        F.count_if(F.coalesce("_place", F.lit(0)) == 0).alias("_objects"),
    )
    observed_types = F.sort_array("_kinds")
    inferred_type = F.when(F.size(observed_types) == 1, observed_types[0]).when(
        observed_types == F.lit(["bigint", "double"]), "double"
    )
    return field_stats.select(
        period_col,
        "field_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        "filled",
        (
            F.sum("_objects").over(Window.partitionBy(period_col)) - F.col("filled")
        ).alias("unfilled"),
        (
            F.col(period_col)
            == F.min(period_col).over(Window.partitionBy("field_name"))
        ).alias("is_new"),
    ).filter(F.col("field_name").isNotNull())
