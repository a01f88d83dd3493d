"""Parse JSON objects into typed columns without altering their values.

Reading a JSON value as a string loses its type: `"[1]"` looks like an array, and `1.50` is normalized to `1.5`.
To avoid this, a well-formed document is tagged first. Every string, including keys, is prefixed with `'`, and
every number becomes a string of its first character, a `'` and its original literal. The first character of any
value read as a string then identifies its JSON type, regardless of nesting depth or sibling values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeflux.functions.columns import any_of

CORRUPT_RECORD_COL = "_unparsed_json"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
}
TAG = "'"

# JSON numbers that Spark reformats when reading them as strings, such as 1.50, 1e3 and -0.
_LOSSY_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0"
)
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def quote_numbers(text: Column, field_names: Sequence[str]) -> Column:
    """Quote numbers in the given fields that Spark would otherwise reformat. The JSON may be malformed."""
    field_pattern = "|".join(rf"\Q{name}\E" for name in field_names if "\\" not in name)
    if not field_pattern:
        return text
    return F.regexp_replace(
        text,
        rf'"((?:{field_pattern})"\s*:\s*)({_LOSSY_NUMBER_PATTERN})(?=\s*[,}}])',
        '"$1"$2"',
    )


def tag_json(text: Column) -> Column:
    """Add type tags to the strings and numbers of a well-formed JSON document."""
    return F.regexp_replace(
        text, rf'"({_STRING_BODY})"|(([-0-9])[-+.0-9eE]*+)', f'"$3{TAG}$1$2"'
    )


def untag_json(tagged: Column) -> Column:
    """Convert a tagged object or array back to plain JSON."""
    return F.regexp_replace(
        tagged, rf'("){TAG}({_STRING_BODY}")|".{TAG}([^"]*+)"', "$1$2$3"
    )


def _extract_scalar_text(value: Column) -> Column:
    """Return the text of a tagged string, number or boolean."""
    return F.substr(value, F.instr(value, TAG) + 1)


def infer_json_type(value: Column) -> Column:
    """Return 'string', 'boolean', 'struct', 'array', 'bigint' or 'double' for a tagged value, and null for null."""
    first_char = F.left(value, F.lit(1))
    is_bigint = (
        value.rlike(rf"{TAG}-?[0-9]+\z")
        & _extract_scalar_text(value).try_cast("bigint").isNotNull()
    )
    return (
        F.when(first_char == TAG, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(is_bigint, "bigint")
        .when(value.isNotNull(), "double")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def parse_tagged_object(tagged: Column) -> Column:
    """Parse a tagged object into a map of untagged keys to tagged values. Duplicate keys keep their last value."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = F.reverse(F.map_keys(fields))
        values = F.reverse(F.map_values(fields))
        distinct_keys = F.array_distinct(F.map_keys(fields))
        last_values = F.transform(
            distinct_keys,
            lambda key: F.element_at(values, F.array_position(keys, key).cast("int")),
        )
        return F.map_from_arrays(
            F.transform(distinct_keys, _extract_scalar_text), last_values
        )

    return _evaluate_once(F.from_json(tagged, "map<string,string>"), deduplicate_keys)


def _fields(value: Column, schema: StructType) -> Column:
    string_schema = StructType(
        [StructField(TAG + name, StringType()) for name in schema.names]
    )
    return F.from_json(F.when(value.rlike(r"\A\s*\{"), value), string_schema)


def _parse_tagged_array(value: Column) -> Column:
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def _get_declared_field_type(
    declared_type: DataType | None, name: str | None = None
) -> DataType | None:
    if name is None:
        return (
            declared_type.elementType if isinstance(declared_type, ArrayType) else None
        )
    return (
        declared_type[name].dataType
        if isinstance(declared_type, StructType) and name in declared_type.names
        else None
    )


def _parse_scalar(value: Column, target_type: DataType, is_declared: bool) -> Column:
    is_nested = F.left(value, F.lit(1)).isin("{", "[")
    if isinstance(target_type, StringType):
        text = F.when(~is_nested, _extract_scalar_text(value))
        return text if is_declared else text.otherwise(untag_json(value))
    if isinstance(target_type, (BooleanType, NumericType)):
        number_pattern = (
            rf"\A[-0-9]{TAG}-?[0-9]+\z"
            if isinstance(target_type, IntegralType)
            else r"\A[-0-9]"
        )
        matches_type = (
            value.isin("true", "false")
            if isinstance(target_type, BooleanType)
            else value.rlike(number_pattern)
        )
        return F.when(matches_type, _extract_scalar_text(value).try_cast(target_type))
    if isinstance(target_type, (MapType, VariantType)):
        return F.from_json(
            F.when(is_nested, untag_json(value)), target_type.simpleString()
        )
    return F.when(
        value.startswith(TAG), _extract_scalar_text(value).try_cast(target_type)
    )


def _parse_value(
    value: Column, target_type: DataType, declared_type: DataType | None
) -> Column:
    if isinstance(target_type, ArrayType):
        return F.transform(
            _parse_tagged_array(value),
            lambda item: _parse_value(
                item, target_type.elementType, _get_declared_field_type(declared_type)
            ),
        )
    if not isinstance(target_type, StructType):
        return _parse_scalar(value, target_type, declared_type is not None)

    def build_struct(fields: Column) -> Column:
        parsed_fields = [
            _parse_value(
                fields[TAG + field.name],
                field.dataType,
                _get_declared_field_type(declared_type, field.name),
            ).alias(field.name)
            for field in target_type
        ]
        return F.when(fields.isNotNull(), F.struct(*parsed_fields))

    return _evaluate_once(_fields(value, target_type), build_struct)


def _is_type_mismatch(
    value: Column, target_type: DataType, declared_type: DataType | None
) -> Column:
    def has_field_mismatch(fields: Column) -> Column:
        field_mismatches = [
            _is_type_mismatch(
                fields[TAG + field.name],
                field.dataType,
                _get_declared_field_type(declared_type, field.name),
            )
            for field in target_type
        ]
        return F.when(fields.isNotNull(), any_of(field_mismatches))

    if isinstance(target_type, ArrayType):
        is_mismatch = F.exists(
            _parse_tagged_array(value),
            lambda item: _is_type_mismatch(
                item, target_type.elementType, _get_declared_field_type(declared_type)
            ),
        )
    elif isinstance(target_type, StructType):
        is_mismatch = _evaluate_once(_fields(value, target_type), has_field_mismatch)
    else:
        is_mismatch = _parse_scalar(
            value, target_type, declared_type is not None
        ).isNull()
    return value.isNotNull() & F.coalesce(is_mismatch, F.lit(True))


def parse_object(
    text: Column, schema: StructType, declared_schema: StructType | None = None
) -> Column:
    """Parse a well-formed JSON object into a struct.

    A value that does not match its field's type becomes null without affecting other values. String fields
    accept strings, numbers and booleans verbatim. Those not in `declared_schema`, which defaults to `schema`,
    were inferred from mixed types, and also accept objects and arrays as JSON strings.
    """
    return _parse_value(
        tag_json(text), schema, schema if declared_schema is None else declared_schema
    )


def has_type_mismatch(
    text: Column, schema: StructType, declared_schema: StructType | None = None
) -> Column:
    """Check whether `parse_object` would convert any non-null value to null."""
    return _evaluate_once(
        tag_json(text),
        lambda tagged: _is_type_mismatch(
            tagged, schema, schema if declared_schema is None else declared_schema
        ),
    )


def is_compatible_type(inferred_type: DataType, target_type: DataType) -> bool:
    """Check whether all JSON values of the inferred type match the target type, so any parser can read them."""
    if isinstance(target_type, StructType) and isinstance(inferred_type, StructType):
        common_fields = [
            field for field in target_type if field.name in inferred_type.names
        ]
        return all(
            is_compatible_type(inferred_type[field.name].dataType, field.dataType)
            for field in common_fields
        )
    if isinstance(target_type, ArrayType) and isinstance(inferred_type, ArrayType):
        return is_compatible_type(inferred_type.elementType, target_type.elementType)
    return inferred_type in (target_type, NullType()) or (
        inferred_type,
        target_type,
    ) == (LongType(), DoubleType())
