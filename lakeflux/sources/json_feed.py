"""Parse and validate JSON Lines records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeflux.errors import TooManyValuesError
from lakeflux.functions.columns import ARRIVAL_COL, any_of, parse_column_names
from lakeflux.functions.json import is_compatible_type, has_type_mismatch, parse_object
from lakeflux.operators.frames import with_column_evaluated_once
from lakeflux.operators.json_objects import (
    JSON_OBJECT_COL,
    infer_merged_schema,
    has_duplicate_keys,
    parse_inferred_schema,
    to_storable_schema,
    find_conflicting_names,
    with_json_object,
)
from lakeflux.operators.quality import first_failed_check
from lakeflux.operators.schema import merge_types

# Reasons for quarantining a line.
MALFORMED = "malformed"
MISSING_KEY = "no_key"
TYPE_MISMATCH = "unfit_value"
NAME_CONFLICT = "name_taken"

# The inferred schema string only reaches this length when data values, such as IDs, are used as field names.
_MAX_SHAPE_LENGTH = 4_000_000


def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(f"struct<{ddl}>")


@dataclass(frozen=True)
class FeedProfile:
    """Line counts and inferred schema of a batch. `is_complete` is true if `inferred` covers every value."""

    records: int
    skipped_lines: int
    inferred: StructType
    is_complete: bool = False

    def vouches_for(self, schema: StructType) -> bool:
        """Return whether every value in the fields of `schema` is known to match its field's type."""
        return self.is_complete and is_compatible_type(self.inferred, schema)


@dataclass(frozen=True)
class JsonFeed:
    """A feed with one JSON object per line.

    Attributes:
        fields: DDL for the columns included in every batch. These string fields accept any value verbatim;
            in all other declared string fields, an object or array is a type mismatch.
        optional_fields: DDL declaring the types of fields that become columns once they appear in the data.
        required: fields that must be non-null for a record to be valid.
        infer: whether to infer columns for undeclared fields.
        keep_unfit: whether to load a record with an incompatible value, replacing the value with null, as well
            as quarantining it. By default it is only quarantined, so that it cannot overwrite a valid row.
    """

    fields: str = ""
    optional_fields: str = ""
    required: Sequence[str] = ()
    infer: bool = True
    keep_unfit: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "required", parse_column_names(self.required))

    def check(self, df: DataFrame, string_fields: Sequence[str] = ()) -> DataFrame:
        """Add `reason` (null for valid records) and the requested top-level fields as strings, in a single parse."""
        checked_df = self._checked(df, string_fields)
        return checked_df.select(
            *df.columns,
            "reason",
            *[F.col(JSON_OBJECT_COL)[name].alias(name) for name in string_fields],
        )

    def check_for_loading(self, df: DataFrame) -> DataFrame:
        """Add `reason`, retaining the declared string fields from the same parse for reuse by `records`."""
        return self._checked(df, self._text_fields())

    def text_records(
        self, df: DataFrame, string_fields: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid records with the requested fields as strings."""
        return (
            self.check(df, string_fields)
            .filter(F.col("reason").isNull())
            .drop("reason", "line")
        )

    def census(self, df: DataFrame) -> FeedProfile:
        """Count the valid and rejected lines in a checked batch, and infer the schema of the valid records.

        Raises:
            TooManyValuesError: if the records have far more distinct fields than a table can support.
        """
        is_valid = F.col("reason").isNull()
        counts = [F.count_if(is_valid), F.count("reason")]
        if not self.infer:
            return FeedProfile(*df.agg(*counts).first(), StructType())
        valid_json = F.when(is_valid, F.col("line"))

        def infer_schema(allow_duplicate_keys: bool) -> Column:
            return F.left(
                infer_merged_schema(valid_json, allow_duplicate_keys),
                F.lit(_MAX_SHAPE_LENGTH),
            )

        record_count, skipped_count, duplicate_key_rows, schema_str = df.agg(
            *counts, F.count_if(has_duplicate_keys(valid_json)), infer_schema(False)
        ).first()
        if duplicate_key_rows:
            [schema_str] = df.agg(infer_schema(True)).first()
        if len(schema_str) == _MAX_SHAPE_LENGTH:
            raise TooManyValuesError(
                "The batch has too many different fields. Declare those to load; turn off infer."
            )
        return FeedProfile(
            record_count,
            skipped_count,
            parse_inferred_schema(schema_str),
            is_complete=not duplicate_key_rows,
        )

    def schema(
        self, inferred: StructType, stored: StructType | None = None
    ) -> StructType:
        """Return the read schema for a batch. Type precedence is declared, then stored, then inferred."""
        inferred_names = {name.lower() for name in inferred.names}
        known_schema = merge_types(
            _parse_schema(self.optional_fields), stored or StructType()
        )
        matched_schema = StructType(
            [field for field in known_schema if field.name.lower() in inferred_names]
        )
        return merge_types(
            merge_types(_parse_schema(self.fields), matched_schema),
            to_storable_schema(inferred),
        )

    def records(
        self, checked_df: DataFrame, schema: StructType, profile: FeedProfile
    ) -> DataFrame:
        """Return the records to load from the output of `check_for_loading`, with a column per field and `_arrival`."""
        valid_df = checked_df.filter(F.col("reason").isNull())
        typed_schema = self._beyond_text_fields(schema)
        if not self.keep_unfit:
            valid_df = valid_df.filter(~any_of(self._doubts(schema, profile).values()))
        if typed_schema.fields:
            line = F.col("line")
            parsed = (
                F.from_json(line, typed_schema)
                if profile.vouches_for(typed_schema)
                else parse_object(line, typed_schema, self._declared())
            )
            valid_df = with_column_evaluated_once(valid_df, "_typed", parsed)
        fields = [
            F.col("_typed" if name in typed_schema.names else JSON_OBJECT_COL)[
                name
            ].alias(name)
            for name in schema.names
        ]
        return valid_df.select(*fields, ARRIVAL_COL)

    def bad_lines(
        self, checked_df: DataFrame, schema: StructType, profile: FeedProfile
    ) -> DataFrame | None:
        """Return the lines that `records` drops or cannot fully parse, each with its `reason`.

        Returns None if there are none. Records are reparsed only if the profile cannot rule out type mismatches
        or name conflicts.
        """
        checks = self._doubts(schema, profile)
        classified_df = checked_df.withColumn(
            "reason", F.coalesce("reason", first_failed_check(checks))
        )
        invalid_df = classified_df.filter(F.col("reason").isNotNull()).drop(
            ARRIVAL_COL, JSON_OBJECT_COL
        )
        return (
            invalid_df
            if profile.skipped_lines or (checks and not invalid_df.isEmpty())
            else None
        )

    def _checked(self, df: DataFrame, string_fields: Sequence[str]) -> DataFrame:
        parsed = F.col(JSON_OBJECT_COL)
        missing_required = any_of(parsed[name].isNull() for name in self.required)
        parsed_df = with_json_object(
            df, F.col("line"), string_fields, probed=self.required
        )
        return parsed_df.withColumn(
            "reason",
            first_failed_check(
                {MALFORMED: parsed.isNull(), MISSING_KEY: missing_required}
            ),
        )

    def _declared(self) -> StructType:
        return merge_types(
            _parse_schema(self.fields), _parse_schema(self.optional_fields)
        )

    def _text_fields(self) -> list[str]:
        return [
            field.name
            for field in _parse_schema(self.fields)
            if isinstance(field.dataType, StringType)
        ]

    def _beyond_text_fields(self, schema: StructType) -> StructType:
        string_fields = self._text_fields()
        return StructType(
            [field for field in schema if field.name not in string_fields]
        )

    def _doubts(self, schema: StructType, profile: FeedProfile) -> dict[str, Column]:
        line = F.col("line")
        typed_schema = self._beyond_text_fields(schema)
        checks = {}
        if (
            profile.records
            and typed_schema.fields
            and not profile.vouches_for(typed_schema)
        ):
            checks[TYPE_MISMATCH] = has_type_mismatch(
                line, typed_schema, self._declared()
            )
        if conflicting_names := find_conflicting_names(profile.inferred, schema):
            checks[NAME_CONFLICT] = F.arrays_overlap(
                F.json_object_keys(line), F.lit(conflicting_names)
            )
        return checks
