import json
import random

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflux.functions.json import is_compatible_type, has_type_mismatch, parse_object
from lakeflux.operators.json_objects import (
    JSON_OBJECT_COL,
    infer_merged_schema,
    profile_fields,
    parse_inferred_schema,
    to_storable_schema,
    with_json_object,
)
from tests.helpers import collect_sorted
from tests.odd_tables import MALFORMED_LINES


def _parse_json_strict(line: str) -> object:
    """Parse JSON in Python, preserving numeric literals as strings. Return None for malformed input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def _generate_corrupted_lines(count: int) -> set[str]:
    """Return sample JSON lines plus fuzzed variants with a few characters replaced, inserted or deleted."""
    rng = random.Random(3)
    seed_lines = [
        '{"k": "a\\"b", "v": -12.50}',
        '{"v":1e3,"o":{"v":[0.10,null]},"k":"x"}',
        '{"k":true , "v" : -0 }',
    ]
    fragments = [
        "",
        "",
        *"{}[]\":,\\ \t'.-+e01",
        "NaN",
        "null",
        '{"k":1}',
        '],"items":[',
    ]
    lines = set(seed_lines)
    while len(lines) < count:
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.choice([0, 1, 1, 4]) :]
            )
        lines.add(line)
    return lines


def test_with_json_object_matches_strict_parser(frame):
    lines_df = frame(
        "line string",
        *[(line,) for line in _generate_corrupted_lines(4000) | set(MALFORMED_LINES)],
    )
    parsed = dict(
        with_json_object(lines_df, F.col("line"), ["k", "v"])
        .select("line", JSON_OBJECT_COL)
        .collect()
    )
    expected = {
        line: obj
        for line in parsed
        if isinstance(obj := _parse_json_strict(line), dict)
    }
    assert len(expected) > 200
    assert {line for line, obj in parsed.items() if obj is not None} == expected.keys()
    for line, obj in expected.items():
        for field_name in ("k", "v"):
            if isinstance(obj.get(field_name), str | None):
                assert parsed[line][field_name] == obj.get(field_name), line


def test_type_mismatch_nulls_only_the_affected_value(frame):
    schema = StructType.fromDDL(
        "id string, price double, box struct<open boolean>, items array<struct<qty bigint>>"
    )
    lines_df = frame(
        "line string",
        ('{"id": 1.50, "price": 2, "box": {"open": true}, "items": [{"qty": 1}]}',),
        (
            '{"price": "2", "box": {"open": 1}, "items": [7, {"qty": 1.5}, {"qty": 3}], "id": 2e0}',
        ),
        ('{"price": [1], "box": [], "items": {"qty": 1}, "id": {"a":1}}',),
    )
    line_col = F.col("line")
    assert lines_df.select(
        parse_object(line_col, schema), has_type_mismatch(line_col, schema)
    ).collect() == [
        (("1.50", 2.0, (True,), [(1,)]), False),
        (("2e0", None, (None,), [None, (None,), (3,)]), True),
        ((None, None, None, None), True),
    ]


def test_strings_are_not_coerced_to_other_types(frame):
    texts = [
        "'",
        "1'2",
        "true",
        "[1]",
        '{"a": 1}',
        '\\"-1.50',
        "",
        "\u2028\n" + "\\" * 30_000,
    ]
    lines_df = frame(
        "line string",
        *[(json.dumps({"text": text, "list": [text], "n": text}),) for text in texts],
    )
    schema = StructType.fromDDL("text string, list array<string>, n double")
    parsed_df = lines_df.select(parse_object(F.col("line"), schema))
    assert [tuple(row[0]) for row in parsed_df.collect()] == [
        (text, [text], None) for text in texts
    ]


def test_inference_merges_all_lines_into_storable_schema(frame):
    lines_df = frame(
        "line string",
        (
            '{"n": 1, "x": 1, "mixed": 1, "none": null, "nested": {"a": [{"b": true}]}, "OBJECT<VOID>": 1, "e": {}}',
        ),
        (
            '{"n": 2, "x": 0.5, "mixed": "1", "nested": {"a": [{"c": "d"}]}, "N": "clash", "_arrival": 1, "": 1}',
        ),
        ('{"twice": true, "twice": false}',),
        ('{"nested": {"a": [], "a": [{"d": "x", "d": -1}]}, "beside": [true]}',),
    )
    schema = to_storable_schema(
        parse_inferred_schema(
            lines_df.agg(infer_merged_schema(F.col("line"))).first()[0]
        )
    )
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        "n": "bigint",
        "x": "double",
        "mixed": "string",
        "none": "string",
        "twice": "boolean",
        "nested": "struct<a:array<struct<b:boolean,c:string,d:bigint>>>",
        "beside": "array<boolean>",
        "OBJECT<VOID>": "bigint",
    }


def test_inference_on_empty_input_returns_empty_schema(frame):
    assert (
        parse_inferred_schema(
            frame("line string").agg(infer_merged_schema(F.col("line"))).first()[0]
        )
        == StructType()
    )


def test_only_equal_or_wider_types_are_compatible(spark):
    inferred_schema = StructType.fromDDL("n bigint, s struct<x array<double>>")
    assert is_compatible_type(
        inferred_schema,
        StructType.fromDDL("n double, s struct<x array<double>>, absent boolean"),
    )
    assert not is_compatible_type(inferred_schema, StructType.fromDDL("s string"))
    assert not is_compatible_type(
        inferred_schema, StructType.fromDDL("s struct<x array<bigint>>")
    )
    assert not is_compatible_type(inferred_schema, StructType.fromDDL("n int"))


def test_profile_fields_counts_object_with_duplicate_keys_once(frame):
    lines_df = frame(
        "day int, line string",
        (1, '{"a": 1.0, "a": 2.0}'),
        (1, "{}"),
        (2, '{"a": -0, "A": [{"b": 1}]}'),
    )
    assert collect_sorted(profile_fields(lines_df, F.col("line"), "day")) == [
        Row(1, "a", "double", 1, 1, True),
        Row(2, "A", "array", 1, 0, True),
        Row(2, "a", "bigint", 1, 0, False),
    ]
