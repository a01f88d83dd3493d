"""Small input tables consisting mostly of edge cases. All data, including the malformed text, is synthetic."""

import hashlib
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakeflux.plans.datasets import COLUMNS, ORDER_FIELDS

# This local time does not exist in the test session's time zone because of daylight saving time.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

ORDER_IDS = [
    "a",
    "A",
    "a ",
    "",
    "é",
    "\U0001f600",
    "\uffee",
    *(f"k{index}" for index in range(25)),
]
CUSTOMER_IDS = [None, "", "c1", "C1", "c2"]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.5",
    "2024-03-10T02:30:00.500000",
    "2024-03-10T02:30:00.1234567",
    "2024-03-10T02:30:00\n",
    "2024-03-10T24:00:00",
    "2024-03-10T23:59:60",
    "2024-02-30T10:00:00",
    "2023-11-05T01:15:00",
    "2023-11-05 01:15:00",
    "1500-01-01T00:00:00",
    "10/03/2024 02:30",
    "٢٠٢٤-03-10T02:30:00",
]
ORDER_VALUES = [
    None,
    "",
    "5",
    "007",
    "-40",
    " 75",
    "75\n",
    "+3",
    "12,50",
    "999999999",
    "1000000000",
    "٥",
]
PRIORITIES = [
    None,
    "",
    "LOW",
    "low",
    " HIGH",
    "N/A",
    "a+b%20c",
    "x=${y}'s\\",
    "01",
    "1",
    "null",
    "né",
    "[*]",
]

MALFORMED_LINES = [
    "",
    " \t",
    "upload interrupted",
    '{"orderid": "cut',
    '{"orderid": "k1"} trailing',
    '{"orderid": "k1"}{"orderid": "k2"}',
    '{"orderid": "k1"},{"orderid": "k2"}',
    '{"orderid": "k1"}]',
    "{'orderid': 'k1'}",
    '[{"orderid": "k1"}]',
    "null",
    "12",
    "{}",
    "one\rline",
    ' { "orderid" : 77 , "order_value" : -12 } ',
]
SCHEMA_EVOLUTION_FIELDS = [
    {},
    {"channel": "café", "note": 'two\nlines, "order_value": 1.50,'},
    {"discount": 5, "shipping": {"zone": "Z1", "express": True}},
    {"discount": 2.5, "shipping": {"express": "yes"}, "referrer": None},
    {"discount": "ten", "shipping": "post", "basket": "none"},
    {"basket": []},
    {
        "basket": [
            {"sku": "s", "qty": 2},
            {"sku": "s", "qty": 2},
            {"qty": "3"},
            None,
            4,
            {"sku": "t", "qty": 1.5},
        ]
    },
    {"odd name.x": 1, "nothing": {}, "Priority": "shadow"},
    {"odd name.x": 2**70, "tags": ["x", 1]},
]


def _generate_order(rng: random.Random, order_id: str | None) -> tuple:
    return (
        order_id,
        rng.choice(CUSTOMER_IDS),
        rng.choice(TIMESTAMP_STRINGS),
        rng.choice(ORDER_VALUES),
        rng.choice(PRIORITIES),
    )


def _generate_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    stored_orders = [_generate_order(rng, order_id) for order_id in ORDER_IDS[:18]]
    stored_orders += [
        ("moves", "c1", None, "1", "RETIRED"),
        ("goes", "c1", "2020-01-01T00:00:00", "1", "GONE"),
    ]
    changes = [
        (rng.choice([1, 2, 4]), *_generate_order(rng, rng.choice(ORDER_IDS)))
        for _ in range(90)
    ]
    changes += [(4, *change[1:]) for change in changes[:10]]
    changes += [
        (2, *_generate_order(rng, None)),
        (7, *_generate_order(rng, None)),
        (1, *_generate_order(rng, "moves")),
        (1, *stored_orders[-1]),
    ]
    deletes = [
        (rng.choice([None, "unknown", *ORDER_IDS]), rng.choice([1, 2, 4, 5, 6]))
        for _ in range(24)
    ]
    return {
        "stored_orders": stored_orders,
        "order_changes": [
            (change_id, *change)
            for change_id, change in zip(rng.sample(range(-50, 500), 200), changes)
        ],
        "order_deletes": [*deletes, *deletes[:3], ("goes", 5), (None, 9)],
    }


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    def generate_body(extra_fields: list[dict]) -> str:
        records = [
            dict(
                zip(ORDER_FIELDS, _generate_order(rng, rng.choice([None, *ORDER_IDS])))
            )
            for _ in range(9)
        ]
        lines = [
            json.dumps({**record, **rng.choice(extra_fields)}) for record in records
        ]
        lines += [lines[0], *rng.sample(MALFORMED_LINES, 5)]
        rng.shuffle(lines)
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(lines) + rng.choice(["", line_ending])

    def make_timestamp(offset_minutes: int) -> datetime:
        return DST_GAP_TIMESTAMP + timedelta(minutes=offset_minutes)

    return [
        ("top.json", 2, make_timestamp(-60), generate_body([{}])),
        ("m=1/rewritten.json", 2, make_timestamp(-5), generate_body([{}])),
        ("m=1/same time.json", 2, make_timestamp(-5), generate_body([{}])),
        ("m=10/empty.json", 2, make_timestamp(0), ""),
        (
            "m=10/empty.json",
            3,
            make_timestamp(0),
            generate_body(SCHEMA_EVOLUTION_FIELDS),
        ),
        ("m=1/tie.json", 3, make_timestamp(0), generate_body(SCHEMA_EVOLUTION_FIELDS)),
        (
            "m=1/late.json",
            3,
            make_timestamp(-90),
            generate_body(SCHEMA_EVOLUTION_FIELDS),
        ),
        (
            "m=1/rewritten.json",
            3,
            make_timestamp(10),
            generate_body(SCHEMA_EVOLUTION_FIELDS),
        ),
        (
            "m=10/a/b/c/[x]{y}*+%20é.json",
            3,
            make_timestamp(10),
            generate_body(SCHEMA_EVOLUTION_FIELDS),
        ),
        (
            "m=1/late.json",
            7,
            make_timestamp(45),
            generate_body(SCHEMA_EVOLUTION_FIELDS),
        ),
        ("top.json", 7, make_timestamp(-70), generate_body(SCHEMA_EVOLUTION_FIELDS)),
        ("no records/blank.json", 7, make_timestamp(50), "\r\n \n"),
    ]


def _generate_trips(rng: random.Random, count: int, months: list[tuple]) -> list[tuple]:
    pickups = [
        None,
        DST_GAP_TIMESTAMP,
        datetime(2023, 11, 5, 1, 15),
        datetime(2023, 10, 31, 23, 59),
        datetime(987, 6, 5),
    ]
    trips = []
    for _ in range(count):
        pickup, month = rng.choice(pickups), rng.choice(months)
        dropoff = rng.choice(
            [
                None,
                *(
                    [pickup + timedelta(minutes=duration) for duration in (-1, 0, 40)]
                    if pickup
                    else []
                ),
            ]
        )
        amounts = [None] if month == ("2023", "3") else [None, -4.5, 0.0, 12.25, 31.1]
        amounts += [float("nan"), float("inf")] if month == ("2023", "11") else []
        measures = (
            rng.choice([None, 1, 2]),
            rng.choice([None, 1]),
            rng.choice([None, 2.5]),
            rng.choice(amounts),
        )
        vendor = rng.choice([None, "", "V1", "v1"])
        trip_type = rng.choice([None, "", "metered", "pool/van"])
        trips.append(
            (
                vendor,
                pickup,
                dropoff,
                *measures,
                rng.choice(amounts),
                1,
                *month,
                trip_type,
            )
        )
    return trips + trips[:9] + trips[:3]


def _generate_inventory_tables(rng: random.Random) -> dict[str, list[tuple]]:
    watermarks = {
        "s3://a/": "2024-03-10 02:30:00+00:00",
        "s3://a/raw/": "2024-03-10 02:30:01+00:00",
        "s3://a/raw/m=1/": "2024-03-10 02:30:00.5+00:00",
        "s3://a/Raw/": "2024-02-30 00:00:00+00:00",
        "s3://a/r_w%/": None,
        "s3://b/raw/": "2024-03-10 02:30:00+01:00",
        "s3://b/é \U0001f600/": "2024-03-10 02:29:59+00:00",
        "s3://retired/": "2024-03-10 02:30:00+00:00",
    }
    checkpoints = {
        path: json.dumps({"last_processed_time_stamp_of_file": watermark}, indent=1)
        for path, watermark in watermarks.items()
    }
    checkpoints["s3://b/Raw/"] = checkpoints["s3://a/"][:-1]
    checkpoints["s3://b/r_w%/"] = checkpoints["s3://a/"] + " and more"
    sources = [
        *(path for path in checkpoints if "retired" not in path),
        "s3://b/raw/m=1/",
        "s3://c/nothing/",
    ]
    prefixes = ["", "raw", "raw/", "Raw/", "r_w%/", "row1/", "é \U0001f600/"]
    names = [
        "",
        "x.json",
        "_SUCCESS",
        ".x",
        "m=1/",
        "m=1/\uffee",
        "m=1/\U0001f600",
        "m=10/d/x",
        "empty/",
        "/x",
    ]
    listing = [
        (
            key,
            bucket,
            DST_GAP_TIMESTAMP + timedelta(seconds=rng.randrange(-1, 3)),
            rng.choice([0, 7, 2**33]),
        )
        for bucket in "ab"
        for key in sorted(
            {prefix + name for prefix in prefixes for name in names} - {""}
        )
    ]
    return {
        "object_listing": listing + listing[::4],
        "ingest_sources": [
            (path, "tbl_orders" if "raw" in path else "TBL_ORDERS") for path in sources
        ],
        "checkpoint_docs": [
            (f"{hashlib.sha256(path.encode()).hexdigest()}.json", checkpoints[path])
            for path in checkpoints
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema_ddl in COLUMNS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    months = [
        ("2023", "10"),
        ("2023", "11"),
        ("2023", "03"),
        ("2023", "3"),
        ("", "10"),
        (None, "10"),
        (None, ""),
    ]
    trip_tables = {
        "taxi_trips": _generate_trips(rng, 150, months),
        "late_trips": _generate_trips(rng, 40, [*months[::4], ("2024", "01")]),
    }
    landing_tables = {"landing_files": _generate_landing_files(rng)}
    tables = {
        **trip_tables,
        **landing_tables,
        **_generate_order_tables(rng),
        **_generate_inventory_tables(rng),
    }
    return write_tables(
        output_dir, {**tables, "delete_files": _generate_landing_files(rng)}
    )
