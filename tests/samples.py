"""Small input tables for tests. All data is synthetic, including the malformed JSON and edge-case strings."""

import json
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

MAX_INT64 = 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

LOADS = ["9.5", "10.5", "100", "1700000001.5", "1700000002.5", "1700000003000.1"]
TEXTS = [
    None,
    "",
    " ",
    "　\t",
    "plain",
    " plain\n",
    "Plain",
    "​plain",
    "\x85é\xa0",
    "\U0001f415",
    "￮",
    "~",
]
NAMES = [
    *TEXTS,
    "Unknown",
    "unnamed CROSS",
    "x",
    "n" * 101,
    *(f"Breed {i}" for i in range(150)),
]
GROUPS = [None, " ", "Toy", "toy", " Toy", "Hound", "Hound", "Working", "it's ${odd}"]
RANGES = [
    *(
        None,
        "",
        " ",
        "14",
        "2.7 - 4.5",
        "NaN - 8",
        "up to 9",
        "Male: 16 - 18; Female: 14 - 16",
        "30 - 10",
        "45 – 90",
    ),
    *(
        "0",
        "0 - 1",
        "10 - 10",
        "25",
        "45",
        "120 - 120",
        "１２ - １４",
        "3 - 5 kg",
        "\t7 - 9\n",
        "007",
        "1.-2",
        "5 -6",
    ),
    *(
        "9" * 20 + " - 5",
        f"{MAX_INT64} - {MAX_INT64}",
        *(f"{low} - {low + 5}" for low in range(4, 70, 3)),
    ),
]
LIFE_SPANS = [
    *(
        None,
        "",
        "12",
        "12 years",
        "8 - 15 Years",
        "9 - 11 Year",
        "9 - 11 YEARS",
        "8 years - 10 years",
        "20 year",
    ),
    *(
        "14 - 10 years",
        "10 - 12\xa0years",
        "10 - 12\tyears",
        "120 months",
        "40 - 50 years",
        "1years",
    ),
    *(f"{low} - {low + 3} years" for low in range(6, 15)),
]
TRAITS = [
    *(
        "Friendly",
        "friendly",
        " FRIENDLY ",
        "Unfriendly",
        "Loyal",
        "Calm",
        "Gentle",
        "good-natured",
        "Alert",
    ),
    *(
        "EVEN tempered",
        "Fun-loving",
        "Aggressive",
        "Strong-Willed",
        "Friendly; Calm",
        "unstable",
        "calm2",
        "écalm",
    ),
    *(
        "",
        " ",
        "x",
        "t" * 51,
        "o'brave",
        "a=b`c",
        "100%_sure",
        "ВЕСЁЛЫЙ",
        "温和",
        "\U0001f415 dog",
        "￮",
        "a\xa0b",
    ),
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>resting</html>",
    '[{"id": 1',
    '{"id": 1}',
    "[1]",
    '[{"id": 1}, null]',
    "[[]]",
]
MALFORMED_BODIES += [
    "[] []",
    "[]]",
    "[],[]",
    "null",
    '"[]"',
    "[{'id': 1}]",
    '[{"id": 01}]',
]
JSON_VALUES = [
    None,
    7,
    -3,
    2.5,
    "7",
    "",
    True,
    [],
    [1, "a"],
    {},
    {"deep": {"er": 1}},
    {"metric": 5},
    2**63,
    MAX_INT64,
]
NUMBERS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    0.05,
    0.1,
    1.0,
    2.0,
    3.0,
    50.0,
    51.0,
    30000.0,
]


def sample_folder(scale_factor: str) -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as Parquet, using the schema of the sample table with the same name."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pq.read_schema(sample_folder("sf0.001") / f"{table_name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def raw_row(
    breed_id: int | None, load: str = "1.5", row_id: str | None = None, **fields
) -> dict:
    """Build a raw row whose defaults pass every row-level check. ``fields`` overrides the defaults."""
    defaults = {
        "name": f"Breed {breed_id}",
        "temperament": "Loyal, Calm",
        "life_span": "10 - 12 years",
        "weight__metric": "20 - 24",
        "height__metric": "40 - 50",
    }
    return (
        defaults
        | fields
        | {
            "id": breed_id,
            "_dlt_load_id": load,
            "_dlt_id": row_id or f"{load}/{breed_id}",
        }
    )


def response(
    response_id: int,
    body,
    load: str = "2.5",
    status: int | None = 200,
    run_at: datetime | None = None,
):
    """Build an API response row, serializing ``body`` to JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "load_id": load,
        "run_at": run_at or datetime(2025, 1, 31, 2, 0, 5),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with many nulls, duplicates, ties and boundary values, plus a hot key."""
    rng = random.Random(1)
    tables = {
        **_make_breed_tables(rng),
        **_make_monitoring_tables(rng),
        **_make_config_tables(rng),
        **_make_tpch_tables(rng),
    }
    return tables | {
        "raw_archive": _make_archive_rows(rng, tables["breed_raw"]),
        "breed_profiles": _make_profile_rows(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near the start of March or of daylight saving time, usually on a ten-minute boundary."""
    base_time = rng.choice(
        [datetime(2025, 2, 28, 22), datetime(2025, 3, 9), datetime(2025, 3, 9)]
    )
    return base_time + timedelta(
        minutes=10 * rng.randrange(30), microseconds=rng.choice([0, 0, 0, 1, 999_999])
    )


def _random_record(rng: random.Random) -> dict:
    def random_traits() -> str | None:
        return (
            rng.choice([", ", ","]).join(
                rng.choices(TRAITS, k=rng.choice([0, 1, 3, 5, 7]))
            )
            or None
        )

    def random_ranges() -> dict | None:
        return (
            {"imperial": rng.choice(RANGES), "metric": rng.choice(RANGES)}
            if rng.random() < 0.95
            else None
        )

    return {
        "id": rng.choice(
            [7, rng.choice([None, -5, 0, MAX_INT64]), *rng.choices(range(1, 200), k=4)]
        ),
        "name": rng.choice(NAMES),
        "breed_group": rng.choice(GROUPS),
        "life_span": rng.choice(LIFE_SPANS),
        **{name: random_traits() for name in ("temperament", "origin", "bred_for")},
        **{
            name: rng.choice(TEXTS)
            for name in ("country_code", "description", "history", "reference_image_id")
        },
        **{name: random_ranges() for name in ("weight", "height")},
    }


def _make_breed_tables(rng: random.Random) -> dict[str, list[dict]]:
    def flatten_record(record: dict) -> dict:
        nested_fields = ("weight", "height")
        return record | {
            f"{name}__{unit}": text
            for name in nested_fields
            for unit, text in (record[name] or {}).items()
        }

    def add_load_metadata(records: list[dict], prefix: str) -> list[dict]:
        return [
            row | {"_dlt_load_id": rng.choice(LOADS), "_dlt_id": f"{prefix}{i}"}
            for i, row in enumerate(records)
        ]

    def random_body() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(MALFORMED_BODIES)
        fields = ["id", "name", "weight", "Name", "extra", "a.b", "weight__metric"]
        records = [
            _random_record(rng) | {rng.choice(fields): rng.choice(JSON_VALUES)}
            for _ in range(rng.randrange(5))
        ]
        return f" {json.dumps(records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5)}\r\n"

    records = [flatten_record(_random_record(rng)) for _ in range(300)]
    resent_records = [
        row | rng.choice([{}, {"history": rng.choice(TEXTS)}])
        for row in rng.choices(records, k=200)
    ]
    raw_rows = add_load_metadata(
        records + resent_records + [raw_row(900, temperament=", ".join(TRAITS * 3))],
        "r",
    )
    images = [
        None,
        {"url": "", "size": None},
        {"url": None, "size": {"width": 1, "height": None}},
    ]
    alt_name_lists = [None, [], ["b", None, "a", "a"]]
    new_records = [
        _random_record(rng)
        | {"image": rng.choice(images), "alt_names": rng.choice(alt_name_lists)}
        for _ in range(120)
    ]
    tied_rows = [
        row | {"name": "Tied", "temperament": "Fierce"} for row in raw_rows[:30]
    ]
    statuses = [200, 200, 200, 200, 399, 400, None]
    return {
        "breed_raw": _with_duplicates(rng, raw_rows),
        "breed_incoming": _with_duplicates(
            rng, add_load_metadata(new_records, "s") + tied_rows
        ),
        "api_responses": [
            response(
                response_id,
                random_body(),
                rng.choice([*LOADS, *"5678"]),
                rng.choice(statuses),
                _random_timestamp(rng),
            )
            for response_id in range(-5, 200)
        ],
    }


def _make_archive_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    def make_archive_row(archive_id: int) -> dict:
        load_id = rng.choice(LOADS)
        records = rng.choices(
            [row for row in raw_rows if row["_dlt_load_id"] == load_id],
            k=rng.randrange(5),
        )
        records = [
            row
            | rng.choice(
                [{}] * 8 + [{"name": "Altered"}, {"_dlt_id": f"lost{archive_id}"}]
            )
            for row in records
        ]
        row_ids = [row["_dlt_id"] for row in records]
        return {
            "archive_id": archive_id,
            "load_id": load_id,
            "archived_at": rng.choice(
                [_random_timestamp(rng)] * 4 + [datetime(2999, 1, 1)]
            ),
            "body": rng.choice(
                [json.dumps(records)] * 5 + [rng.choice(MALFORMED_BODIES)]
            ),
            "row_ids": rng.choice(
                [row_ids] * 6 + [None, row_ids[:1], [None, *row_ids[1:]]]
            ),
        }

    return [make_archive_row(i) for i in range(150)]


def _make_profile_rows(rng: random.Random) -> list[dict]:
    def random_list(make_element) -> list | None:
        return rng.choice(
            [
                None,
                *(
                    [
                        rng.choice([None, make_element(), make_element()])
                        for _ in range(n)
                    ]
                    for n in (0, 1, 3)
                ),
            ]
        )

    def random_texts() -> list | None:
        return random_list(lambda: rng.choice(TEXTS))

    def make_profile(record_id: int) -> dict:
        registrations = random_list(
            lambda: {"varieties": random_list(lambda: {"colors": random_texts()})}
        )
        nested_fields = {
            "alt_names": random_texts(),
            "care": rng.choice([None, {"screenings": random_texts()}]),
        }
        return {
            "record_id": record_id,
            "load_id": rng.choice(LOADS),
            "registrations": registrations,
            **nested_fields,
        }

    return _with_duplicates(rng, [make_profile(i) for i in range(60)])


def _make_monitoring_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_load_run(load_id: str) -> dict:
        start = _random_timestamp(rng)
        end = rng.choice(
            [
                None,
                *(start + timedelta(seconds=seconds) for seconds in (5, 30, 30.000001)),
            ]
        )
        status = rng.choice(["success", "success", "Success", "error", None])
        return {
            "load_id": load_id,
            "started_at": start,
            "finished_at": end,
            "status": status,
        }

    def make_test_result() -> dict | None:
        result = {
            "unique_id": rng.choice([None, "a", "a", "A", "b", "c"]),
            "status": rng.choice(
                [
                    "pass",
                    "pass",
                    "fail",
                    "fail",
                    "warn",
                    "FAIL",
                    "error",
                    "skipped",
                    None,
                ]
            ),
            "execution_time": rng.choice(NUMBERS),
        }
        return result if rng.random() < 0.95 else None

    def make_test_run(run_id: int) -> dict:
        results = (
            [make_test_result() for _ in range(rng.randrange(7))]
            if rng.random() < 0.9
            else None
        )
        environment = {
            "deployment_id": rng.choice([1, 1, 2]),
            "target": rng.choice(["dev", "prod", None]),
        }
        return {
            "run_id": run_id,
            "finished_at": _random_timestamp(rng),
            "results": results,
            **environment,
        }

    def make_log_entry(entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "deployment_id": rng.choice([1, 1, 2, 3]),
            "logged_at": _random_timestamp(rng),
            "received_at": _random_timestamp(rng),
            "resource_type": rng.choice(
                ["global", "global", "global", "function", None]
            ),
            "component": rng.choice(
                ["data-tests", "data-tests", "ingestion", "docs", None]
            ),
            "severity": rng.choice(
                ["ERROR", "ERROR", "ERROR", "error", "WARNING", None]
            ),
            "summary": rng.choice(
                [None, {"failed": None}, {"failed": 0}, {"failed": 2}, {"failed": 1}]
            ),
        }

    february_run = {
        "started_at": datetime(2025, 2, 25),
        "finished_at": datetime(2025, 2, 26),
        "status": "success",
    }
    return {
        "load_runs": [
            {"load_id": LOADS[1], **february_run},
            *map(make_load_run, [*LOADS[2:], "rowless"]),
        ],
        "test_runs": [make_test_run(i) for i in range(200)],
        "service_logs": _with_duplicates(rng, [make_log_entry(i) for i in range(800)]),
    }


def _make_config_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_rule(rule_id: int) -> dict:
        kinds = [
            None,
            "matches",
            "not_null",
            "unique",
            "accepted_values",
            "between",
            "length_between",
        ]
        columns = [
            None,
            "absent",
            "BREED_ID",
            "breed_id",
            "breed_name",
            "breed_group",
            "weight_kg_max",
        ]
        return {
            "rule_id": rule_id,
            "kind": rng.choice(kinds),
            "column_name": rng.choice(columns),
            "min_value": rng.choice([None, 0.0, 5.0, 9.5, -INFINITY]),
            "max_value": rng.choice([None, 9.0, 45.0, INFINITY]),
            "strictly": rng.choice([None, False, True]),
            "accepted": rng.choice(
                [None, [], [None], ["Toy", None, "7", "it's ${odd}", "\\"]]
            ),
            "where_group": rng.choice([None, None, "Toy", "absent", "it's ${odd}"]),
            "severity": rng.choice([None, "warn", "WARN", "error"]),
        }

    keywords = [*TRAITS, None, "%", "_", ".", "(", "end", "ly, "]
    weights = [
        {
            "lexicon": rng.choice("ab"),
            "trait": rng.choice(keywords),
            "weight": rng.choice([None, -2, 0, 1, 3]),
        }
        for _ in range(80)
    ]
    return {
        "quality_rules": [make_rule(i) for i in range(60)],
        "trait_weights": [*weights, {"lexicon": "unusable", "trait": " ", "weight": 1}],
    }


def _make_tpch_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_key() -> int | None:
        return rng.choice([None, *range(30)])

    def make_line_item() -> dict:
        return {
            "l_orderkey": rng.randrange(30),
            "l_partkey": random_key(),
            "l_linenumber": rng.choice([None, 1, 2, 3]),
            **{
                f"l_{name}": rng.choice(NUMBERS)
                for name in ("quantity", "extendedprice", "discount", "tax")
            },
            "l_returnflag": rng.choice([None, "A", "R", "R", "r"]),
            "l_linestatus": rng.choice(TEXTS),
            "l_shipdate": rng.choice([None, _random_timestamp(rng)]),
        }

    def make_event() -> dict:
        return {
            "event_id": rng.randrange(2),
            "ts": rng.choice([None, datetime(2025, 1, 1)]),
            "user_id": random_key(),
            "event_type": rng.choice([None, "\U0001f415", "￮"]),
            "value": rng.choice([None, NAN, INFINITY, 1.0]),
            "props": rng.choice(TEXTS),
        }

    nan_price_item = make_line_item() | {"l_returnflag": "N", "l_extendedprice": NAN}
    texts = [
        None,
        "",
        "WITHOUT",
        "of  the",
        "Of The license",
        "x" * 100_000 + " with the",
    ]
    return {
        "lineitem": _with_duplicates(
            rng, [nan_price_item, *(make_line_item() for _ in range(300))]
        ),
        "orders": [{"o_orderkey": i, "o_custkey": random_key()} for i in range(25)],
        "part": [{"p_partkey": i} for i in range(30)],
        "customer": [{"c_custkey": i} for i in range(40)],
        "events": _with_duplicates(rng, [make_event() for _ in range(400)]),
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        "labels": [{"doc_id": i} for i in range(4, 8)],
    }
