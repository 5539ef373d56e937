"""Generate small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cartmill.datasets import (
    DATASETS,
    DOUBLE,
    INT,
    SESSIONS,
    STRING,
    TIMESTAMP,
    Dataset,
    Field,
)
from cartmill.sources.folder import SCHEMAS

_ARROW_TYPES = {
    STRING: pa.string(),
    INT: pa.int32(),
    DOUBLE: pa.float64(),
    TIMESTAMP: pa.timestamp("us"),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}

# DST edge cases: in the test time zone, the first timestamp is nonexistent and the second is ambiguous.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 9, 23, 59, 59),
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 3, 10),
    datetime(2023, 12, 31, 23, 0),
    datetime(2024, 7, 1, 12, 0, 1),
]
STORED_VALUES = {
    STRING: [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "É",
        "x_y",
        "x y",
        "\U0001f6d2",
        "～",
        'q",\n',
    ],
    INT: [None, 0, 1, 2, 3, 10, -4],
    DOUBLE: [None, 0.0, 1.005, 2.675, -0.005, 0.004, 64.0, 0.0005, 12345678.9],
    TIMESTAMP: [None, *TIMES],
}
RAW_VALUES = {
    STRING: [
        "",
        " ",
        "a",
        "A",
        "\ta ",
        "é",
        "x,y",
        'q"',
        '""',
        "a\nb",
        "a\r\n",
        "b\\",
        "None",
        "\U0001f6d2" * 6,
    ],
    INT: [
        "",
        "0",
        "1",
        "2",
        "+2",
        "007",
        " 3 ",
        "-4",
        "3.0",
        "1e3",
        "2147483648",
        "٣",
        "1_0",
    ],
    DOUBLE: [
        "",
        "0",
        "-0.0",
        "64",
        "6.4e1",
        " .5 ",
        "5.",
        "5e-4",
        "2e23",
        "1e999",
        "12,50",
        "NaN",
        "1d",
        "0x1p3",
    ],
    TIMESTAMP: [
        *[
            "",
            "2024-03-10 02:30:00",
            "2024-3-10 2:30:0",
            "3/10/2024 2:30",
            "03/10/2024",
            "2024-3-10",
            " 3/10/2024\t",
        ],
        *[
            "2/30/2024",
            "1/5/18",
            "1/5/2018 3:04:05",
            "2018-01-05T03:04:05",
            "1/5/2018 24:00",
            "1/1/0000",
            "1/2/0003",
        ],
        *["2018-01-05 03:04:60", "3/10/2024\n", "1/5/2018  3:04"],
    ],
}
MALFORMED_BODIES = [
    '[{"a": 1}',
    '{"detail": "busy"}',
    "[1]",
    "[null]",
    "[{}] x",
    "[{}],[]",
    "[{'a': 1}]",
    "null",
    "[[]]",
]


def write_table(path: Path, table: str, rows: list) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet, filling missing columns with nulls."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_folder(folder: Path, **tables: list) -> str:
    """Write every table in ``SCHEMAS`` to ``folder``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def encode_csv_line(values: list[str], quoting: int = csv.QUOTE_MINIMAL) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n").encode()


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        dataset.stored_table: _generate_stored_rows(rng, dataset)
        for dataset in DATASETS.values()
    }
    tables |= {"csv_files": [], "csv_lines": [], "api_pages": []}
    for dataset in DATASETS.values():
        _generate_csv_files(rng, dataset, tables)
        _generate_api_pages(rng, dataset, tables)
    tables["csv_lines"].append(
        {"line_id": -1, "file_id": -1, "raw_line": b"of,no,file"}
    )
    tables["score_requests"] = _generate_requests(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _is_id(field: Field) -> bool:
    return field.type == STRING and field.name.endswith(("_id", "_name"))


def _generate_stored_rows(rng: Random, dataset: Dataset) -> list[dict]:
    """Generate skewed rows: about a third of the IDs are one hot key, and some others differ only by case."""

    def generate_value(field: Field) -> object:
        if not _is_id(field):
            return rng.choice(
                STORED_VALUES[field.type]
                + [1] * 4 * (field.name == "payment_sequential")
            )
        if field != dataset.fields[0] and rng.random() < 0.1:
            return None
        return (
            "k0" if rng.random() < 1 / 3 else f"{rng.choice('kkkK')}{rng.randrange(25)}"
        )

    rows = [
        {
            **{field.name: generate_value(field) for field in dataset.fields},
            "event_id": "old.csv",
        }
        for _ in range(150)
    ]
    if dataset == SESSIONS:
        for row in rows:
            row.update(specialday=0.1, informational_duration=None, visit_month=None)
            row.update(
                revenue=rng.choice(
                    ["TRUE", "FALSE", "FALSE", "FALSE", "true", "", None]
                )
            )
        return [
            {**row, "session_id": 7 * i - 50}
            for i, row in enumerate(rows + rows[:1] * 75)
        ]
    if dataset.name in ("users", "sellers", "feedback"):
        return rows + rows[:10]
    return list(
        {tuple(row[name] for name in dataset.key): row for row in rows}.values()
    )


def _generate_incoming_records(
    rng: Random, dataset: Dataset, stored_rows: list[dict], n_new_records: int
) -> list[dict]:
    """Generate new records, plus in-batch duplicates and duplicates of stored rows."""

    def generate_raw_value(field: Field) -> str:
        if _is_id(field):
            return rng.choice(["k{}", "k{}", "K{}", " k{}　", ""]).format(
                rng.randrange(60)
            )
        return rng.choice(
            RAW_VALUES[field.type][:7]
            if field.name == "feedback_score"
            else RAW_VALUES[field.type]
        )

    def format_value(value: object) -> str | None:
        if isinstance(value, datetime):
            return f"{value:%m/%d/%Y %H:%M}"
        return None if value is None else str(value)

    new_records = [
        {field.name: generate_raw_value(field) for field in dataset.fields}
        for _ in range(n_new_records)
    ]
    existing_records = [
        {name: format_value(row[name]) for name in dataset.columns}
        for row in rng.sample(stored_rows, 3)
    ]
    return new_records + existing_records + new_records[:2] + new_records[:1]


def _generate_csv_files(rng: Random, dataset: Dataset, tables: dict[str, list]) -> None:
    """Append CSV files and lines to ``tables``. Same-day files share an arrival time, and later files have lower IDs."""
    file_specs = [
        ("a.csv", 1, "plain"),
        ("b.csv", 2, "bad bytes"),
        ("b.csv", 3, "plain"),
        ("a.csv", 4, "too long"),
        ("c.csv", 5, "empty"),
        ("c.csv", 6, "plain"),
        ("d.csv", 6, "plain"),
        ("old.csv", 7, "plain"),
        ("e.csv", 8, "too long"),
        ("f.csv", 9, "plain"),
        ("f.csv", 9, "plain"),
        ("g.csv", 10, "no key"),
        ("h.csv", 11, "bad number"),
    ]
    for file_name, day, scenario in file_specs:
        header = [
            *(dataset.columns[1:] if scenario == "no key" else dataset.columns),
            "note",
        ]
        header = rng.sample(header, len(header))
        records = (
            []
            if scenario == "empty"
            else _generate_incoming_records(
                rng, dataset, tables[dataset.stored_table], 8
            )
        )
        if scenario == "too long":
            records[3][dataset.columns_of(STRING)[-1]] = "x" * 200
        if scenario == "bad number":
            records[3].update(dict.fromkeys(dataset.columns_of(INT), "two"))
        rows = [[record.get(column) or "" for column in header] for record in records]
        rows += [row[:-2] for row in rows[4:6]] + [
            [*row, "surplus"] for row in rows[6:7]
        ]
        lines = [
            b"",
            *(
                encode_csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
                for row in rows
            ),
        ]
        if scenario == "bad bytes":
            lines.append(
                b",".join(
                    b"k\xff" if column == dataset.columns[0] else b""
                    for column in header
                )
            )

        file_id = 1000 - len(tables["csv_files"])
        arrived_at = datetime(2024, 3, day, 2, 30) + timedelta(
            microseconds=day % 3 * 600
        )
        tables["csv_files"].append(
            (
                file_id,
                dataset.name,
                f"/in box/{day}/{file_name}",
                arrived_at,
                ",".join(header),
            )
        )
        line_ids = count(3 * len(tables["csv_lines"]), 3)
        tables["csv_lines"] += [(next(line_ids), file_id, line) for line in lines]


def _generate_api_pages(rng: Random, dataset: Dataset, tables: dict[str, list]) -> None:
    stored_rows = tables[dataset.stored_table]

    def make_records(*record_ids: int) -> list[dict]:
        records = _generate_incoming_records(rng, dataset, stored_rows, len(record_ids))
        keys = [
            {
                field.name: f"n{i}" if field.type == STRING else i
                for field in dataset.key_fields
            }
            for i in record_ids
        ]
        return [record | key for record, key in zip(records, keys, strict=False)]

    initial_records = make_records(1, 2, 3, 4)
    random_key_records = _generate_incoming_records(rng, dataset, stored_rows, 12)
    fetches = [
        [initial_records[:2], None, " \n", initial_records[2:]],
        [
            make_records(5, 6),
            MALFORMED_BODIES[len(dataset.name) % len(MALFORMED_BODIES)],
        ],
        [make_records(4, 7)],
        [make_records(5, 6, 7)],
        [[], ""],
        [make_records(8), make_records(8)],
        [make_records(9), [{"note": "no key"}]],
        [[make_records(10)[0] | {dataset.columns_of(STRING)[-1]: "x" * 200}]],
        [
            [
                make_records(8, 9, 10)[0]
                | {dataset.columns_of(STRING)[-1]: 1234, "nested": {"a": [1]}}
            ]
        ],
        [random_key_records, initial_records],
        [random_key_records],
        [make_records(11), [{name: stored_rows[0][name] for name in dataset.key}]],
    ]
    for day, pages in enumerate(fetches, 1):
        for page in pages:
            body = (
                json.dumps(page, indent=rng.choice([None, 1]))
                if isinstance(page, list)
                else page
            )
            tables["api_pages"].append(
                (
                    -len(tables["api_pages"]),
                    dataset.name,
                    datetime(2024, 3, day, 2, 30),
                    body,
                )
            )


def _generate_requests(rng: Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "ping",
        "[]",
        "[{}]",
        "{}",
        '{"browser": 1} x',
        '{"pagevalues": 1',
        "3",
        '{"weekend": true}',
    ]
    for _ in range(40):
        request = {
            field.name: rng.choice(
                [*RAW_VALUES[field.type], *STORED_VALUES[field.type]]
            )
            for field in SESSIONS.fields
        }
        request["input_traffictype"], request["input_weekend"] = 2, "A"
        request.pop(rng.choice(["traffictype", "weekend", "revenue"]))
        bodies.append(json.dumps(request))
    requests = [
        (request_id, TIMES[request_id % len(TIMES)], body)
        for request_id, body in enumerate(bodies)
    ]
    return requests + requests[::3] + requests[-1:] * 20
