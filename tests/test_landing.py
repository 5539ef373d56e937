"""Tests for ingesting files from a landing folder. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from cartmill.datasets import USERS
from cartmill.ingest.api import ingest_append, ingest_by_content, ingest_saved_responses
from cartmill.ingest.files import ingest_landed_files
from cartmill.ingest.tables import LoadTables
from cartmill.runtime import ensure_checkpoint_folder
from cartmill.sources import landing
from cartmill.streaming.files import ingest_landing_folder
from tests.support.checks import settings, collect_tuples
from tests.support.made_up import encode_csv_line
from tests.support.task_metrics import capture_task_events

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def write_landing_file(path: Path, content: bytes, day: int = 1) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = datetime(2024, 3, day, 2, 30, tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def test_multiline_records_are_preserved_across_splits(spark, tmp_path):
    rng = Random(5)
    records = [
        encode_csv_line([f"u{i}", "".join(rng.choices('ab,"\n\ré', k=i % 12))])
        for i in range(400)
    ]
    records += [b'bad,"\xff\n\xfe"', encode_csv_line(["long", "line\n" * 500])]
    write_landing_file(
        tmp_path / "users.csv",
        b"\xef\xbb\xbf" + b"\r\n".join([b"user_name,customer_city", *records]),
    )
    with settings(spark, SMALL_SPLIT_SETTINGS):
        files_df, lines_df = landing.scan_csv(
            spark, [str(tmp_path / "users.csv")], USERS
        )
        assert [
            bytes(row.raw_line) for row in lines_df.orderBy("line_id").collect()
        ] == records
    assert collect_tuples(files_df.select("header_line", "arrived_at")) == [
        ("user_name,customer_city", datetime(2024, 3, 1, 2, 30))
    ]


def test_reports_load_status_per_file(lake, tmp_path):
    write_landing_file(
        tmp_path / "back office" / "a+b 100%[1].csv",
        b'"customer_city",user_name\n"x\ny",ann\n\n,bob\n',
        1,
    )
    write_landing_file(tmp_path / "bytes.csv", b"user_name\ncat\n\xff\n", 2)
    write_landing_file(
        tmp_path / "stray.csv",
        b'user_name,customer_city\ndan,5" disk\neve,x\nfay,3" disk\n',
        3,
    )
    write_landing_file(
        tmp_path / "runaway.csv", b'user_name,note\ngus,"open\n' + b"hal,x\n" * 30, 4
    )
    write_landing_file(
        tmp_path / "packed.csv.gz", gzip.compress(b"user_name\nANN\nivy"), 5
    )
    write_landing_file(
        tmp_path / "retry" / "packed.csv.gz", gzip.compress(b"user_name\njon"), 6
    )
    write_landing_file(tmp_path / "header.csv", b"user_name", 7)
    write_landing_file(
        tmp_path / "run on.csv", b'user_name,note\nkim,"open\nlee,"x"\n', 8
    )
    tables = LoadTables(lake, USERS)
    for _ in range(2):
        report_df = ingest_landed_files(
            tables, landing.list_files(lake.spark, str(tmp_path))
        )

    assert collect_tuples(
        report_df.orderBy("delivered_at").select(
            "event_id", "status", "reason", "inserted", "archived"
        )
    ) == [
        ("a+b 100%[1].csv", "loaded", None, 2, 0),
        ("bytes.csv", "failed", "invalid_utf8", 0, 0),
        ("stray.csv", "loaded", None, 3, 0),
        ("runaway.csv", "failed", "bad_quoting", 0, 0),
        ("packed.csv.gz", "loaded", None, 1, 1),
        ("packed.csv.gz", "skipped", "name_loaded_before", 0, 0),
        ("header.csv", "loaded", None, 0, 0),
        ("run on.csv", "failed", "bad_quoting", 0, 0),
    ]
    users_df = tables.rows().orderBy("user_name").select("user_name", "customer_city")
    stray_quote_rows = [("dan", '5" disk'), ("eve", "x"), ("fay", '3" disk')]
    assert collect_tuples(users_df) == [
        ("ann", "x\ny"),
        ("bob", ""),
        *stray_quote_rows,
        ("ivy", None),
    ]


def test_only_leading_quote_opens_quoted_field(spark, tmp_path):
    rng = Random(7)
    fields = [
        '5" disk',
        'a""b"',
        "plain",
        '"x\n"',
        '"\n,"',
        '",""\n\n""y"',
        '""',
        '"a,b"',
    ]
    records = [",".join(rng.choices(fields, k=4)).encode() for _ in range(500)]
    write_landing_file(tmp_path / "users.csv", b"\n".join([b"user_name", *records]))
    with settings(spark, SMALL_SPLIT_SETTINGS):
        _, lines_df = landing.scan_csv(spark, [str(tmp_path / "users.csv")], USERS)
    assert [bytes(row.raw_line) for row in sorted(lines_df.collect())] == records


def test_quoted_field_has_no_size_limit(lake, tmp_path):
    note = (b"x" * 1023 + b"\n") * 17 * 1024
    write_landing_file(
        tmp_path / "users.csv",
        b'user_name,note,customer_city\nann,"' + note + b'",reno\nbob,,bend\n',
    )
    tables = LoadTables(lake, USERS)
    ingest_landed_files(tables, landing.list_files(lake.spark, str(tmp_path)))
    assert dict(tables.rows().select("user_name", "customer_city").collect()) == {
        "ann": "reno",
        "bob": "bend",
    }


def test_file_without_multiline_records_is_not_shuffled_or_checkpointed(
    spark, tmp_path
):
    content = "".join(
        f'u,"{Random(i).randbytes(200).hex()}"\n' for i in range(5000)
    ).encode()
    write_landing_file(tmp_path / "users.csv", content)
    checkpoint_dir = Path(ensure_checkpoint_folder(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/*"))
    tasks = capture_task_events(
        spark,
        lambda: landing.scan_csv(spark, [str(tmp_path / "users.csv")], USERS)[
            1
        ].toArrow(),
    )
    shuffle_bytes = sum(
        task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in tasks
    )
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.glob("*/rdd-*/*")) - existing_files
    )
    assert shuffle_bytes + checkpoint_bytes < len(content) / 50


def test_header_fields_are_renamed_before_schema_mapping(lake, tmp_path):
    write_landing_file(
        tmp_path / "users.csv",
        b"Town,Login,customer_state,town,City\nold,ann,nv,x,reno\nold,bob\n",
    )
    renames = {"Login": "user_name", "Town": "customer_city", "City": "customer_city"}
    tables = LoadTables(lake, USERS)
    ingest_landed_files(
        tables, landing.list_files(lake.spark, str(tmp_path)), renames=renames
    )
    assert sorted(collect_tuples(tables.rows().select(USERS.columns))) == [
        ("ann", None, "reno", "nv"),
        ("bob", *[None] * 3),
    ]
    assert collect_tuples(
        tables.column_report().select(
            "column_name", "source_name", "inserted", "filled"
        )
    ) == [
        ("user_name", "Login", 2, 2),
        ("customer_zip_code", None, 2, 0),
        ("customer_city", "City", 2, 1),
        ("customer_state", "customer_state", 2, 1),
    ]


def test_streaming_ingest_loads_each_file_once_regardless_of_age(lake, tmp_path):
    write_landing_file(tmp_path / "first.csv", b"user_name\nann\n", 28)
    ingest_landing_folder(lake, USERS, str(tmp_path))
    write_landing_file(tmp_path / "late" / "second.csv", b"user_name\nann\nbob\n", 1)
    for _ in range(2):
        tables = ingest_landing_folder(lake, USERS, str(tmp_path))
    assert sorted(
        collect_tuples(
            tables.inserted_and_archived().select(
                "destination", "user_name", "event_id"
            )
        )
    ) == [
        ("archive", "ann", "second.csv"),
        ("final", "ann", "first.csv"),
        ("final", "bob", "second.csv"),
    ]


def test_each_json_array_file_loads_as_separate_fetch(lake, tmp_path):
    write_landing_file(
        tmp_path / "1.json",
        json.dumps([{"user_name": "ann", "customer_zip_code": 123}], indent=2).encode(),
        1,
    )
    write_landing_file(tmp_path / "2.json", b'[{"user_name": "bob"}, {"user_', 2)
    write_landing_file(tmp_path / "3.json", b"[]", 10)
    tables = LoadTables(lake, USERS)
    report_df = ingest_append(
        tables, landing.scan_json(lake.spark, str(tmp_path), USERS)
    )
    assert [
        (row.delivered_at, row.status)
        for row in report_df.orderBy("delivered_at").collect()
    ] == [
        (datetime(2024, 3, day, 2, 30), status)
        for day, status in ((1, "loaded"), (2, "broken"), (10, "empty"))
    ]
    assert collect_tuples(tables.rows().select(USERS.columns)) == [
        ("ann", "123", None, None)
    ]


def test_json_lines_preserve_order_across_splits(lake, tmp_path):
    records = [
        json.dumps({"user_name": f"u{i % 50}", "customer_city": str(i)})
        for i in range(150)
    ]
    write_landing_file(tmp_path / "users.jsonl", "\n\n".join(records).encode())
    tables = LoadTables(lake, USERS)
    with settings(lake.spark, SMALL_SPLIT_SETTINGS):
        pages_df = landing.scan_json(
            lake.spark, str(tmp_path), USERS, datetime(2024, 1, 1), json_lines=True
        )
        ingest_by_content(tables, pages_df)
    assert dict(tables.rows().select("user_name", "customer_city").collect()) == {
        f"u{i}": str(i) for i in range(50)
    }


@pytest.mark.parametrize("fetched_at", [None, datetime(2024, 1, 1)])
def test_new_json_file_loads_regardless_of_timestamp(lake, tmp_path, fetched_at):
    tables = LoadTables(lake, USERS)
    for name in ("ann", "bob", "bob"):
        write_landing_file(
            tmp_path / f"{name}.json", json.dumps([{"user_name": name}]).encode()
        )
        report_df = ingest_saved_responses(
            tables, landing.list_files(lake.spark, str(tmp_path)), fetched_at=fetched_at
        )
    assert collect_tuples(report_df.select("status", "inserted")) == [("loaded", 1)] * 2
    assert sorted(row.user_name for row in tables.rows().collect()) == ["ann", "bob"]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = ["x" * (i % 40) for i in range(300)]
    write_landing_file(tmp_path / "a b.txt", "\n".join(lines).encode())
    with settings(spark, SMALL_SPLIT_SETTINGS):
        lines_df = landing.scan_lines(spark, str(tmp_path))
    assert sorted(collect_tuples(lines_df)) == [
        ("a b.txt", line_no, text) for line_no, text in enumerate(lines, 1)
    ]
