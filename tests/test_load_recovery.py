"""Tests that repeated, interrupted and incremental loads produce the same tables."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import day, lit

from cartmill.datasets import FEEDBACK, ORDERS, PAYMENTS, SESSIONS, USERS
from cartmill.ingest.api import FETCHES_PER_LOAD, ingest_append, ingest_by_content
from cartmill.ingest.files import ingest_files
from cartmill.ingest.policies import KeyDedupPolicy, StrictArrivalDedupPolicy
from cartmill.ingest.tables import LoadTables
from cartmill.operators import joins
from cartmill.plans import loads
from cartmill.runtime import cached, create_local_dataframe
from cartmill.sources.folder import SCHEMAS, TableFolder
from tests.support import one_by_one as slow
from tests.support.checks import (
    Stopped,
    assert_same_rows,
    get_executed_plan,
    stop_at_write,
    collect_tuples,
)
from tests.support.made_up import write_folder


@pytest.fixture
def folder(spark, rough_dir):
    return TableFolder(spark, rough_dir)


def _reopen_load_tables(lake, dataset) -> LoadTables:
    """Reopen the same table locations under new catalog names to simulate a new session without a metastore."""
    return LoadTables(replace(lake, suffix=f"_{uuid.uuid4().hex}"), dataset)


def test_synthetic_data_covers_every_load_status(rough_dir):
    fetch_statuses = {
        entry["status"] for entry in slow.load_api(rough_dir, USERS).report
    }
    assert fetch_statuses == {
        "loaded",
        "broken",
        "empty",
        "null_key",
        "too_long",
        "repeated_key",
        "known_key",
    }
    assert {entry["status"] for entry in slow.load_csv(rough_dir, USERS).report} == {
        "loaded",
        "skipped",
        "failed",
    }


@pytest.mark.parametrize(
    "stopped_at", [r"stageload\w*\.payments$", "archive", "loadlog"]
)
def test_interrupted_csv_load_hides_uncommitted_rows_and_restarts_cleanly(
    lake, folder, stopped_at
):
    csv_inputs = folder.read("csv_files"), folder.read("csv_lines")
    tables = LoadTables(lake, PAYMENTS).adopt(folder.stored(PAYMENTS))
    with stop_at_write(stopped_at), pytest.raises(Stopped):
        ingest_files(tables, *csv_inputs)

    tables = _reopen_load_tables(lake, PAYMENTS)
    assert tables.inserted_and_archived().isEmpty()
    ingest_files(tables, *csv_inputs)
    report_df = ingest_files(_reopen_load_tables(lake, PAYMENTS), *csv_inputs)

    expected = slow.load_csv(folder.path, PAYMENTS)
    assert_same_rows(tables.inserted_and_archived(), expected.with_destinations())
    assert_same_rows(report_df.select(*expected.report[0]), expected.report)
    assert tables.final.read().count() == folder.stored(PAYMENTS).count() + len(
        expected.final
    )


def test_restart_with_different_input_clears_uncommitted_rows(lake, folder):
    tables = LoadTables(lake, USERS)
    pages_df = folder.read("api_pages")
    with stop_at_write("loadlog"), pytest.raises(Stopped):
        ingest_append(tables, pages_df)
    ingest_append(tables, pages_df.withColumn("body", lit("[]")))
    assert tables.final.read().isEmpty()


def test_incremental_append_load_is_idempotent(lake, folder):
    tables = LoadTables(lake, USERS).adopt(folder.stored(USERS))
    pages_df = folder.read("api_pages")
    for batch_df in (pages_df.filter(day("fetched_at") < 3), pages_df, pages_df):
        report_df = ingest_append(tables, batch_df)
    expected = slow.load_api(folder.path, USERS)
    assert_same_rows(tables.inserted().select(USERS.columns), expected.final)
    assert [row.status for row in report_df.orderBy("delivered_at").collect()] == [
        entry["status"] for entry in expected.report
    ]


def test_incremental_content_load_is_idempotent(lake, folder, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    tables = LoadTables(lake, ORDERS).adopt(folder.stored(ORDERS))
    pages_df = folder.read("api_pages")
    for batch_df in (pages_df.filter(day("fetched_at") < 11), pages_df, pages_df):
        ingest_by_content(tables, batch_df)
    expected = slow.load_api_by_content(folder.path, ORDERS).with_destinations()
    assert_same_rows(tables.inserted_and_archived().drop("event_id"), expected)


def test_batched_session_load_overwrites_staging_table(lake, folder, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    tables = LoadTables(lake, SESSIONS).adopt(folder.stored(SESSIONS))
    ingest_files(
        tables, folder.read("csv_files"), folder.read("csv_lines"), files_per_load=6
    )
    assert_same_rows(
        tables.inserted_and_archived(),
        slow.load_sessions(folder.path).with_destinations(),
    )
    assert_same_rows(tables.dropped(), slow.load_sessions(folder.path).dropped)
    assert {row.event_id for row in lake.spark.table(tables.stage.name).collect()} == {
        "h.csv"
    }


def test_batched_strict_load_archives_one_duplicate_per_review(lake, folder):
    tables = LoadTables(lake, FEEDBACK).adopt(folder.stored(FEEDBACK))
    ingest_files(
        tables,
        folder.read("csv_files"),
        folder.read("csv_lines"),
        StrictArrivalDedupPolicy(FEEDBACK),
        6,
    )
    assert_same_rows(
        tables.inserted_and_archived(),
        slow.load_strict_feedback(folder.path).with_destinations(),
    )


def test_long_chain_of_overlapping_keys_loads_alternate_fetches(spark, tmp_path):
    fetch_ids = range(FETCHES_PER_LOAD + 9)
    bodies = [
        json.dumps([{"user_name": str(i)}, {"user_name": str(i + 1)}])
        for i in fetch_ids
    ]
    pages = [
        (i, "users", datetime(2024, 1, 1) + timedelta(hours=i), bodies[i])
        for i in fetch_ids
    ]
    report_df = loads.api_load_all(
        spark, write_folder(tmp_path, api_pages=pages, shop_users=[("0",)]), [USERS]
    )
    statuses = [row.status for row in report_df.orderBy("fetched_at").collect()]
    assert statuses == ["loaded" if i % 2 else "known_key" for i in fetch_ids]


def _make_api_pages(spark, *bodies: str):
    """Build synthetic API pages for the users dataset, with one fetch per response body."""
    rows = [
        (i, USERS.name, datetime(2024, 1, i), body) for i, body in enumerate(bodies, 1)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["api_pages"])


def test_ignored_changes_are_retained_across_many_fetches(spark, tmp_path):
    bodies = [
        json.dumps(
            [{"order_id": "o", "order_status": status} for status in (str(i), "0")]
        )
        for i in range(70)
    ]
    pages = [
        (i, "orders", datetime(2024, 1, 1) + timedelta(hours=i), body)
        for i, body in enumerate(bodies)
    ]
    ignored_df = loads.api_ignored_order_changes(
        spark, write_folder(tmp_path, api_pages=pages, shop_orders=[("o",)])
    )
    assert sorted(int(row.order_status) for row in ignored_df.collect()) == list(
        range(70)
    )


def test_numbers_in_string_columns_preserve_source_formatting(lake):
    values = ["12345678.90", "1.50", "1e3", "-0", "-2.0E-7", "7", '{"a":[1.50,"2.50"]}']
    records = [
        f'{{"note": "\\" 1.0,", "user_name": "{i}", "customer_city": {value} }}'
        for i, value in enumerate(values)
    ]
    tables = LoadTables(lake, USERS)
    report_df = ingest_append(
        tables,
        _make_api_pages(
            lake.spark, f"[{','.join(records)}]", "[{1.5: 2}]", '[{"user_name": 01.5}]'
        ),
    )
    assert [
        row.customer_city for row in tables.rows().orderBy("user_name").collect()
    ] == values
    assert [row.status for row in report_df.orderBy("delivered_at").collect()] == [
        "loaded",
        "broken",
        "broken",
    ]


def test_duplicate_hash_is_archived_not_staged_regardless_of_key(lake):
    def make_users_json(*pairs: tuple[str, str]) -> str:
        return json.dumps(
            [
                {"customer_zip_code": zip_code, "user_name": name}
                for zip_code, name in pairs
            ]
        )

    # The zip code and name are adjacent in the hash input, so moving the delimiter causes a hash collision.
    first_body = make_users_json(("a", "b|c"))
    second_body = make_users_json(
        ("a|b", "c"),
        ("a", "b|c"),
        ("x", "y|z"),
        ("x|y", "z"),
        ("new", "z"),
        ("newer", "z"),
    )
    tables = LoadTables(lake, USERS)
    for bodies in ([first_body], [first_body, second_body]):
        report_df = ingest_by_content(tables, _make_api_pages(lake.spark, *bodies))

    def collect_zip_name_pairs(table) -> list[tuple]:
        return sorted(
            collect_tuples(
                lake.spark.table(table.name).select("customer_zip_code", "user_name")
            )
        )

    assert collect_zip_name_pairs(tables.final) == [
        ("a", "b|c"),
        ("new", "z"),
        ("x", "y|z"),
    ]
    assert collect_zip_name_pairs(tables.archive) == [
        ("a", "b|c"),
        ("a|b", "c"),
        ("x|y", "z"),
    ]
    assert collect_zip_name_pairs(tables.stage) == [
        ("new", "z"),
        ("newer", "z"),
        ("x", "y|z"),
    ]
    assert collect_tuples(
        report_df.orderBy("delivered_at").select("staged", "inserted", "archived")
    ) == [(1, 1, 0), (3, 2, 3)]


def test_loaded_rows_are_not_rehashed_and_expose_no_internal_columns(lake, folder):
    tables = LoadTables(lake, PAYMENTS).adopt(folder.stored(PAYMENTS))
    ingest_files(tables, folder.read("csv_files"), folder.read("csv_lines"))
    rehashed_df = tables.hashes(KeyDedupPolicy.hash_kind, lit("again")).filter(
        "md5_hash = 'again'"
    )
    assert (
        rehashed_df.count() == folder.stored(PAYMENTS).count() < tables.rows().count()
    )
    for table in (tables.final, tables.stage, tables.archive):
        assert lake.spark.table(table.name).columns == [
            *PAYMENTS.columns,
            "md5_hash",
            "dv_load_timestamp",
            "event_id",
        ]


def test_stored_and_computed_hashes_are_prefiltered_in_single_join(lake, tmp_path):
    # Synthetic users. Null and empty names share a hash, as do case and whitespace variants of a name.
    files = [(1, "users", "/u.csv", datetime(2024, 1, 1), "user_name,customer_city")]
    lines = [
        (i, 1, line) for i, line in enumerate([b"ANN,", b",reno", b"bob,", b" Bob,"])
    ]
    stored_users = [("ann",), ("ann",), (None,), ("eve",)]
    folder = TableFolder(
        lake.spark,
        write_folder(
            tmp_path, csv_files=files, csv_lines=lines, shop_users=stored_users
        ),
    )
    tables = LoadTables(lake, USERS).adopt(folder.stored(USERS))
    ingest_files(tables, folder.read("csv_files"), folder.read("csv_lines"))
    assert collect_tuples(tables.inserted().select("user_name")) == [("bob",)]

    with cached(tables.archived()) as batch_df:
        matched_df = joins.prefilter_by_batch_keys(
            KeyDedupPolicy(USERS).stored_hashes(tables), batch_df, ["md5_hash"], 3
        )
        final_plan = get_executed_plan(matched_df).partition("Initial Plan")[0]
        assert matched_df.count() == 4
    assert (
        final_plan.count("BroadcastHashJoin")
        == final_plan.count("BroadcastExchange")
        == 1
    )
    assert final_plan.count("md5(") == 1


def test_file_with_only_duplicates_still_marks_filename_as_loaded(lake, tmp_path):
    files = [
        (i, "users", f"/{i}/u.csv", datetime(2024, 1, i), "user_name") for i in (1, 2)
    ]
    lines = [(1, 1, b"ANN"), (2, 2, b"bob")]
    folder = TableFolder(
        lake.spark,
        write_folder(tmp_path, csv_files=files, csv_lines=lines, shop_users=[("ann",)]),
    )
    tables = LoadTables(lake, USERS).adopt(folder.stored(USERS))
    report_df = ingest_files(
        tables, folder.read("csv_files"), folder.read("csv_lines"), files_per_load=1
    )
    assert [
        (row.status, row.archived) for row in report_df.orderBy("file_id").collect()
    ] == [("loaded", 1), ("skipped", 0)]


@pytest.mark.parametrize(
    "job",
    [
        loads.api_load_all,
        loads.csv_load_sessions,
        loads.api_constraint_violations,
        loads.csv_typing_audit,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
