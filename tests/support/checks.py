"""Helpers for running jobs and comparing their output rows."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartmill.plans.expected import load_expected_sql
from cartmill.sources.folder import SCHEMAS
from cartmill.sources.lake import PartitionedTable

# Disable automatic broadcast joins and partition coalescing so Spark plans small tables like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def expected_rows(query_name: str, data_dir: str) -> list[dict]:
    return run_duckdb_query(load_expected_sql(query_name), data_dir)


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_jobs(
    spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
) -> dict[Callable, Future]:
    """Run jobs concurrently, as each is too small to use all cores. Each future defers errors to that job's test."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job=job: collect_dicts(job(spark, data_dir)))
            for job in jobs
        }


def assert_same_rows(
    actual: list[dict] | DataFrame, expected: list[dict] | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        collect_dicts(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_write(table_pattern: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before (or ``after``) a partition write to a table matching ``table_pattern``."""
    original_write = PartitionedTable.write_partition

    def write_with_injected_failure(
        table: PartitionedTable, df: DataFrame, number: int
    ) -> None:
        should_fail = re.search(table_pattern, table.name)
        if after or not should_fail:
            original_write(table, df, number)
        if should_fail:
            raise Stopped(table.name)

    with patch.object(PartitionedTable, "write_partition", write_with_injected_failure):
        yield
