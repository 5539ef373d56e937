"""Ingest CSV files as they arrive. The load log tracks every processed file, so replaying a batch is idempotent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cartmill.datasets import Dataset
from cartmill.ingest.files import ingest_files, ingest_landed_files
from cartmill.ingest.policies import KeyDedupPolicy
from cartmill.ingest.tables import LoadTables
from cartmill.sources.lake import Lake
from cartmill.sources.landing import stream_files
from cartmill.streaming.batches import process_available


def ingest_file_stream(
    lake: Lake, dataset: Dataset, files: DataFrame, lines: DataFrame
) -> LoadTables:
    """Ingest the files listed in a stream. All of a file's ``lines`` must be available before the file is listed."""
    tables = LoadTables(lake, dataset)
    process_available(
        lake,
        f"files_{dataset.name}",
        files,
        lambda batch, _: ingest_files(tables, batch, lines),
    )
    return tables


def ingest_landing_folder(
    lake: Lake,
    dataset: Dataset,
    folder: str,
    policy: KeyDedupPolicy | None = None,
    renames: Mapping[str, str] | None = None,
) -> LoadTables:
    """Ingest the files added to a landing folder since the last run."""
    tables = LoadTables(lake, dataset)
    file_stream = stream_files(lake.spark, folder)
    process_available(
        lake,
        f"landing_{dataset.name}",
        file_stream,
        lambda batch, _: ingest_landed_files(tables, batch, policy, renames),
    )
    return tables
