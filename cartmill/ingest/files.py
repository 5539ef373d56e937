"""Ingest CSV files in arrival order. Each file loads atomically: a failed file writes no rows.

``files`` has the columns ``file_id``, ``dataset``, ``file_path``, ``arrived_at`` and ``header_line``. ``lines`` has
one complete record per row, with the columns ``file_id``, ``line_id`` and ``raw_line``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, get, lit, struct, transform

from cartmill.functions.measures import timestamp_ntz_literal
from cartmill.functions.parsing import csv_fields
from cartmill.ingest.policies import KeyDedupPolicy, default_policy
from cartmill.ingest.tables import (
    LOADED,
    LoadLogEntry,
    LoadTables,
    count_accepted_records,
)
from cartmill.operators.cleansing import add_lineage_columns
from cartmill.operators.joins import prefilter_by_batch_keys
from cartmill.runtime import cached, run_concurrently, create_local_dataframe
from cartmill.sources.landing import scan_csv
from cartmill.sources.records import bind_csv, resolve_column_positions

# Limits the file list that one load holds in memory and broadcasts. A larger backlog is split across several loads.
FILES_PER_LOAD = 1000

_MANIFEST_SCHEMA = "delivery_no int, file_id bigint, positions array<int>, dv_load_timestamp timestamp_ntz, event_id string"


def ingest_files(
    tables: LoadTables,
    files: DataFrame,
    lines: DataFrame,
    policy: KeyDedupPolicy | None = None,
    files_per_load: int = FILES_PER_LOAD,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the dataset's files that are not yet in the load log, and return the load report.

    A file is ``skipped`` if the policy checks names and records were already loaded under its base name, ``failed`` if
    any record fails validation, and ``loaded`` otherwise. Every load overwrites the staging table. Pending files are
    batched into one load that scans the final table once, with the same result as loading them individually
    (``files_per_load=1``). Fields are matched by exact name, after ``renames`` maps source names to dataset columns.
    """
    policy = policy or default_policy(tables.dataset)
    header = col("header_line")
    dataset_files = files.filter(col("dataset") == tables.dataset.name)
    dataset_files = dataset_files.withColumn(
        "positions", resolve_column_positions(header, tables.dataset, renames)
    )
    dataset_files = dataset_files.withColumn(
        "source_names", transform("positions", lambda pos: get(csv_fields(header), pos))
    )
    for batch in _iter_pending_files(tables, dataset_files, files_per_load):
        _load_file_batch(tables, batch, lines, policy)
    return tables.load_report()


def ingest_landed_files(
    tables: LoadTables,
    listing: DataFrame,
    policy: KeyDedupPolicy | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the files in a landing directory's ``listing``. Files already in the load log are never opened."""
    for batch in _iter_pending_files(tables, listing, FILES_PER_LOAD):
        files, lines = scan_csv(
            tables.spark, [file.file_path for file in batch], tables.dataset
        )
        ingest_files(tables, files, lines, policy, renames=renames)
    return tables.load_report()


def _iter_pending_files(
    tables: LoadTables, files: DataFrame, files_per_load: int
) -> Iterator[list[Row]]:
    """Yield the files not yet in the load log, oldest first, in batches of at most ``files_per_load``."""
    remaining = add_lineage_columns(files)
    while True:
        pending = remaining.join(
            tables.load_report().select("file_id"), "file_id", "left_anti"
        )
        oldest = pending.orderBy("arrived_at", "file_id").take(files_per_load + 1)
        batch = oldest[:files_per_load]
        if batch:
            yield batch
        if len(batch) == len(oldest):
            return
        # A landed file modified since the listing is logged under a new ID. The cursor stops it being yielded forever.
        cursor = struct(
            timestamp_ntz_literal(batch[-1].arrived_at),
            lit(batch[-1].file_id).cast("bigint"),
        )
        remaining = add_lineage_columns(files).filter(
            struct("arrived_at", "file_id") > cursor
        )


def _load_file_batch(
    tables: LoadTables, files: Sequence[Row], lines: DataFrame, policy: KeyDedupPolicy
) -> None:
    log_entries = [
        LoadLogEntry(
            file.dv_load_timestamp, file.file_id, file.event_id, file.source_names
        )
        for file in files
    ]
    manifest = create_local_dataframe(
        tables.spark,
        [
            (i, file.file_id, file.positions, file.dv_load_timestamp, file.event_id)
            for i, file in enumerate(files)
        ],
        _MANIFEST_SCHEMA,
    )
    batch_lines = lines.filter(col("file_id").isin([file.file_id for file in files]))
    with cached(
        policy.prepare(bind_csv(batch_lines, broadcast(manifest), tables.dataset))
    ) as records:
        defect_counts = records.groupBy("delivery_no", "defect").count()
        names_to_check = (
            {file.event_id for file in files} if policy.skips_loaded_names else set()
        )
        loaded_names = tables.used_names().filter(col("event_id").isin(names_to_check))
        defect_counts, loaded_name_rows = run_concurrently(
            tables.spark, [defect_counts.collect, loaded_names.collect]
        )

        for delivery_no, defect, count in defect_counts:
            entry = log_entries[delivery_no]
            entry.records += count
            if defect:
                entry.status, entry.reason = "failed", min(
                    defect, entry.reason or defect
                )
        if policy.skips_loaded_names:
            _skip_loaded_files(log_entries, {row.event_id for row in loaded_name_rows})

        loaded_indices = [
            i for i, entry in enumerate(log_entries) if entry.status == LOADED
        ]
        accepted = records.filter(col("delivery_no").isin(loaded_indices))
        existing_hashes = prefilter_by_batch_keys(
            policy.stored_hashes(tables),
            accepted,
            ["md5_hash"],
            count_accepted_records(log_entries),
        )
        tables.promote(
            policy.route(accepted, existing_hashes, tables),
            log_entries,
            policy.hash_kind,
            policy.stages_per_file,
        )


def _skip_loaded_files(
    log_entries: Sequence[LoadLogEntry], loaded_names: set[str]
) -> None:
    """Mark files as skipped if their name was already loaded. Failed or empty files can be retried under that name."""
    for entry in log_entries:
        if entry.event_id in loaded_names:
            entry.status, entry.reason = "skipped", "name_loaded_before"
        elif entry.status == LOADED and entry.records:
            loaded_names.add(entry.event_id)
