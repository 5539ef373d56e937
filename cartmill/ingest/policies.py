"""Deduplication policies for CSV ingestion. Each defines how records are cast, validated and routed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cartmill.datasets import INT, SESSIONS, STRING, Dataset
from cartmill.functions.hashing import key_hash
from cartmill.functions.parsing import parse_int
from cartmill.functions.text import is_blank, format_timestamp_micros
from cartmill.ingest.tables import ARCHIVE, DROPPED, FINAL, LoadTables
from cartmill.operators.cleansing import clean_keys, cast_to_schema
from cartmill.operators.constraints import is_too_long
from cartmill.operators.dedup import (
    flag_first_per_key,
    flag_matches,
    flag_new,
    insert_ignore,
)

# Record processing order: by file, then by line within the file.
POSITION_COLUMNS = ("delivery_no", "line_id")


@dataclass(frozen=True)
class KeyDedupPolicy:
    """Load each file name once. Insert the first record for each new business key and archive the duplicates."""

    dataset: Dataset
    hash_kind: ClassVar[str] = "key"
    skips_loaded_names: ClassVar[bool] = True
    stages_per_file: ClassVar[bool] = False

    def prepare(self, records: DataFrame) -> DataFrame:
        """Cast raw records to the schema and add ``md5_hash`` and ``defect``. A non-null defect fails the file."""
        typed = cast_to_schema(
            records.withColumn("defect", self.defect()), self.dataset
        )
        return typed.withColumn("md5_hash", self.fingerprint)

    def defect(self) -> Column:
        return (
            when(~col("well_quoted"), "bad_quoting")
            .when(~col("valid_utf8"), "invalid_utf8")
            .when(is_too_long(self.dataset), "too_long")
        )

    @cached_property
    def fingerprint(self) -> Column:
        return key_hash(self.dataset.key_fields)

    def stored_hashes(self, tables: LoadTables) -> DataFrame:
        return tables.hashes(self.hash_kind, self.fingerprint)

    def route(
        self, records: DataFrame, existing_hashes: DataFrame, tables: LoadTables
    ) -> DataFrame:
        """Add each record's ``destination``, deduplicating on ``md5_hash`` in the batch and against existing rows."""
        flagged = flag_new(records, existing_hashes, ["md5_hash"], POSITION_COLUMNS)
        return flagged.withColumn(
            "destination", when(col("is_new"), FINAL).otherwise(ARCHIVE)
        )


class StrictArrivalDedupPolicy(KeyDedupPolicy):
    """Deduplicate on key and arrival time, so a key that arrives again later is inserted again.

    String keys are stored trimmed. Invalid bytes are replaced, but an unparseable integer fails the file. The
    archive keeps one duplicate per value of the first key column.
    """

    hash_kind = "arrival"

    def prepare(self, records: DataFrame) -> DataFrame:
        string_keys = [
            field.name for field in self.dataset.key_fields if field.type == STRING
        ]
        return super().prepare(clean_keys(records, string_keys))

    def defect(self) -> Column:
        defect = when(~col("well_quoted"), "bad_quoting").when(
            is_too_long(self.dataset), "too_long"
        )
        for raw_value in map(col, self.dataset.columns_of(INT)):
            defect = defect.when(
                parse_int(raw_value).isNull() & ~is_blank(raw_value),
                "unreadable_integer",
            )
        return defect

    @cached_property
    def fingerprint(self) -> Column:
        return key_hash(
            self.dataset.key_fields,
            salt=format_timestamp_micros(col("dv_load_timestamp")),
        )

    def stored_hashes(self, tables: LoadTables) -> DataFrame:
        return tables.rows().select("md5_hash")

    def route(
        self, records: DataFrame, existing_hashes: DataFrame, tables: LoadTables
    ) -> DataFrame:
        archive_key = self.dataset.key[:1]
        flagged = flag_new(records, existing_hashes, ["md5_hash"], POSITION_COLUMNS)
        duplicates = flagged.filter(~col("is_new")).select(
            *archive_key, *POSITION_COLUMNS
        )
        to_archive = insert_ignore(
            duplicates, tables.archived(), archive_key, POSITION_COLUMNS
        )
        destination = (
            when(col("is_new"), FINAL).when(col("is_kept"), ARCHIVE).otherwise(DROPPED)
        )
        return flag_matches(
            flagged, to_archive, POSITION_COLUMNS, "is_kept"
        ).withColumn("destination", destination)


class SnapshotDedupPolicy(KeyDedupPolicy):
    """Archive duplicates within a file, and drop records that are already stored or appeared in an earlier file.

    Intended for overlapping snapshots that reuse a file name, so file names are not checked.
    """

    skips_loaded_names = False
    stages_per_file = True

    def route(
        self, records: DataFrame, existing_hashes: DataFrame, tables: LoadTables
    ) -> DataFrame:
        new_records = insert_ignore(
            records.select("md5_hash", *POSITION_COLUMNS),
            existing_hashes,
            ["md5_hash"],
            POSITION_COLUMNS,
        )
        flagged_per_file = flag_first_per_key(
            records, ["delivery_no", "md5_hash"], POSITION_COLUMNS
        )
        flagged = flag_matches(
            flagged_per_file, new_records, POSITION_COLUMNS, "is_new"
        )
        destination = (
            when(col("is_new"), FINAL).when(col("is_first"), DROPPED).otherwise(ARCHIVE)
        )
        return flagged.withColumn("destination", destination)


def default_policy(dataset: Dataset) -> KeyDedupPolicy:
    return (
        SnapshotDedupPolicy(dataset)
        if dataset.name == SESSIONS.name
        else KeyDedupPolicy(dataset)
    )
