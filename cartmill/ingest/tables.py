"""A dataset's load tables, and the commit protocol that makes an interrupted load safe to retry.

A load processes a batch of pending deliveries under the next load number. It writes rows to that partition of the final
and archive tables, then commits by writing its log entries. Readers ignore uncommitted partitions, and a retried load
overwrites the same partitions. Only one load per dataset may run at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from cartmill.datasets import Dataset
from cartmill.runtime import (
    run_concurrently,
    checkpoint_dataframe,
    create_local_dataframe,
    evaluate_once,
)
from cartmill.sources.lake import Lake, PartitionedTable

logger = logging.getLogger(__name__)

LOAD_NAMESPACE = "stageload"
LOG_NAMESPACE = "loadlog"
LINEAGE_COLUMNS = {
    "md5_hash": "string",
    "dv_load_timestamp": "timestamp_ntz",
    "event_id": "string",
}

# Values of the ``destination`` column.
FINAL = "final"
ARCHIVE = "archive"
DROPPED = "dropped"
LOADED = "loaded"
# The ``hash_kind`` of rows whose hash is missing or of unknown origin.
NO_HASH = "none"


@dataclass
class LoadLogEntry:
    """The logged outcome of one delivery: a CSV file or an API fetch. A fetch has an ID only if it was saved.

    For each business column, ``source_names`` holds the header field mapped to it and ``filled`` holds the number of
    inserted rows where it is not null.
    """

    delivered_at: datetime
    file_id: int | None = None
    event_id: str | None = None
    source_names: list[str | None] | None = field(default=None, repr=False)
    status: str = LOADED
    reason: str | None = None
    records: int = 0
    staged: int = 0
    inserted: int = 0
    archived: int = 0
    filled: list[int] | None = field(default=None, repr=False)


def count_accepted_records(log_entries: Sequence[LoadLogEntry]) -> int:
    return sum(entry.records for entry in log_entries if entry.status == LOADED)


_LOG_SCHEMA = (
    "delivered_at timestamp_ntz, file_id bigint, event_id string, source_names array<string>, status string, "
    "reason string, records bigint, staged bigint, inserted bigint, archived bigint, filled array<bigint>"
)


class LoadTables:
    """The staging, final, archive and log tables of a dataset, created if they do not exist."""

    def __init__(self, lake: Lake, dataset: Dataset):
        self.spark = lake.spark
        self.dataset = dataset
        self._lake = lake
        name = dataset.name
        self._schema = ", ".join(
            [
                dataset.schema,
                *(f"{column} {dtype}" for column, dtype in LINEAGE_COLUMNS.items()),
            ]
        )
        lake.create_namespace(LOAD_NAMESPACE)
        lake.create_namespace(LOG_NAMESPACE)
        self.stage = self._table(
            LOAD_NAMESPACE, f"stg_{name}", self._schema, "destination string"
        )
        self.final = self._table(
            LOAD_NAMESPACE, name, self._schema, "load_no int, hash_kind string"
        )
        self.archive = self._table(
            LOAD_NAMESPACE, f"{name}_duplicate_archive", self._schema
        )
        self.log = self._table(LOG_NAMESPACE, name, _LOG_SCHEMA)

    @cached_property
    def fetch_files(self) -> PartitionedTable:
        """The table that maps each multi-file fetch to its saved API responses."""
        return self._table(
            LOG_NAMESPACE,
            f"{self.dataset.name}_fetch_files",
            "file_id bigint, fetch_id bigint",
        )

    @cached_property
    def _dropped(self) -> PartitionedTable:
        return self._table(LOG_NAMESPACE, f"{self.dataset.name}_dropped", self._schema)

    @cached_property
    def _adopted_names(self) -> PartitionedTable:
        return self._table(
            LOG_NAMESPACE, f"{self.dataset.name}_adopted_names", "event_id string"
        )

    def adopt(self, existing_rows: DataFrame, hash_kind: str = NO_HASH) -> LoadTables:
        """Import externally loaded rows as load 0. Missing lineage columns are set to null."""
        missing_lineage = {
            name: lit(None).cast(dtype)
            for name, dtype in LINEAGE_COLUMNS.items()
            if name not in existing_rows.columns
        }
        rows = existing_rows.withColumns(missing_lineage)
        file_names = rows.select("event_id").distinct()
        writes = [
            lambda: self._insert(rows, 0, hash_kind),
            lambda: self._adopted_names.write_partition(file_names, 0),
        ]
        run_concurrently(self.spark, writes)
        return self

    def last_load(self) -> int:
        """Return the latest load number committed to the log, or 0 if there is none."""
        partition_dirs = (path.split("/")[-2] for path in self.log.read().inputFiles())
        return max(
            (int(dirname.removeprefix("load_no=")) for dirname in partition_dirs),
            default=0,
        )

    def rows(self) -> DataFrame:
        """Return all committed rows of the final table."""
        return self._committed(self.final)

    def hashes(self, hash_kind: str, fingerprint: Column) -> DataFrame:
        """Return every committed row's ``md5_hash``, recomputing it only where the stored ``hash_kind`` differs."""
        rows = self.rows()
        is_same_kind = col("hash_kind") == hash_kind
        stored = rows.filter(is_same_kind).select("md5_hash")
        computed = rows.filter(~is_same_kind).select(fingerprint.alias("md5_hash"))
        # ``evaluate_once`` stops Spark from pushing a join on the hash, and its broadcast, into both union branches.
        return stored.union(computed).withColumn(
            "md5_hash", evaluate_once(col("md5_hash"))
        )

    def used_names(self) -> DataFrame:
        """Return the ``event_id`` of each non-empty loaded file, even if it contained only duplicates."""
        logged = self.log.read().filter(
            (col("status") == LOADED) & (col("records") > 0)
        )
        return (
            self._adopted_names.read()
            .select("event_id")
            .union(logged.select("event_id"))
        )

    def inserted(self) -> DataFrame:
        """Return the rows inserted by loads, excluding those imported by ``adopt``."""
        return self.rows().filter(col("load_no") > 0).drop("load_no", "hash_kind")

    def archived(self) -> DataFrame:
        return self._committed(self.archive).drop("load_no")

    def dropped(self) -> DataFrame:
        """Return the rows that were staged but not inserted, across all loads."""
        return self._committed(self._dropped).drop("load_no")

    def inserted_and_archived(self) -> DataFrame:
        """Return the union of inserted and archived rows, tagged with their ``destination``."""
        inserted = self.inserted().select(lit(FINAL).alias("destination"), "*")
        return inserted.unionByName(
            self.archived().withColumn("destination", lit(ARCHIVE))
        )

    def load_report(self) -> DataFrame:
        """Return one row per processed delivery, with its status and record counts."""
        return (
            self.log.read()
            .drop("source_names", "filled")
            .select(lit(self.dataset.name).alias("dataset"), "*")
        )

    def column_report(self) -> DataFrame:
        """Return the source header field and non-null inserted row count for each CSV file and business column."""
        files = self.log.read().filter(col("source_names").isNotNull())
        return files.select(
            "*", posexplode(lit(self.dataset.columns)).alias("at", "column_name")
        ).select(
            "file_id",
            "column_name",
            get("source_names", "at").alias("source_name"),
            "status",
            "inserted",
            "archived",
            coalesce(get("filled", "at"), lit(0)).alias("filled"),
        )

    def append(self, rows: DataFrame, log_entries: Sequence[LoadLogEntry]) -> None:
        """Write ``rows`` directly to the final table with null lineage columns, and commit the load."""
        load_no = self.last_load() + 1
        null_lineage = {
            name: lit(None).cast(dtype) for name, dtype in LINEAGE_COLUMNS.items()
        }
        self._insert(rows.withColumns(null_lineage), load_no, NO_HASH)
        for entry in log_entries:
            entry.inserted = count_accepted_records([entry])
        self._commit(log_entries, load_no)

    def promote(
        self,
        routed: DataFrame,
        log_entries: Sequence[LoadLogEntry],
        hash_kind: str,
        stage_per_delivery: bool = False,
    ) -> None:
        """Write rows to their ``destination`` and commit the load. ``delivery_no`` indexes into ``log_entries``.

        Archived duplicates bypass staging. The other rows overwrite the staging table and are then copied to the final
        or dropped table. With ``stage_per_delivery``, staging retains only the rows of the last loaded delivery.
        """
        load_no, routed = self.last_load() + 1, checkpoint_dataframe(routed)
        to_final = col("destination") == FINAL
        to_archive = col("destination") == ARCHIVE
        non_null_counts = array(
            *(count(when(to_final, col(name))) for name in self.dataset.columns)
        )
        delivery_counts = routed.groupBy("delivery_no").agg(
            *map(count_if, (~to_archive, to_final, to_archive)), non_null_counts
        )

        def write_via_staging() -> None:
            self.stage.refill(routed.filter(~to_archive))
            staged = self.stage.read()
            run_concurrently(
                self.spark,
                [
                    lambda: self._insert(staged.filter(to_final), load_no, hash_kind),
                    lambda: self._dropped.write_partition(
                        staged.filter(~to_final), load_no
                    ),
                ],
            )
            loaded_indices = [
                i for i, entry in enumerate(log_entries) if entry.status == LOADED
            ]
            if stage_per_delivery and len(loaded_indices) > 1:
                self.stage.refill(
                    routed.filter(
                        ~to_archive & (col("delivery_no") == loaded_indices[-1])
                    )
                )

        actions = [
            delivery_counts.collect,
            write_via_staging,
            lambda: self.archive.write_partition(routed.filter(to_archive), load_no),
        ]
        for delivery_no, *counts in run_concurrently(self.spark, actions)[0]:
            entry = log_entries[delivery_no]
            entry.staged, entry.inserted, entry.archived, entry.filled = counts
        self._commit(log_entries, load_no)

    def _table(
        self,
        namespace: str,
        name: str,
        schema: str,
        partition_schema: str = "load_no int",
    ) -> PartitionedTable:
        return self._lake.partitioned_table(
            namespace, name, schema, partition_schema
        ).create()

    def _committed(self, table: PartitionedTable) -> DataFrame:
        return table.read().filter(col("load_no") <= self.last_load())

    def _insert(self, rows: DataFrame, load_no: int, hash_kind: str) -> None:
        self.final.write_partition(
            rows.withColumn("hash_kind", lit(hash_kind)), load_no
        )

    def _commit(self, log_entries: Sequence[LoadLogEntry], load_no: int) -> None:
        # A load has few log entries. Writing them to a single file makes the commit atomic.
        log_df = create_local_dataframe(
            self.spark, map(astuple, log_entries), _LOG_SCHEMA
        ).coalesce(1)
        self.log.write_partition(log_df, load_no)
        for entry in log_entries:
            level = logging.INFO if entry.status == LOADED else logging.WARNING
            logger.log(level, "%s, load %d: %s", self.dataset.name, load_no, entry)
