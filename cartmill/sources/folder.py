"""Read stored datasets and raw input tables from a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartmill.datasets import COMMERCE_DATASETS, SESSIONS, Dataset
from cartmill.sources.paths import is_folder

_LINEAGE_SCHEMA = "dv_load_timestamp timestamp_ntz, event_id string"

SCHEMAS = {
    **{
        dataset.stored_table: f"{dataset.schema}, {_LINEAGE_SCHEMA}"
        for dataset in COMMERCE_DATASETS
    },
    SESSIONS.stored_table: f"session_id bigint, {SESSIONS.schema}, {_LINEAGE_SCHEMA}",
    "csv_files": "file_id bigint, dataset string, file_path string, arrived_at timestamp_ntz, header_line string",
    "csv_lines": "line_id bigint, file_id bigint, raw_line binary",
    "api_pages": "page_id bigint, dataset string, fetched_at timestamp_ntz, body string",
    "score_requests": "request_id bigint, sent_at timestamp_ntz, body string",
}


@dataclass(frozen=True)
class TableFolder:
    """Reads each table with its declared schema to avoid a schema inference job."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def stored(self, dataset: Dataset) -> DataFrame:
        return self.read(dataset.stored_table)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream. Streams require a directory, so single-file tables use a glob filter."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        name = f"{table}.parquet"
        if is_folder(self.spark, f"{self.path}/{name}"):
            return reader.parquet(f"{self.path}/{name}")
        return reader.parquet(self.path, pathGlobFilter=name)
