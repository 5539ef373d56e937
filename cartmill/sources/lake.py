"""Parquet tables registered in the Spark catalog and stored under one root directory."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartmill.runtime import get_schema_ddl, new_scratch_path
from cartmill.sources.paths import NewFolder, list_names, make_folder, new_folder


@dataclass(frozen=True)
class VersionedTable:
    """A catalog table that is overwritten atomically, so a failed write leaves it unchanged.

    Data is first written to a new version directory. The version is then committed to a log visible to all sessions,
    and the catalog location is updated. Previous versions are retained so that running queries can finish.
    """

    spark: SparkSession
    name: str
    location: str
    schema: str

    def create(self) -> VersionedTable:
        """Register the table if it is not in the catalog, preserving data committed by earlier sessions."""
        if not self.spark.catalog.tableExists(self.name):
            _, _, version = self._newest_entry().partition("-")
            _register_table(
                self.spark,
                self.name,
                self.schema,
                self._folder_of(version) if version else self.location,
            )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> None:
        with self.new_version() as version:
            self.write_version(df, version)
            self.switch_to(version)

    def new_version(self) -> AbstractContextManager[NewFolder]:
        """Create a version that tables in a namespace can share. It is deleted on exit if no table switches to it."""
        return new_folder(self.spark, f"{posixpath.dirname(self.location)}/versions")

    def write_version(
        self,
        df: DataFrame,
        version: NewFolder,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Stage ``df`` without making it visible to readers. Columns are matched by name and extras are dropped."""
        _conform_to_schema(df, self.schema).write.options(**options or {}).parquet(
            self._folder_of(version.name)
        )

    def read_version(self, version: NewFolder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._folder_of(version.name)
        )

    def switch_to(self, version: NewFolder) -> None:
        version.kept = True
        sequence_number = int(self._newest_entry().partition("-")[0]) + 1
        make_folder(
            self.spark,
            f"{self.location}.versions/{sequence_number:010d}-{version.name}",
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :location",
            {"location": self._folder_of(version.name)},
        )

    def _newest_entry(self) -> str:
        return max(list_names(self.spark, f"{self.location}.versions"), default="0")

    def _folder_of(self, version: str) -> str:
        namespace_dir, table = posixpath.split(self.location)
        return f"{namespace_dir}/versions/{version}/{table}"


@dataclass(frozen=True)
class PartitionedTable:
    """A catalog table that is written one partition at a time.

    ``partitions`` is the DDL for the partition columns, such as ``"load_no int"``. ``read`` includes these columns,
    but the catalog exposes only ``schema``.
    """

    spark: SparkSession
    name: str
    location: str
    schema: str
    partitions: str

    def create(self) -> PartitionedTable:
        """Register the table if it is not in the catalog, preserving data written by earlier sessions."""
        if not self.spark.catalog.tableExists(self.name):
            _register_table(
                self.spark,
                self.name,
                self.schema,
                self.location,
                "OPTIONS (recursiveFileLookup 'true')",
            )
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {self.partitions}").parquet(
            self.location
        )

    def write_partition(self, df: DataFrame, partition_value: int) -> None:
        """Write ``df`` as one top-level partition, overwriting it if it exists so that retries are idempotent."""
        top_level, *subpartitions = self.partitions.split(", ")
        self._write(
            df,
            f"{self.location}/{top_level.split()[0]}={partition_value:d}",
            subpartitions,
        )

    def refill(self, df: DataFrame) -> None:
        """Overwrite the table in place. Use only for intermediate tables, as a failed write can lose the old data."""
        self._write(df, self.location, self.partitions.split(", "))

    def _write(self, df: DataFrame, path: str, partition_ddls: list[str]) -> None:
        writer = _conform_to_schema(
            df, ", ".join([self.schema, *partition_ddls])
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            [ddl.split()[0] for ddl in partition_ddls]
        )
        writer.parquet(path)
        self.spark.catalog.refreshTable(self.name)


def _register_table(
    spark: SparkSession, name: str, schema: str, location: str, options: str = ""
) -> None:
    make_folder(spark, location)
    statement = f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {options} LOCATION :location"
    spark.sql(statement, {"location": location})


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return df.select(struct.names).to(struct)


@dataclass(frozen=True)
class Lake:
    """Tables stored under an absolute ``root`` path. ``suffix`` prevents namespace collisions in the catalog."""

    spark: SparkSession
    root: str
    suffix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """A new, empty lake in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "lake"), f"_{uuid.uuid4().hex[:12]}")

    def namespace(self, name: str) -> str:
        """Return the name of a namespace as registered in the catalog."""
        return f"{name}{self.suffix}"

    def create_namespace(self, name: str) -> None:
        statement = (
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(name)} LOCATION :location"
        )
        self.spark.sql(statement, {"location": f"{self.root}/{name}"})

    def table(self, namespace: str, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, *self._address(namespace, name), schema)

    def partitioned_table(
        self, namespace: str, name: str, schema: str, partitions: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, *self._address(namespace, name), schema, partitions
        )

    def save(self, namespace: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table, creating it with the schema of ``df`` if needed, and return the saved table."""
        self.create_namespace(namespace)
        table = self.table(namespace, name, get_schema_ddl(df)).create()
        table.overwrite(df)
        return table.read()

    def _address(self, namespace: str, name: str) -> tuple[str, str]:
        return f"{self.namespace(namespace)}.{name}", f"{self.root}/{namespace}/{name}"
