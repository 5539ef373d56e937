"""Read CSV and JSON files from a landing directory into the raw input tables consumed by the load jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftright,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from cartmill.datasets import Dataset
from cartmill.functions.measures import timestamp_ntz_literal
from cartmill.operators.joins import broadcast_if_small
from cartmill.runtime import checkpoint_dataframe, pin_partitions
from cartmill.sources.quoting import has_unclosed_quote, merge_multiline_records

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SPLIT_KEY = ["file_id", "block"]


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List non-empty files without opening them: ``file_id``, ``file_path`` and ``arrived_at`` (mtime in UTC)."""
    return _to_file_listing(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def stream_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming version of ``list_files``. Files must appear atomically, e.g. by being moved into ``landing_dir``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    # The default maxFileAge would skip files more than a week older than the latest one.
    return _to_file_listing(reader.option("maxFileAge", "36500d").load(landing_dir))


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that readers treat the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, including empty ones, as ``file_name``, one-based ``line_no`` and ``text``."""
    lines = pin_partitions(_read(spark, path))
    splits = _compute_split_offsets(lines)
    numbered_lines = _add_line_ids(lines, splits, splits.count()).withColumn(
        "line_no", col("line_id") + 1
    )
    return numbered_lines.select(
        "file_name", "line_no", make_valid_utf8("text").alias("text")
    )


def scan_csv(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset
) -> tuple[DataFrame, DataFrame]:
    """Read RFC 4180 CSV files with a header row as ``(files, lines)``, preserving their raw bytes.

    Supports multiline fields of any size while still splitting large files across tasks, unlike Spark's ``multiLine``
    reader. A first pass counts the lines in each split. Files with no unclosed quote on any line are then read
    directly, with no shuffle or copy. Malformed quoting produces a null ``raw_line``, which fails the whole file.
    """
    paths = escape_glob_paths(paths)
    physical_lines = pin_partitions(_read(spark, paths))
    spans_lines = bool_or(has_unclosed_quote(col("text").cast("string"))).alias(
        "spans_lines"
    )
    splits = _compute_split_offsets(physical_lines, spans_lines)
    num_splits, multiline_file_ids = splits.agg(
        count("*"), collect_set(when(col("spans_lines"), col("file_id")))
    ).first()
    lines = _add_line_ids(physical_lines, splits, num_splits)

    header = make_valid_utf8(_strip_trailing_cr(col("text"))).alias("header_line")
    headers = checkpoint_dataframe(
        lines.filter(col("line_id") == 0).select("file_id", header)
    )
    files = (
        list_files(spark, paths)
        .join(headers, "file_id", "left")
        .withColumn("dataset", lit(dataset.name))
    )

    records = lines.filter(~col("file_id").isin(multiline_file_ids)).select(
        "file_id", "line_id", "text"
    )
    if multiline_file_ids:
        records = records.unionByName(
            merge_multiline_records(
                lines.filter(col("file_id").isin(multiline_file_ids))
            )
        )
    records = records.filter((col("line_id") > 0) | col("text").isNull())
    return files, records.select(
        "file_id",
        "line_id",
        _strip_trailing_cr(col("text")).cast("binary").alias("raw_line"),
    )


def scan_json(
    spark: SparkSession,
    paths: str | list[str],
    dataset: Dataset,
    fetched_at: datetime | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Read saved API responses as pages: one JSON array per file or, with ``json_lines``, one object per line.

    If ``fetched_at`` is given, all files belong to one fetch. Otherwise each file is a separate fetch, using its file
    ID and UTC modification time. Prefer JSON Lines for large files, since only that format is splittable.
    """
    text = col("text").cast("string")
    # Monotonically increasing: a split has fewer lines than bytes, and only a file's last split shares its task.
    position_in_file = col("block") + col("row") % 2**33
    return _read(spark, paths, whole_files=not json_lines).select(
        (shiftright("file_id", 1) + position_in_file).alias("page_id"),
        lit(dataset.name).alias("dataset"),
        (timestamp_ntz_literal(fetched_at) if fetched_at else col("arrived_at")).alias(
            "fetched_at"
        ),
        (lit(None).cast("bigint") if fetched_at else col("file_id")).alias("fetch_id"),
        (concat(lit("["), text, lit("]")) if json_lines else text).alias("body"),
    )


def _build_file_metadata_columns(path: Column, modified_at: Column) -> list[Column]:
    """Build ``file_id`` and ``arrived_at``. The ID hashes path and mtime, so a resent file is treated as new."""
    modified_utc = timestamp_add(
        "MICROSECOND",
        unix_micros(modified_at),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    return [
        xxhash64(path, modified_at).alias("file_id"),
        modified_utc.alias("arrived_at"),
    ]


def _to_file_listing(binary_files: DataFrame) -> DataFrame:
    metadata_cols = _build_file_metadata_columns(col("path"), col("modificationTime"))
    return binary_files.filter(col("length") > 0).select(
        *metadata_cols, col("path").alias("file_path")
    )


def _read(
    spark: SparkSession, paths: str | list[str], whole_files: bool = False
) -> DataFrame:
    """Read lines as bytes with file metadata, split offset (``block``) and a ``row`` ID increasing within the split."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return spark.read.text(
        paths, wholetext=whole_files, lineSep="\n", recursiveFileLookup=True
    ).select(
        *_build_file_metadata_columns(path, col("_metadata.file_modification_time")),
        substring_index(path, "/", -1).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").cast("binary").alias("text"),
    )


def _compute_split_offsets(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each split's offset (``shift``) from row IDs to line numbers, along with any ``extra_aggs``."""
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.max("row").alias("last_row"), count("*").alias("lines"), *extra_aggs
    )
    last_line_id = (
        F.sum("lines").over(Window.partitionBy("file_id").orderBy("block")) - 1
    )
    return checkpoint_dataframe(
        splits.withColumn("shift", last_line_id - col("last_row"))
    )


def _add_line_ids(lines: DataFrame, splits: DataFrame, num_splits: int) -> DataFrame:
    """Add ``line_id``, the zero-based line number within each file."""
    joined_df = lines.join(
        broadcast_if_small(splits.select(*_SPLIT_KEY, "shift"), num_splits), _SPLIT_KEY
    )
    return joined_df.withColumns(
        {"line_id": col("row") + col("shift"), "text": col("text").cast("string")}
    )


def _strip_trailing_cr(text: Column) -> Column:
    """Strip the CR from a CRLF line ending. Operates on bytes because the text may not be valid UTF-8."""
    stripped = substring(text.cast("binary"), lit(1), octet_length(text) - 1).cast(
        "string"
    )
    return when(text.endswith("\r"), stripped).otherwise(text)
