"""Ingest API fetches. A fetch is all pages of a dataset with the same ``fetched_at`` and is loaded atomically.

``pages`` has the columns ``page_id``, ``dataset``, ``fetched_at`` and ``body``, plus an optional ``fetch_id`` to
distinguish fetches with the same timestamp. A fetch must be complete when first loaded, as it is never reprocessed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from cartmill.datasets import FEEDBACK, ORDERS, Dataset
from cartmill.functions.hashing import content_hash
from cartmill.functions.measures import timestamp_ntz_literal
from cartmill.functions.parsing import ISO_TIME, US_DAY, US_TIME, TimestampFormats
from cartmill.ingest.tables import (
    ARCHIVE,
    DROPPED,
    FINAL,
    LOADED,
    LoadLogEntry,
    LoadTables,
    count_accepted_records,
)
from cartmill.operators.cleansing import cast_to_schema
from cartmill.operators.constraints import has_null_key, is_too_long
from cartmill.operators.dedup import flag_first_per_key, flag_seen, insert_ignore
from cartmill.operators.joins import prefilter_by_batch_keys
from cartmill.runtime import cached, checkpoint_dataframe, create_local_dataframe
from cartmill.sources.landing import escape_glob_paths, scan_json
from cartmill.sources.records import bind_json

# Each load tracks key overlaps in a 64-bit mask: bit 0 is the final table and bit n is the load's n-th fetch.
# A larger backlog is split across several loads, with the same result.
FETCHES_PER_LOAD = 62
_TABLE_BIT = 1

_HASH_KIND = "content"
_POSITION_COLUMNS = ("fetch_no", "page_id", "object_no")


def with_api_key_columns(dataset: Dataset) -> Dataset:
    """Return the dataset with the business key used by the API, where feedback is keyed by ``feedback_id`` alone."""
    return (
        replace(dataset, key=("feedback_id",))
        if dataset.name == FEEDBACK.name
        else dataset
    )


def get_api_timestamp_formats(dataset: Dataset, trim: bool = False) -> TimestampFormats:
    """Return the expected API timestamp formats. Orders use only US formats, so ISO timestamps parse to null."""
    return TimestampFormats(
        (
            (US_TIME, US_DAY)
            if dataset.name == ORDERS.name
            else (ISO_TIME, US_TIME, US_DAY)
        ),
        trim,
    )


def ingest_append(
    tables: LoadTables, pages: DataFrame, forms: TimestampFormats | None = None
) -> DataFrame:
    """Append pending fetches to the final table, oldest first, and return the load report.

    A fetch is rejected with the first status that applies: ``broken`` (a page is not an array of objects), ``empty``,
    ``null_key``, ``too_long``, ``repeated_key`` (a duplicate key within the fetch) or ``known_key`` (a key already in
    the table or in an earlier accepted fetch).
    """
    dataset = with_api_key_columns(tables.dataset)
    for fetches in _iter_pending_fetches(tables, pages):
        with cached(
            _parse_fetched_objects(
                pages, dataset, fetches, forms or get_api_timestamp_formats(dataset)
            )
        ) as objects_df:
            _reject_invalid_fetches(
                fetches, _validate_fetches(objects_df, dataset).collect()
            )
            valid_df = _filter_accepted_objects(objects_df, fetches)
            existing_df = prefilter_by_batch_keys(
                tables.rows(), valid_df, dataset.key, count_accepted_records(fetches)
            )
            _reject_overlapping_fetches(
                fetches,
                _find_key_overlaps(valid_df, existing_df, dataset.key).collect(),
            )
            tables.append(_filter_accepted_objects(objects_df, fetches), fetches)
    return tables.load_report()


def ingest_by_content(
    tables: LoadTables, pages: DataFrame, forms: TimestampFormats | None = None
) -> DataFrame:
    """Load pending fetches through the staging table, deduplicating by content hash, and return the load report.

    Objects whose hash is already in the table are archived, once per key. The rest are staged, once per fetch, and
    inserted if their key is new or recorded as ``dropped`` otherwise, since rows are never updated. Fetches that fail
    validation are rejected as ``broken``, ``empty``, ``null_key`` or ``too_long``.
    """
    dataset = with_api_key_columns(tables.dataset)
    key_columns = dataset.key
    hash_expr = content_hash(dataset.fields)
    lineage = {
        "dv_load_timestamp": col("fetched_at"),
        "event_id": lit(None).cast("string"),
    }
    for fetches in _iter_pending_fetches(tables, pages):
        typed_df = _parse_fetched_objects(
            pages, dataset, fetches, forms or get_api_timestamp_formats(dataset)
        )
        with cached(typed_df.withColumn("md5_hash", hash_expr)) as objects_df:
            _reject_invalid_fetches(
                fetches, _validate_fetches(objects_df, dataset).collect()
            )
            accepted_df, batch_size = _filter_accepted_objects(
                objects_df, fetches
            ).withColumns(lineage), count_accepted_records(fetches)
            hashes_df = prefilter_by_batch_keys(
                tables.hashes(_HASH_KIND, hash_expr),
                accepted_df,
                ["md5_hash"],
                batch_size,
            )
            candidates_df = checkpoint_dataframe(
                flag_seen(
                    _keep_first_two_copies(accepted_df, key_columns),
                    hashes_df,
                    ["md5_hash"],
                )
            )
            promoted_df = _select_versions_to_promote(
                candidates_df,
                prefilter_by_batch_keys(
                    tables.rows(), candidates_df, key_columns, batch_size
                ),
                key_columns,
            )
            tables.promote(
                _route_versions(
                    candidates_df, promoted_df, tables.archived(), key_columns
                ),
                fetches,
                _HASH_KIND,
            )
    return tables.load_report()


def ingest_saved_responses(
    tables: LoadTables,
    listing_df: DataFrame,
    ingest_fn: Callable[[LoadTables, DataFrame], DataFrame] = ingest_append,
    fetched_at: datetime | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Load the JSON files in a landing folder listing. Files already in the load log are skipped without being read.

    Each file is one fetch. If ``fetched_at`` is given, all new files form a single new fetch, even if an earlier
    fetch has the same timestamp.
    """
    logged_df = tables.load_report().select("file_id")
    logged_fetch_files_df = (
        tables.fetch_files.read()
        .join(logged_df.toDF("fetch_id"), "fetch_id", "left_semi")
        .select("file_id")
    )
    pending_files = listing_df.join(
        logged_df.union(logged_fetch_files_df), "file_id", "left_anti"
    ).collect()
    if not pending_files:
        return tables.load_report()
    paths = escape_glob_paths([file.file_path for file in pending_files])
    pages = scan_json(tables.spark, paths, tables.dataset, fetched_at, json_lines)
    if fetched_at:
        fetch_id = reduce(xor, (file.file_id for file in pending_files))
        fetch_files_df = create_local_dataframe(
            tables.spark,
            [(file.file_id, fetch_id) for file in pending_files],
            tables.fetch_files.schema,
        )
        tables.fetch_files.write_partition(fetch_files_df, tables.last_load() + 1)
        pages = pages.withColumn("fetch_id", lit(fetch_id).cast("bigint"))
    return ingest_fn(tables, pages)


def _fetch_key(pages: DataFrame) -> Column:
    return _build_fetch_key(
        col("fetched_at"), col("fetch_id") if "fetch_id" in pages.columns else lit(None)
    )


def _build_fetch_key(timestamp: Column, fetch_id: Column) -> Column:
    return struct(timestamp.alias("time"), fetch_id.cast("bigint").alias("id"))


def _iter_pending_fetches(
    tables: LoadTables, pages: DataFrame
) -> Iterator[list[LoadLogEntry]]:
    """Yield the fetches not yet in the load log, oldest first, in batches of up to ``FETCHES_PER_LOAD``."""
    fetched_df = pages.filter(col("dataset") == tables.dataset.name).select(
        _fetch_key(pages), lit(False)
    )
    while True:
        logged_df = tables.load_report().select(
            _build_fetch_key(col("delivered_at"), col("file_id")), lit(True)
        )
        status_df = (
            logged_df.union(fetched_df)
            .toDF("fetch", "done")
            .groupBy("fetch")
            .agg(bool_or("done").alias("done"))
        )
        batch = status_df.filter("NOT done").orderBy("fetch").take(FETCHES_PER_LOAD)
        if batch:
            yield [LoadLogEntry(*row.fetch) for row in batch]
        if len(batch) < FETCHES_PER_LOAD:
            return


def _parse_fetched_objects(
    pages: DataFrame,
    dataset: Dataset,
    fetches: Sequence[LoadLogEntry],
    forms: TimestampFormats,
) -> DataFrame:
    """Parse the JSON objects in ``fetches`` into typed rows with a 1-based ``fetch_no``."""
    timestamps = [timestamp_ntz_literal(fetch.delivered_at) for fetch in fetches]
    fetch_keys = array(
        *(
            _build_fetch_key(timestamp, lit(fetch.file_id))
            for timestamp, fetch in zip(timestamps, fetches, strict=True)
        )
    )
    filtered_df = pages.filter(
        (col("dataset") == dataset.name) & col("fetched_at").isin(timestamps)
    )
    numbered_df = filtered_df.withColumn(
        "fetch_no", array_position(fetch_keys, _fetch_key(pages)).cast("int")
    )
    batch_df = numbered_df.filter(col("fetch_no") > 0).select(
        "fetch_no", "fetched_at", "page_id", "body"
    )
    return cast_to_schema(bind_json(batch_df, dataset), dataset, forms)


def _filter_accepted_objects(
    objects_df: DataFrame, fetches: Sequence[LoadLogEntry]
) -> DataFrame:
    return objects_df.filter(
        col("fetch_no").isin(
            [
                fetch_no
                for fetch_no, fetch in enumerate(fetches, 1)
                if fetch.status == LOADED
            ]
        )
    )


def _validate_fetches(objects_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each fetch's object count and first validation failure. Key uniqueness is not checked here."""
    rejection_reason = (
        when(bool_or("broken"), "broken")
        .when(bool_or(has_null_key(dataset)), "null_key")
        .when(bool_or(is_too_long(dataset)), "too_long")
    )
    return objects_df.groupBy("fetch_no").agg(
        count_if(~col("broken")), rejection_reason
    )


def _reject_invalid_fetches(
    fetches: Sequence[LoadLogEntry], validation_results: Sequence[tuple]
) -> None:
    results_by_fetch = {
        fetch_no: (record_count, reason or LOADED)
        for fetch_no, record_count, reason in validation_results
    }
    for fetch_no, fetch in enumerate(fetches, 1):
        fetch.records, fetch.status = results_by_fetch.get(fetch_no, (0, "empty"))


def _find_key_overlaps(
    objects_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return, per fetch, a duplicate-key flag and a bitmask of the table and fetches that share a key with it.

    An overlap is a conflict only if the earlier fetch is accepted. The bitmasks allow conflicts to be resolved
    in order after a single pass over the keys, avoiding a table scan per fetch.
    """
    fetch_bit = expr("shiftleft(1L, fetch_no)")
    fetched_keys_df = objects_df.groupBy(*key_columns, "fetch_no").agg(
        fetch_bit.alias("holders"),
        when(count("*") > 1, fetch_bit).otherwise(0).alias("repeaters"),
    )
    existing_keys_df = existing_df.select(
        *key_columns, lit(_TABLE_BIT).alias("holders"), lit(0).alias("repeaters")
    )
    key_masks_df = (
        existing_keys_df.unionByName(fetched_keys_df.drop("fetch_no"))
        .groupBy(*key_columns)
        .agg(bit_or("holders").alias("holders"), bit_or("repeaters").alias("repeaters"))
    )
    return (
        key_masks_df.select("holders", "repeaters")
        .distinct()
        .withColumn("fetch_no", explode(sequence(lit(1), lit(FETCHES_PER_LOAD))))
        .filter(bit_get("holders", "fetch_no") == 1)
        .groupBy("fetch_no")
        .agg(bool_or(bit_get("repeaters", "fetch_no") == 1), bit_or("holders"))
    )


def _reject_overlapping_fetches(
    fetches: Sequence[LoadLogEntry], overlaps: Sequence[tuple]
) -> None:
    accepted_mask = _TABLE_BIT
    for fetch_no, has_duplicate_key, overlap_mask in sorted(overlaps):
        fetch = fetches[fetch_no - 1]
        if has_duplicate_key:
            fetch.status = "repeated_key"
        elif overlap_mask & accepted_mask:
            fetch.status = "known_key"
        else:
            accepted_mask |= 1 << fetch_no


def _keep_first_two_copies(
    objects_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the first two copies of each version (key and hash) in each fetch, numbered by ``copy_no``.

    At most one copy is staged and one archived, so further copies are redundant. Spark also applies the rank limit
    before the shuffle, which prevents heavily duplicated records from causing skew.
    """
    copy_no = row_number().over(
        Window.partitionBy("fetch_no", *key_columns, "md5_hash").orderBy(
            *_POSITION_COLUMNS
        )
    )
    return objects_df.withColumn("copy_no", copy_no).filter(col("copy_no") <= 2)


def _select_versions_to_promote(
    candidates_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Select the versions whose key and hash are both new when processed in arrival order.

    This is the first version of each new key, unless its hash was already inserted under another key. Such collisions
    are possible because values may contain the hash separator; the key's next version is then considered instead.
    """
    version_columns = [*key_columns, "md5_hash"]
    unseen_df = candidates_df.filter("NOT is_seen").select(
        *version_columns, *_POSITION_COLUMNS
    )
    while True:
        first_versions_df = checkpoint_dataframe(
            insert_ignore(unseen_df, existing_df, key_columns, _POSITION_COLUMNS)
        )
        collisions_df = flag_first_per_key(
            first_versions_df, ["md5_hash"], _POSITION_COLUMNS
        ).filter("NOT is_first")
        if collisions_df.isEmpty():
            return first_versions_df
        unseen_df = unseen_df.join(collisions_df, version_columns, "left_anti")


def _route_versions(
    candidates_df: DataFrame,
    promoted_df: DataFrame,
    archive_df: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Assign a ``destination`` to each unseen version and to the first unchanged duplicate of each key."""
    position = struct(*_POSITION_COLUMNS)
    promoted_position = col("stored_since")
    joined_df = candidates_df.join(
        promoted_df.select("md5_hash", position.alias("stored_since")),
        "md5_hash",
        "left",
    )
    is_duplicate = col("is_seen") | (promoted_position < position).eqNullSafe(True)
    unseen_df = joined_df.filter(~is_duplicate & (col("copy_no") == 1))
    staged_df = unseen_df.withColumn(
        "destination", when(promoted_position == position, FINAL).otherwise(DROPPED)
    )
    duplicates_df = insert_ignore(
        joined_df.filter(is_duplicate), archive_df, key_columns, _POSITION_COLUMNS
    ).withColumn("destination", lit(ARCHIVE))
    return staged_df.unionByName(duplicates_df).withColumn(
        "delivery_no", col("fetch_no") - 1
    )
