"""Dry-run data quality audits that report what a load would reject or silently convert to null."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
)

from cartmill.datasets import (
    COMMERCE_DATASETS,
    DATASETS,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    Dataset,
)
from cartmill.functions.parsing import parse_double, parse_int, parse_timestamp
from cartmill.functions.text import is_blank
from cartmill.ingest.api import with_api_key_columns
from cartmill.operators.cleansing import coerce_integers
from cartmill.operators.constraints import (
    has_null_key,
    null_key_columns,
    too_long_columns,
)
from cartmill.operators.dedup import flag_seen
from cartmill.operators.joins import prefilter_by_batch_keys, salted_join
from cartmill.runtime import checkpoint_dataframe, create_local_dataframe
from cartmill.sources.records import bind_json, find_header_position, split_records

VALUE_CLASSES = ("missing", "blank", "too_long", "unreadable", "valid")


def find_constraint_violations(
    pages: DataFrame,
    read_existing: Callable[[Dataset], DataFrame],
    datasets: Sequence[Dataset] = COMMERCE_DATASETS,
) -> DataFrame:
    """List the constraint violations of each fetched object, identified by ``page_id`` and ``object_no``.

    ``null_key`` and ``too_long`` report the offending column. ``repeated_key`` flags every object whose key is
    duplicated within its fetch, and ``known_key`` flags those whose key is already in the table. A ``broken`` page is
    listed once, as object 0.
    """
    datasets = [with_api_key_columns(dataset) for dataset in datasets]
    objects_df = checkpoint_dataframe(
        reduce(
            DataFrame.union, [_validate_objects(pages, dataset) for dataset in datasets]
        )
    )
    existing_keys_df = reduce(
        DataFrame.union,
        [
            read_existing(dataset).select(_serialize_key(dataset).alias("key"))
            for dataset in datasets
        ],
    )

    keyed_df = objects_df.filter(col("key").isNotNull()).drop("violations")
    existing_keys_df = prefilter_by_batch_keys(
        existing_keys_df, keyed_df, ["key"], keyed_df.count()
    )
    key_counts_df = flag_seen(
        keyed_df.groupBy("key", "fetched_at").count(), existing_keys_df, ["key"]
    )
    is_duplicate = col("count") > 1
    key_exists = col("is_seen")
    rules = array(
        _violation("repeated_key", when(is_duplicate, "")),
        _violation("known_key", when(key_exists, "")),
    )
    conflicting_keys_df = key_counts_df.filter(is_duplicate | key_exists).select(
        "key", "fetched_at", rules.alias("violations")
    )
    key_violations_df = salted_join(
        keyed_df,
        conflicting_keys_df,
        ["key", "fetched_at"],
        spread_by=["page_id", "object_no"],
    )
    violations_df = objects_df.unionByName(key_violations_df).select(
        "dataset", "page_id", "object_no", inline("violations")
    )
    return violations_df.filter(col("column_name").isNotNull())


def _violation(rule: str, column_name: Column) -> Column:
    """Build a violation struct. ``column_name`` is empty for an object-level violation and null if the rule passes."""
    return struct(lit(rule).alias("rule"), column_name.alias("column_name"))


def _serialize_key(dataset: Dataset) -> Column:
    """Serialize the key so that one join covers all datasets. Parts are length-prefixed to avoid collisions."""
    parts = [part for name in dataset.key for part in (length(name), col(name))]
    return when(~has_null_key(dataset), concat_ws(":", lit(dataset.name), *parts))


def _validate_objects(pages: DataFrame, dataset: Dataset) -> DataFrame:
    objects_df = bind_json(pages.filter(col("dataset") == dataset.name), dataset)
    typed_df = coerce_integers(
        objects_df, [field.name for field in dataset.key_fields if field.type == INT]
    )
    rules = array(
        *[_violation("null_key", column) for column in null_key_columns(dataset)],
        *[_violation("too_long", column) for column in too_long_columns(dataset)],
    )
    violations = when(col("broken"), array(_violation("broken", lit("")))).otherwise(
        F.filter(rules, lambda rule: rule["column_name"].isNotNull())
    )
    return typed_df.select(
        "dataset",
        "fetched_at",
        "page_id",
        "object_no",
        _serialize_key(dataset).alias("key"),
        violations.alias("violations"),
    )


def audit_column_types(
    files_df: DataFrame,
    lines_df: DataFrame,
    datasets: Iterable[Dataset] = DATASETS.values(),
) -> DataFrame:
    """Count the raw CSV values in each of ``VALUE_CLASSES``, per dataset and business column.

    Each value is assigned to the first matching class, so the five counts sum to ``records``. All datasets are
    audited in a single pass over the lines.
    """
    schemas_df = create_local_dataframe(
        files_df.sparkSession,
        [
            (
                dataset.name,
                [(field.name, field.type, field.limit) for field in dataset.fields],
            )
            for dataset in datasets
        ],
        "dataset string, columns array<struct<column_name string, type string, max_length int>>",
    )
    indexed_columns = transform(
        "columns",
        lambda column: column.withField(
            "position", find_header_position(col("header_line"), column["column_name"])
        ),
    )
    layouts_df = files_df.join(broadcast(schemas_df), "dataset").select(
        "file_id", "dataset", indexed_columns.alias("columns")
    )
    records_df = split_records(
        salted_join(lines_df, layouts_df, ["file_id"], spread_by=["line_id"])
    )
    values_df = records_df.select("dataset", "fields", inline("columns")).withColumn(
        "text", get("fields", "position")
    )

    text, data_type = col("text"), col("type")
    parsers = {INT: parse_int, DOUBLE: parse_double, TIMESTAMP: parse_timestamp}
    is_parseable = greatest(
        data_type == STRING,
        *[
            parse(when(data_type == type_name, text)).isNotNull()
            for type_name, parse in parsers.items()
        ],
    )
    value_class = (
        when(text.isNull(), "missing")
        .when(is_blank(text), "blank")
        .when(length(text) > col("max_length"), "too_long")
        .when(~col("readable"), "unreadable")
        .otherwise("valid")
    )
    counts = [count_if(col("class") == name).alias(name) for name in VALUE_CLASSES]
    classified_df = values_df.withColumn("readable", is_parseable).select(
        "dataset", "column_name", value_class.alias("class")
    )
    return classified_df.groupBy("dataset", "column_name").agg(
        count("*").alias("records"), *counts
    )
