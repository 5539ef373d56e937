"""Map raw CSV records and JSON objects to a dataset's columns by name, leaving the values as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exists,
    get,
    is_valid_utf8,
    isnull,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    nullif,
    posexplode_outer,
    reverse,
    size,
    transform,
    when,
)

from cartmill.datasets import Dataset
from cartmill.functions.parsing import (
    unescape_json_numbers,
    csv_fields,
    parse_json,
    escape_json_numbers,
)
from cartmill.functions.text import is_blank


def find_header_position(
    header_line: Column, name: Column, renames: Mapping[str, str] | None = None
) -> Column:
    """Return a column's 0-based header index after ``renames``, or null if missing. Duplicates use the last index."""
    header = csv_fields(header_line)
    if renames:
        rename_map = map_from_arrays(lit(list(renames)), lit(list(renames.values())))
        header = transform(
            header, lambda source_name: coalesce(rename_map[source_name], source_name)
        )
    return (size(header) - nullif(array_position(reverse(header), name), lit(0))).cast(
        "int"
    )


def resolve_column_positions(
    header_line: Column, dataset: Dataset, renames: Mapping[str, str] | None = None
) -> Column:
    """Return an array with the header index of each business column (see ``find_header_position``)."""
    return transform(
        lit(dataset.columns),
        lambda name: find_header_position(header_line, name, renames),
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``fields`` and ``valid_utf8``, dropping empty lines. Invalid bytes become U+FFFD."""
    text = col("raw_line").cast("string")
    return (
        lines.filter(~length("raw_line").eqNullSafe(0))
        .withColumns(
            {"raw_line": make_valid_utf8(text), "valid_utf8": is_valid_utf8(text)}
        )
        .withColumn("fields", csv_fields(col("raw_line")))
        .drop("raw_line")
    )


def bind_csv(lines: DataFrame, files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per CSV record, with its file's columns, ``line_id``, ``valid_utf8`` and the business columns.

    ``files`` must have a ``positions`` column from ``resolve_column_positions``. Fields missing from the header or the
    record are null, and empty fields are empty strings. ``well_quoted`` is false if the record's ``raw_line`` could
    not be reassembled.
    """
    values = [
        get("fields", col("positions")[index]).alias(name)
        for index, name in enumerate(dataset.columns)
    ]
    records = split_records(lines.join(files, "file_id"))
    return records.select(
        "*", col("fields").isNotNull().alias("well_quoted"), *values
    ).drop("fields", "positions")


def build_string_struct_type(field_names: Iterable[str]) -> str:
    """Build the DDL struct type that reads every field of a JSON object as a string."""
    return f"struct<{', '.join(f'`{name}` string' for name in field_names)}>"


def bind_json(pages: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per JSON object, with its page's columns, a 1-based ``object_no`` and the business columns.

    A null or blank ``body`` is treated as an empty page. Any other body that is not a JSON array of objects is
    malformed and produces a single row with ``broken`` set to true and ``object_no`` 0.
    """
    objects = col("objects")
    parsed = pages.filter(~is_blank(col("body"))).withColumn(
        "objects",
        parse_json(
            escape_json_numbers(col("body")),
            f"array<{build_string_struct_type(dataset.columns)}>",
        ),
    )
    page_columns = [name for name in pages.columns if name != "body"]
    values = [
        unescape_json_numbers(col("object")[name]).alias(name)
        for name in dataset.columns
    ]
    return (
        parsed.withColumn("broken", objects.isNull() | exists(objects, isnull))
        .select(
            *page_columns,
            "broken",
            posexplode_outer(when(~col("broken"), objects)).alias("at", "object"),
        )
        .filter(col("broken") | col("at").isNotNull())
        .select(
            *page_columns,
            "broken",
            coalesce(col("at") + 1, lit(0)).alias("object_no"),
            *values,
        )
    )
