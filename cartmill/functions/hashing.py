"""MD5 key and content hashes used to identify records during ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, md5, when

from cartmill.datasets import DOUBLE, INT, STRING, TIMESTAMP, Field
from cartmill.functions.text import plain_decimal, format_timestamp_seconds, strip

# The field separator and the content hash's null placeholder. Stored hashes depend on both, so do not change them.
SEPARATOR = "|"
NULL_TEXT = "None"


def key_hash(fields: Sequence[Field], salt: Column | None = None) -> Column:
    """Hash ``fields`` in the given order, ignoring case and surrounding whitespace.

    Nulls, empty strings and zeros hash identically. If given, ``salt`` is appended without normalization.
    """
    parts = [coalesce(_normalize_key_field(field), lit("")) for field in fields]
    return md5(concat_ws(SEPARATOR, *parts, *([] if salt is None else [salt])))


def content_hash(fields: Sequence[Field]) -> Column:
    """Hash ``fields`` sorted by name for change detection. The hash is sensitive to case and whitespace."""
    parts = [
        coalesce(_field_to_string(field), lit(NULL_TEXT))
        for field in sorted(fields, key=lambda field: field.name)
    ]
    return md5(concat_ws(SEPARATOR, *parts))


def _normalize_key_field(field: Field) -> Column:
    if field.type == STRING:
        return lower(strip(col(field.name)))
    if field.type in (INT, DOUBLE):
        return when(col(field.name) != 0, _field_to_string(field))
    return _field_to_string(field)


def _field_to_string(field: Field) -> Column:
    value = col(field.name)
    if field.type == DOUBLE:
        return plain_decimal(value)
    if field.type == TIMESTAMP:
        return format_timestamp_seconds(value)
    return value.cast("string")
