"""Validate a variant column against a JSON Schema using column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_VALIDATION_KEYWORDS |= {
    "items",
    "minItems",
    "maxItems",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# Maps each JSON type to a regex matching the prefix of Spark's variant type name.
_SPARK_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}


def has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return has_type(value, "number") & (
            try_variant_get(value, "$", "double") % 1 == 0
        )
    return coalesce(schema_of_variant(value), lit("VOID")).rlike(
        f"^(?:{_SPARK_TYPES[json_type]})"
    )


def collect_matching_labels(*checks: tuple[Column, str]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return array_compact(
        array(*(when(condition, label) for condition, label in checks)).cast(
            "array<string>"
        )
    )


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return the schema violations in ``value`` as ``keyword:path``. Unsupported keywords raise ``ValueError``."""
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false.")

    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return when(has_type(value, json_type), try_variant_get(value, "$", spark_type))

    def has_any_type(types: str | list[str]) -> Column:
        return reduce(
            or_,
            (
                has_type(value, json_type)
                for json_type in ([types] if isinstance(types, str) else types)
            ),
        )

    def is_in_enum(options: list) -> Column:
        return _to_canonical_json(value).isin(
            *(
                _to_canonical_json(parse_json(lit(json.dumps(option))))
                for option in options
            )
        )

    number = cast_if_type("number", "double")
    text = cast_if_type("string", "string")
    items = cast_if_type("array", "array<variant>")
    fields = cast_if_type("object", "map<string, variant>")
    properties = schema.get("properties", {})
    has_additional_properties = exists(
        map_keys(fields), lambda key: ~key.isin(*properties)
    )
    violation_checks = {
        "type": lambda types: ~has_any_type(types),
        "enum": lambda options: ~is_in_enum(options),
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "minLength": lambda min_length: length(text) < min_length,
        "maxLength": lambda max_length: length(text) > max_length,
        "pattern": lambda pattern: ~text.rlike(pattern),
        "minItems": lambda min_items: array_size(items) < min_items,
        "maxItems": lambda max_items: array_size(items) > max_items,
        "additionalProperties": lambda allowed: has_additional_properties
        & (not allowed),
    }
    checks = [
        (violation_checks[keyword](rule), f"{keyword}:{path}")
        for keyword, rule in schema.items()
        if keyword in violation_checks
    ]
    checks += [
        (~map_contains_key(fields, name), f"required:{path}.{name}")
        for name in schema.get("required", ())
    ]
    nested_violations = [
        when(
            map_contains_key(fields, name),
            find_schema_violations(fields[name], subschema, f"{path}.{name}"),
        )
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        item_violations = transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        nested_violations.append(array_distinct(flatten(item_violations)))
    return concat(
        collect_matching_labels(*checks),
        *(coalesce(violations, array()) for violations in nested_violations),
    )


def _to_canonical_json(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))
