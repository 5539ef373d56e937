"""Trim strings and format typed values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    format_string,
    greatest,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    transform,
    translate,
    when,
)

# All Unicode whitespace characters; the highest is U+3000. Spark's built-in trim removes only U+0020.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    return text.rlike(rf"^{WHITESPACE_CLASS}*+\z")


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp like ``2018-01-11 00:00:00``. ``date_format`` would shift values that fall in a DST gap."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp like ``2025-01-02T03:04:05.000006Z``."""
    fraction = rpad(regexp_extract(timestamp.cast("string"), r"\.([0-9]+)", 1), 6, "0")
    return concat(
        translate(format_timestamp_seconds(timestamp), " ", "T"),
        lit("."),
        fraction,
        lit("Z"),
    )


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string, with no exponent and at least one decimal place: ``64.0``."""
    text = value.cast("string")
    # The JVM may emit extra digits in scientific notation, so try shorter representations first.
    # It rounds those from the same digits, which can wrongly round up the 16th, so also try truncating to 16 digits.
    digits_15, digits_16, digits_17 = (
        format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)
    )
    candidates = array(
        digits_15, digits_16, regexp_replace(digits_17, "[0-9]e", "e"), digits_17
    )
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.cast("double") == value
    )
    return when(
        text.contains("E"), transform(exact_matches, _expand_scientific_notation)[0]
    ).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    exponent = substring_index(scientific, "e", -1).cast("int")
    zero = lit("0")
    digits = concat(
        repeat(zero, -exponent),
        regexp_replace(scientific, "[-.]|e.*", ""),
        repeat(zero, exponent),
    )
    decimal_text = overlay(digits, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return concat(
        regexp_extract(scientific, "^-?", 0),
        regexp_replace(decimal_text, "(?<=[0-9])0+$", ""),
    )
