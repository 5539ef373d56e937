"""Parse raw strings as numbers, timestamps, CSV fields and JSON. Malformed input yields null, never an error."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from cartmill.functions.text import WHITESPACE_CLASS

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# The four source timestamp formats, with examples for 5 January 2018. Year 0000 is invalid.
ISO_TIME = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"  # 2018-01-05 03:04:05
US_TIME = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d?"  # 1/5/2018 3:04
US_DAY = r"\d\d?/\d\d?/(?!0000)\d{4}"  # 1/5/2018
ISO_DAY = r"(?!0000)\d{4}-\d\d?-\d\d?"  # 2018-01-05

# Matches the contents of a quoted CSV field. Possessive quantifiers avoid a stack overflow on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Match a JSON number that parsing would reformat, and the text up to the next one (consuming strings whole).
_LOSSY_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)
_UP_TO_NUMBER = (
    rf'(?s)\G(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER})[-+.\deE]++)*+'
)
# Randomly generated to avoid collisions with source data.
_NUMBER_MARKER = uuid.uuid4().hex[-16:]


@dataclass(frozen=True)
class TimestampFormats:
    """The timestamp formats accepted from a source, and whether surrounding whitespace is allowed."""

    patterns: tuple[str, ...]
    trim: bool


ALL_TIMESTAMP_FORMATS = TimestampFormats(
    (ISO_TIME, US_TIME, US_DAY, ISO_DAY), trim=True
)


def _extract_full_match(text: Column, pattern: str, trim: bool = True) -> Column:
    """Return the optionally trimmed text if it fully matches ``pattern``. A bare cast would accept ``1d`` or ``NaN``."""
    padding = f"{WHITESPACE_CLASS}*?" if trim else ""
    return nullif(
        regexp_extract(text, rf"^{padding}({pattern}){padding}\z", 1), lit("")
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits. ``3.0`` and ``1e3`` yield null."""
    return _extract_full_match(text, _INTEGER).try_cast("int")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = _extract_full_match(text, _DECIMAL).try_cast("double")
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def parse_timestamp(
    text: Column, forms: TimestampFormats = ALL_TIMESTAMP_FORMATS
) -> Column:
    """Parse a valid timestamp in one of the formats in ``forms``. Date-only values default to midnight."""
    matched = _extract_full_match(text, "|".join(forms.patterns), forms.trim)
    return regexp_replace(matched, r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast(
        "timestamp_ntz"
    )


def csv_fields(record: Column) -> Column:
    """Split an RFC 4180 record into an array. Unlike ``from_csv``, this distinguishes empty from missing fields."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f'((?:"{QUOTED_TEXT}")?+[^,]*+),'), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, f'^"({QUOTED_TEXT})"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def escape_json_numbers(json_text: Column) -> Column:
    """Quote and mark the numbers that parsing would reformat, such as ``1.50``. Invalid JSON stays invalid."""
    return regexp_replace(
        json_text, f"({_UP_TO_NUMBER})({_LOSSY_NUMBER})", f'$1"{_NUMBER_MARKER}$2"'
    )


def unescape_json_numbers(value: Column) -> Column:
    """Reverse ``escape_json_numbers`` on a JSON number, array or object that was read as a string."""
    unescaped = regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), unescaped).otherwise(value)


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one standard JSON value matching ``schema``, or return null.

    At the top level, ``from_json`` ignores trailing text and accepts a single object as an array. Wrapping the input
    in an envelope prevents both, and a final sentinel field verifies that the input did not close the envelope early.
    """
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"envelope_closed":true}')),
        f"values array<{schema}>, envelope_closed boolean, corrupt string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "corrupt",
        },
    )
    valid_envelopes = F.filter(
        array(envelope),
        lambda x: x["corrupt"].isNull()
        & x["envelope_closed"]
        & (size(x["values"]) == 1),
    )
    return get(get(valid_envelopes, 0)["values"], 0)
