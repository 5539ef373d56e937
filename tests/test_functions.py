"""Tests for column expressions on hand-picked inputs. The malformed and adversarial values are synthetic."""

from __future__ import annotations

import csv
import hashlib
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cartmill.datasets import DOUBLE, FEEDBACK, INT, STRING, Field
from cartmill.functions.hashing import content_hash, key_hash
from cartmill.functions.measures import round_to_cents
from cartmill.functions.parsing import (
    US_DAY,
    US_TIME,
    TimestampFormats,
    csv_fields,
    parse_double,
    parse_int,
    parse_json,
    parse_timestamp,
)
from cartmill.functions.text import (
    is_blank,
    format_timestamp_micros,
    plain_decimal,
    strip,
)
from cartmill.runtime import create_local_dataframe
from tests.support.checks import settings
from tests.support.made_up import encode_csv_line


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, data_type: str = "string") -> None:
        input_df = create_local_dataframe(
            spark, [(value,) for value in expected], f"value {data_type}"
        ).repartition(2)
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect())
            == expected
        )

    return assert_outputs


def test_parse_int_accepts_only_optional_sign_and_ascii_digits(check):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "\t7 \n": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    check(
        parse_int,
        valid
        | dict.fromkeys(
            [None, "", " ", "3.0", "1e3", "2147483648", "٣", "1_000", "7\x00", "+"]
        ),
    )


def test_parse_double_accepts_only_finite_decimals(check):
    valid = {
        "3": 3.0,
        "1e3": 1000.0,
        " -.5 ": -0.5,
        "5.": 5.0,
        "+1.5E-2": 0.015,
        "1e-999": 0.0,
    }
    check(
        parse_double,
        valid
        | dict.fromkeys(
            ["", ".", "12,50", "NaN", "inf", "1e999", "-1e999", "1.5d", "0x1p3"]
        ),
    )


def test_parse_timestamp_accepts_all_four_formats(check):
    valid = {
        "2018-01-05 03:04:05": datetime(2018, 1, 5, 3, 4, 5),
        " 1/5/2018 3:04\t": datetime(2018, 1, 5, 3, 4),
        "01/05/2018": datetime(2018, 1, 5),
        "2018-1-5": datetime(2018, 1, 5),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2/30/2018",
        "1/5/18",
        "1/5/2018 3:04:05",
        "2018-01-05T03:04:05",
        "2018-01-05 03:04",
        "0000-01-01",
    ]
    check(
        parse_timestamp,
        valid | dict.fromkeys([*invalid, "1/5/2018 24:00", "now", "2018", ""]),
    )


def test_parse_timestamp_with_selected_formats_and_no_trimming(check):
    us_formats = TimestampFormats((US_TIME, US_DAY), trim=False)
    invalid = dict.fromkeys(["2018-01-05 03:04:05", " 1/5/2018", "1/5/2018\n"])
    check(
        lambda text: parse_timestamp(text, us_formats),
        {"1/5/2018": datetime(2018, 1, 5)} | invalid,
    )


def test_whitespace_handling_matches_python(check):
    characters = list(map(chr, range(0x3100)))
    check(
        strip, {f"{char}a b{char}": f"{char}a b{char}".strip() for char in characters}
    )
    check(is_blank, {char: char.isspace() for char in characters} | {"": True})


def test_csv_fields_round_trips_csv_writer_output(check):
    rng = Random(1)
    records = [["x" * 100_000 + '"' * 50_000, ""]]
    for _ in range(500):
        lengths = rng.choices(range(5), k=rng.randint(1, 4))
        records.append(
            ["".join(rng.choices('a,"\n\r\\ $é', k=length)) for length in lengths]
        )
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    check(
        csv_fields,
        {
            encode_csv_line(record, quoting).decode(): record
            for record in records
            for quoting in quoting_modes
        },
    )


def test_quote_inside_unquoted_csv_field_is_literal(check):
    check(csv_fields, {'5" disk,"a,b"': ['5" disk', "a,b"], '"a"b,c': ["ab", "c"]})


def test_parse_json_requires_single_valid_value_matching_schema(check):
    valid = {
        "[]": [],
        ' [{"a": 1}, {"b": 2}]\n': ["1", None],
        '[{"a": true, "A": 0}]': ["true"],
    }
    invalid = [
        None,
        "",
        "null",
        '{"a": 1}',
        "[1]",
        "[{}] x",
        "[],[]",
        '[]], "x": 1}',
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ]
    check(
        lambda text: parse_json(text, "array<struct<a string>>")["a"],
        valid | dict.fromkeys(invalid),
    )


def test_plain_decimal_uses_shortest_repr_without_exponent(check):
    rng = Random(2)
    values = [
        64.0,
        1e7,
        1e-4,
        2e23,
        1e23,
        2.0**-44,
        2.82879384806159e17,
        -1.5e-7,
        0.1 + 0.2,
    ]
    for _ in range(5000):
        values.append(
            float(f"{rng.uniform(-1, 1):.{rng.randint(1, 17)}f}e{rng.randint(-25, 25)}")
        )
    formatted = {value: f"{Decimal(repr(value)):f}" for value in values if value}
    check(
        plain_decimal,
        {
            value: text if "." in text else f"{text}.0"
            for value, text in formatted.items()
        },
        "double",
    )


def test_round_to_cents_uses_shortest_decimal_repr(check):
    expected = {1.005: "1.01", 2.675: "2.68", -0.005: "-0.01", 0.004: "0.00"}
    check(
        lambda _: round_to_cents("value"),
        {value: Decimal(text) for value, text in expected.items()} | {None: None},
        "double",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_round_to_cents_raises_on_overflow(spark, ansi):
    amounts_df = create_local_dataframe(spark, [(99_999_999.995,)], "price double")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="price does not fit"
    ):
        amounts_df.select(round_to_cents("price", 10)).collect()


def test_hashes_use_documented_input_format(spark):
    review_df = create_local_dataframe(
        spark, [(" F1", "o1", 2, datetime(2018, 1, 11), None)], FEEDBACK.schema
    )
    salt = format_timestamp_micros(
        lit("2025-01-02 03:04:05.00006").cast("timestamp_ntz")
    )
    column_types = {
        "a": INT,
        "b": DOUBLE,
        "c": STRING,
        "d": INT,
        "e": DOUBLE,
        "f": STRING,
    }
    mixed_types_df = create_local_dataframe(
        spark,
        [(0, -0.0, None, 2, 64.0, "Feb")],
        ", ".join(map(" ".join, column_types.items())),
    )
    hashes = [
        *review_df.select(
            content_hash(FEEDBACK.fields), key_hash(FEEDBACK.key_fields, salt)
        ).first(),
        *mixed_types_df.select(
            key_hash([Field(*spec) for spec in column_types.items()])
        ).first(),
    ]
    hash_inputs = [
        "None|2018-01-11 00:00:00| F1|2|o1",
        "f1|o1|2025-01-02T03:04:05.000060Z",
        "|||2|64.0|feb",
    ]
    assert hashes == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]
