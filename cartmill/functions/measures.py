"""Convert monetary amounts, timestamps and date keys to their storage formats."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    lit,
    lpad,
    month,
    raise_error,
    when,
    year,
)


def round_to_cents(column: str, precision: int = 18) -> Column:
    """Round an amount to cents, half away from zero. Exceeding ``precision`` fails the job regardless of ANSI mode."""
    amount = col(column)
    overflow_error = raise_error(
        concat(
            lit(f"{column} does not fit decimal({precision},2): "),
            amount.cast("string"),
        )
    )
    return when(
        amount.isNotNull(),
        coalesce(amount.try_cast(f"decimal({precision},2)"), overflow_error),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_date_key(column: str) -> Column:
    """Convert a date or timestamp to an integer date key, e.g. 20180105 for 5 January 2018."""
    return year(column) * 10000 + month(column) * 100 + dayofmonth(column)


def format_year_month(date_key_column: str) -> Column:
    """Format a date key as a year and month, e.g. ``2018-01``."""
    digits = lpad(col(date_key_column).cast("string"), 8, "0")
    return concat(digits.substr(1, 4), lit("-"), digits.substr(5, 2))
