"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"

_SUM_BLOCK = 256


def null_to_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Cast text to binary so that invalid UTF-8 cannot fail in transfer to Python workers. Null becomes empty bytes."""
    return null_to_empty(col_name).cast("binary")


def sanitize_utf8(col_name: str) -> Column:
    """Replace invalid UTF-8 with U+FFFD, and null with an empty string."""
    return make_valid_utf8(null_to_empty(col_name))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return an integer array's inclusive prefix sums. Appending copies an array, so long ones are summed in blocks."""

    def accumulate(initial: Column, numbers: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), greatest(size(numbers), lit(1)), lit(_SUM_BLOCK))
        return transform(starts, lambda start: F.slice(numbers, start, _SUM_BLOCK))

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return let(
            accumulate(lit(0), totals),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(accumulate(offsets[i], block), 2, _SUM_BLOCK),
            ),
        )

    return flatten(let(let(values, split_into_blocks), accumulate_blocks))
