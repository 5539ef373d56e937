"""Reassemble multiline CSV records from lines that were read in parallel.

A quote opens a quoted field only at the start of the field, so counting quotes cannot determine whether a line begins
inside one. Instead, each line is treated as a state transition that preserves, toggles or resets the quote state.
Transitions are composed within each split and then across splits, so record boundaries are found without shuffling
the line text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lag,
    last,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from cartmill.functions.parsing import QUOTED_TEXT
from cartmill.operators.joins import broadcast_if_small
from cartmill.runtime import checkpoint_dataframe

_SPLIT_KEY = ["file_id", "block"]


def has_unclosed_quote(text: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf'^(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines (``file_id``, ``block``, ``line_id``, ``text``) into records, keyed by their first line's id.

    ``text`` is null if a multiline field is never closed or has trailing text after its closing quote.
    """
    spans = checkpoint_dataframe(_find_multiline_spans(lines))
    valid_spans = spans.filter("is_sound")
    span_lines = valid_spans.select(
        "file_id", "record", explode(sequence("record", "last_line")).alias("line_id")
    )
    tagged_lines = lines.join(
        broadcast_if_small(span_lines, span_lines.count()),
        ["file_id", "line_id"],
        "left",
    )

    text = array_join(sort_array(collect_list(struct("line_id", "text")))["text"], "\n")
    merged = (
        tagged_lines.filter(col("record").isNotNull())
        .groupBy("file_id", "record")
        .agg(text)
    )
    malformed = spans.filter("NOT is_sound").select("file_id", "record", lit(None))
    return (
        tagged_lines.filter(col("record").isNull())
        .select("file_id", "line_id", "text")
        .union(merged)
        .union(malformed)
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return each multiline record's first line (``record``), ``last_line`` and validity flag (``is_sound``)."""
    text = col("text")
    from_outside = has_unclosed_quote(text)
    from_inside = has_unclosed_quote(concat(lit('"'), text))
    transitions = lines.filter(text.contains('"')).select(
        *_SPLIT_KEY,
        "line_id",
        (from_outside & ~from_inside).cast("long").alias("flips"),
        when(from_outside == from_inside, from_outside.cast("long")).alias("fixed"),
        text.rlike(rf'^{QUOTED_TEXT}"(?!,|\r?\z)').alias("closes_badly"),
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("line_id")
    file_window = Window.partitionBy("file_id").orderBy("block")
    transitions = _accumulate_quote_state(transitions, split_window)

    splits = transitions.groupBy(_SPLIT_KEY).agg(
        *(max_by(name, "line_id").alias(name) for name in ("flips", "fixed"))
    )
    entry_state = (
        lag(coalesce("fixed", "flips") % 2, default=0).over(file_window).alias("entry")
    )
    states = transitions.join(
        _accumulate_quote_state(splits, file_window).select(*_SPLIT_KEY, entry_state),
        _SPLIT_KEY,
    )
    states = states.withColumn(
        "after", coalesce("fixed", col("entry") + col("flips")) % 2
    )
    before, after = col("before"), col("after")
    states = states.withColumn(
        "before", coalesce(lag("after").over(split_window), "entry")
    ).filter(before + after > 0)
    fragments = checkpoint_dataframe(
        states.withColumn(
            "begun", F.max(when(before == 0, col("line_id"))).over(split_window)
        )
    )

    previous_start = (
        F.max(F.max("begun"))
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("begun_earlier")
    )
    record_id = coalesce("begun", "begun_earlier").alias("record")
    return (
        fragments.join(fragments.groupBy(_SPLIT_KEY).agg(previous_start), _SPLIT_KEY)
        .groupBy("file_id", record_id)
        .agg(
            F.max("line_id").alias("last_line"),
            (bool_or(after == 0) & ~bool_or((before == 1) & col("closes_badly"))).alias(
                "is_sound"
            ),
        )
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each row's transition with all preceding ones. An odd ``fixed`` means inside a quoted field."""
    cumulative = transitions.withColumn("flips", F.sum("flips").over(window))
    reset_offset = last(col("fixed") - col("flips"), ignorenulls=True).over(window)
    return cumulative.withColumn("fixed", reset_offset + col("flips"))
