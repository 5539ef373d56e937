"""Mix data sources with weights that change during training, using only DataFrame functions.

A schedule gives each source weights at evenly spaced points from the start of training (0) to its end (1), linearly
interpolated in between. The area under that curve is the source's overall weight and sets its target size. The area up
to a given time, scaled to the target, is the source's cumulative demand. Each epoch samples a source's documents in the
same pseudo-random order, and each document is scheduled at the time when cumulative demand reaches its midpoint offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartmill.llm.expressions import let, word_count
from cartmill.operators.numbering import add_row_numbers
from cartmill.runtime import checkpoint_dataframe, get_shuffle_partitions

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def build_round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``curves`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("key", _source_key())
    curve_array = array(*(lit([float(weight) for weight in curve]) for curve in curves))
    curve_idx = ((col("number") - 1) % len(curves)).cast("int")
    return add_row_numbers(sources, ["key"], "number").select(
        "source", curve_array[curve_idx].alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each document is sampled during training.

    ``schedule`` has ``source`` and ``weights``; ``size`` defaults to the word count of ``text``. ``budget`` times the
    corpus size is allocated to sources by weight. A target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed. Documents are never split, so a source misses its target by at most half a document.

    Returns every row with ``size``, ``source_size``, ``target``, ``taken`` (its size times its number of draws) and
    ``positions`` (the time of each draw), replacing existing columns of those names. The result depends on ``seed`` but
    not on partitioning. Null is treated as its own source, and a source without a schedule has weight 0. Documents of
    size 0 or null are never sampled. Null or duplicate ids get no special handling, and empty input gives empty output.
    """
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    sort_hash = xxhash64(lit(seed), "doc_id", size)
    rows = docs.select(
        struct("*").alias("doc"),
        _source_key().alias("key"),
        size.alias("size"),
        sort_hash.alias("lot"),
    )
    # Bucket each source by hash range, so that no task computes the running total of a whole source.
    rows = rows.withColumn(
        "stretch",
        shiftright("lot", 60 - get_shuffle_partitions(docs.sparkSession).bit_length()),
    )
    bucket_sizes = checkpoint_dataframe(
        rows.groupBy("key", "stretch").agg(F.sum("size").alias("size"))
    )
    sources = _allocate_budget(bucket_sizes, schedule, budget, max_epochs)
    bucket_offsets = bucket_sizes.select(
        "key",
        "stretch",
        _exclusive_cumulative_size(["key"], ["stretch"]).alias("start"),
    ).join(sources, "key")

    doc_offset = col("start") + _exclusive_cumulative_size(
        ["key", "stretch"], ["lot", "doc.doc_id", "size"]
    )
    with_midpoints = rows.join(bucket_offsets, ["key", "stretch"]).withColumn(
        "middle", doc_offset + col("size") / 2
    )
    epoch_offsets = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    scheduled = with_midpoints.withColumn(
        "positions",
        transform(
            sampled_offsets, lambda offset: _time_at_share(offset / col("target"))
        ),
    )
    doc_columns = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return scheduled.withColumn("taken", col("size") * F.size("positions")).select(
        *doc_columns, *_PLAN_COLUMNS
    )


def build_training_order(plan: DataFrame, keep_undrawn: bool = False) -> DataFrame:
    """Explode a plan into one row per draw, with its zero-based ``epoch`` and ``position``, range-sorted by position.

    Ties are broken by source and id. With ``keep_undrawn``, unsampled documents come last, with nulls in both columns.
    """
    explode = posexplode_outer if keep_undrawn else posexplode
    draws = plan.drop("epoch", "position").select(
        "*", explode("positions").alias("epoch", "position")
    )
    return draws.orderBy(asc_nulls_last("position"), "source", "doc_id")


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts a null source last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _exclusive_cumulative_size(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _integrate_weight_curves(schedule: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative area under the curve at each point, and ``weight``, the curve's mean."""
    raw_weights = col("weights").cast("array<double>")
    curves = schedule.groupBy(_source_key().alias("key")).agg(
        F.max(raw_weights).alias("curve"), F.min(raw_weights).alias("other")
    )
    curve = col("curve")
    is_valid = (
        (curve == col("other"))
        & (F.size(curve) > 0)
        & forall(curve, lambda w: (w >= 0) & (w < float("inf")))
    )
    error = raise_error(
        lit("Each source needs one curve of finite weights that are not negative.")
    )
    points = when(
        is_valid, when(F.size(curve) == 1, concat(curve, curve)).otherwise(curve)
    ).otherwise(error)
    weights = col("weights")
    n_segments = F.size("weights") - 1
    areas = aggregate(
        sequence(lit(1), n_segments),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    integrated = curves.select("key", points.alias("weights")).withColumn(
        "areas", areas
    )
    return integrated.withColumn("weight", element_at("areas", -1) / n_segments)


def _allocate_budget(
    bucket_sizes: DataFrame, schedule: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Set targets by water-filling: raise the size per unit weight of uncapped sources until the budget is spent."""
    source_sizes = bucket_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_dataframe(
        source_sizes.join(_integrate_weight_curves(schedule), "key", "left").fillna(
            {"weight": 0.0}
        )
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                new_scale := (budget * total_size - capped_size)
                / float(uncapped_weight)
            )
            <= scale
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = new_scale


def _time_at_share(share: Column) -> Column:
    """Return the time at which a source reaches ``share`` of its demand. Area is quadratic in time within a segment."""
    weights = col("weights")
    areas = col("areas")
    n_segments = F.size("weights") - 1
    target_area = share * element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining = target_area - areas[segment]
        weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        weight_at_target = sqrt(
            greatest(weight * weight + 2 * slope * remaining, lit(0.0))
        )
        return (
            segment
            + coalesce(try_divide(2 * remaining, weight + weight_at_target), lit(0.0))
        ) / n_segments

    return let(
        least(F.size(F.filter(areas, lambda area: area <= target_area)), n_segments)
        - 1,
        solve_in_segment,
    )
