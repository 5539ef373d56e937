"""Univariate profiling of numeric columns: summary statistics, box plots, outliers, histograms and densities.

Nulls are ignored. Only a few statistics per column are collected or broadcast, never the underlying data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cartmill.operators.order_statistics import compute_exact_quantiles
from cartmill.profiling.columns import column_name_from_index, unpivot_columns
from cartmill.runtime import create_local_dataframe

IQR_MULTIPLIER = 1.5
MAX_BINS = 50
GRID_POINTS = 100
MIN_DENSITY = 1e-12
ALL_ROWS_GROUP = "all"


class FiveNumberSummary(NamedTuple):
    """The non-null count and five-number summary of a column."""

    size: int = 0
    min_value: float | None = None
    q25: float | None = None
    q50: float | None = None
    q75: float | None = None
    max_value: float | None = None

    @property
    def fences(self) -> tuple[float | None, float | None]:
        if not self.size:
            return None, None
        margin = IQR_MULTIPLIER * (self.q75 - self.q25)
        return self.q25 - margin, self.q75 + margin

    @property
    def bins(self) -> int:
        """The Freedman-Diaconis bin count, falling back to the square-root rule when the IQR is zero."""
        if self.min_value == self.max_value:
            return 1
        bin_width = 2 * (self.q75 - self.q25) / self.size ** (1 / 3)
        num_bins = (
            (self.max_value - self.min_value) / bin_width
            if bin_width
            else math.isqrt(self.size)
        )
        return math.ceil(min(num_bins, MAX_BINS))


def assign_bin(
    column: str, low: float | None, high: float | None, num_bins: int
) -> Column:
    """Assign each value to an equal-width bin between ``low`` and ``high``. The last bin includes ``high``."""
    value = col(column)
    bin_index = (
        lit(0)
        if low == high
        else floor((value - float(low)) * num_bins / float(high - low))
    )
    return when(value.isNotNull(), least(bin_index, lit(num_bins - 1))).cast("int")


class NumericProfile:
    """Column statistics based on exact quartiles, which are computed once at initialization."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        results = compute_exact_quantiles(
            unpivot_columns(df, columns, "double"), (0, 0.25, 0.5, 0.75, 1)
        )
        self._df = df
        self._spreads = {name: FiveNumberSummary() for name in columns}
        self._spreads |= {
            columns[i]: FiveNumberSummary(size, *quantiles)
            for i, (size, quantiles) in results.items()
        }
        self._table = create_local_dataframe(
            df.sparkSession,
            [
                (i, name, *stats, *stats.fences, stats.bins)
                for i, (name, stats) in enumerate(self._spreads.items())
            ],
            "column_no int, column_name string, non_null bigint, min_value double, q25 double, q50 double, "
            "q75 double, max_value double, fence_low double, fence_high double, bins int",
        )

    def _per_column(
        self, **aggregates: Callable[[Column, FiveNumberSummary], Column]
    ) -> DataFrame:
        """Compute ``aggregates`` for all columns in one pass and join them to the five-number summaries."""
        agg_exprs = [
            struct(
                *[
                    aggregate(col(column), stats).alias(name)
                    for name, aggregate in aggregates.items()
                ]
            )
            for column, stats in self._spreads.items()
        ]
        agg_df = self._df.agg(array(*agg_exprs).alias("all")).select(
            posexplode("all").alias("column_no", "found")
        )
        return agg_df.select("column_no", "found.*").join(
            broadcast(self._table), "column_no"
        )

    def describe(self) -> DataFrame:
        """Return each column's count, mean, sample standard deviation, min, max and quartiles."""
        moments = self._per_column(
            mean=lambda value, _: avg(value), std=lambda value, _: stddev_samp(value)
        )
        return moments.select(
            "column_name",
            "non_null",
            "mean",
            "std",
            "min_value",
            "q25",
            "q50",
            "q75",
            "max_value",
        )

    def box_stats(self) -> DataFrame:
        """Return quartiles and whiskers. A whisker ends at the furthest value within its fence, never inside the box."""
        bounds = self._per_column(
            lowest=lambda value, stats: F.min(when(value >= stats.fences[0], value)),
            highest=lambda value, stats: F.max(when(value <= stats.fences[1], value)),
        )
        whiskers = least("lowest", "q25").alias("whisker_low"), greatest(
            "highest", "q75"
        ).alias("whisker_high")
        return bounds.select("column_name", "q25", "q50", "q75", *whiskers)

    def tukey_outliers(self) -> DataFrame:
        """Return the Tukey fences and the count of values strictly outside them, also as a percentage of all rows."""
        counts = self._per_column(
            outliers=lambda value, stats: count_if(~value.between(*stats.fences)),
            rows=lambda *_: count("*"),
        )
        percent = try_divide(100 * col("outliers"), "rows").alias("outlier_percent")
        return counts.select(
            "column_name", "fence_low", "fence_high", "outliers", percent
        )

    def histograms(self) -> DataFrame:
        """Count the ``rows`` in each bin, including empty bins. All-null columns have no bins."""
        bin_exprs = [
            assign_bin(name, stats.min_value, stats.max_value, stats.bins)
            for name, stats in self._spreads.items()
        ]
        binned = self._df.select(
            posexplode(array(*bin_exprs)).alias("column_no", "bin_no"),
            lit(1).alias("rows"),
        )
        low, high, num_bins, bin_no = map(
            col, ("min_value", "max_value", "bins", "bin_no")
        )
        all_bins = self._table.filter("non_null > 0").select(
            "column_no", explode(sequence(lit(0), num_bins - 1))
        )
        grouped = (
            binned.dropna()
            .union(all_bins.withColumn("rows", lit(0)))
            .groupBy("column_no", "bin_no")
        )
        return (
            grouped.agg(F.sum("rows").alias("rows"))
            .join(broadcast(self._table), "column_no")
            .select(
                "column_name",
                "bin_no",
                (low + bin_no * (high - low) / num_bins).alias("bin_low"),
                (low + (bin_no + 1) * (high - low) / num_bins).alias("bin_high"),
                "rows",
            )
        )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Approximate quartiles in one pass. Each is an input value with a rank error of at most about n / ``accuracy``."""
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null"),
            percentile_approx(
                col(name).cast("double"), [0.25, 0.5, 0.75], accuracy
            ).alias("values"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "column_name",
            "quartile",
            "non_null",
            element_at("values", col("quartile")).alias("value"),
        )
    )


def density_by_class(
    df: DataFrame, columns: Sequence[str], label_col: str, classes: Sequence[str]
) -> DataFrame:
    """Compute Gaussian kernel density estimates on a uniform grid for each of ``classes`` and the ``all`` group.

    The bandwidth follows Scott's rule. The grid extends two bandwidths past the min and max for a class, as in a
    violin plot, and three for ``all``. Groups with fewer than two distinct values are omitted.
    """
    groups = [ALL_ROWS_GROUP, *classes]
    class_no = coalesce(array_position(lit(list(classes)), col(label_col)), lit(0))
    labeled_df = df.withColumn("class_no", class_no.cast("int"))
    grids = _build_density_grids(_explode_class_groups(labeled_df), columns)
    grid_keys = ["column_no", "group_no"]
    value, start, step, bandwidth, radius = map(
        col, ("value", "start", "step", "bandwidth", "reach")
    )
    x = start + col("point_no") * step

    # Evaluate the kernel once per distinct value, and only at grid points within its cutoff radius.
    values = unpivot_columns(labeled_df, columns, "double", keep=["class_no"])
    counts = _explode_class_groups(values.groupBy(values.columns).count()).join(
        broadcast(grids), grid_keys
    )
    first_point = greatest(floor((value - radius - start) / step), lit(0))
    last_point = least(ceil((value + radius - start) / step), lit(GRID_POINTS - 1))
    nearby_points = counts.withColumn(
        "point_no", explode(sequence(first_point, last_point))
    )
    z = (x - value) / bandwidth
    weights = nearby_points.select(
        *grid_keys, "point_no", (col("count") * exp(-0.5 * z * z)).alias("weight")
    )
    all_points = grids.select(
        *grid_keys, explode(sequence(lit(0), lit(GRID_POINTS - 1))), lit(0.0)
    )

    totals = (
        weights.union(all_points)
        .groupBy(*grid_keys, "point_no")
        .agg(F.sum("weight").alias("weight"))
    )
    density = col("weight") / (col("size") * bandwidth * math.sqrt(2 * math.pi))
    return totals.join(broadcast(grids), grid_keys).select(
        column_name_from_index(columns),
        lit(groups)[col("group_no")].alias("label_group"),
        col("point_no").cast("int"),
        x.alias("x"),
        when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def _explode_class_groups(df: DataFrame) -> DataFrame:
    """Explode each row into group 0 (all rows) and its class group, if it has one."""
    return df.withColumn(
        "group_no", expr("explode(if(class_no = 0, array(0), array(0, class_no)))")
    )


def _build_density_grids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the bandwidth, grid parameters and kernel cutoff radius (``reach``) for each column and group."""
    agg_exprs = [
        struct(count(name), stddev_samp(name), F.min(name), F.max(name))
        for name in columns
    ]
    grids = []
    for group_no, *column_stats in df.groupBy("group_no").agg(*agg_exprs).collect():
        for column_no, (size, stddev, low, high) in enumerate(column_stats):
            if low == high:
                continue
            bandwidth = stddev * size**-0.2
            margin = (2 if group_no else 3) * bandwidth
            step = (high + margin - (low - margin)) / (GRID_POINTS - 1)
            # Beyond this radius, a kernel contributes less than the rounding error of MIN_DENSITY.
            radius = bandwidth * math.sqrt(
                2 * max(-math.log(math.ulp(MIN_DENSITY) * bandwidth), 0)
            )
            grids.append(
                (column_no, group_no, size, bandwidth, low - margin, step, radius)
            )
    schema = "column_no int, group_no int, size bigint, bandwidth double, start double, step double, reach double"
    return create_local_dataframe(df.sparkSession, grids, schema)
