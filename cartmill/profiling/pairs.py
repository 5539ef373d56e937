"""Bivariate profiling of numeric columns. Nulls are handled by pairwise deletion."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    col,
    count,
    expr,
    struct,
    try_divide,
    when,
)

from cartmill.profiling.columns import column_name_from_index
from cartmill.profiling.numeric import assign_bin
from cartmill.runtime import create_local_dataframe

MAX_BROADCAST_PATTERNS = 2**16


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson ``corr`` (3 decimal places) and the number of complete ``pairs`` per ordered column pair.

    The result is null if either column is constant on those rows, where Spark's ``corr`` would fail or return rounding
    noise. Moments are aggregated per null pattern, then pooled over the patterns in which both columns are non-null.
    """
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    numbered_pairs = [
        (i, j, pair_index) for pair_index, (i, j) in enumerate(index_pairs)
    ]
    pair_moments = (
        _compute_moments_by_null_pattern(df, columns, index_pairs)
        .select("*", _explode_index_tuples(numbered_pairs, "i", "j", "no"))
        .selectExpr(
            "i",
            "j",
            "n",
            "columns[i] AS a",
            "columns[j] AS b",
            "products[no] AS ab",
            "squares",
        )
        .filter("a.mean IS NOT NULL AND b.mean IS NOT NULL")
    )
    all_pairs = create_local_dataframe(
        df.sparkSession, [(i, j, 0) for i, j in index_pairs], "i int, j int, n bigint"
    )
    n = col("n")
    pair_window = Window.partitionBy("i", "j")
    # Each pattern contributes its own sums plus a correction for the offset of its means from the pooled means.
    mean_offsets = {
        name: mean
        - try_divide(F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window))
        for name, mean in (("da", col("a.mean")), ("db", col("b.mean")))
    }
    both_non_constant = expr("min(a.low) < max(a.high) AND min(b.low) < max(b.high)")
    denominator = expr(
        "sqrt(sum(squares[i] + n * da * da)) * sqrt(sum(squares[j] + n * db * db))"
    )
    corr = when(
        both_non_constant, try_divide(expr("sum(ab + n * da * db)"), denominator)
    )
    pooled = (
        pair_moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(mean_offsets)
        .groupBy("i", "j")
    )
    upper_triangle = pooled.agg(F.sum(n).alias("pairs"), bround(corr, 3).alias("corr"))
    symmetric_pairs = expr(
        "inline(array_distinct(array(struct(i, j), struct(j AS i, i AS j))))"
    )
    return _resolve_column_names(
        upper_triangle.select(symmetric_pairs, "pairs", "corr"), columns
    )


def pair_distributions(
    df: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram for each column pair, omitting empty cells. Bins span each column's full range."""
    ranges = df.agg(*[struct(F.min(name), F.max(name)) for name in columns]).first()
    bin_exprs = [
        assign_bin(name, low, high, num_bins)
        for name, (low, high) in zip(columns, ranges, strict=True)
    ]
    cells = (
        df.select(array(*bin_exprs).alias("bins"))
        .select(
            "bins",
            _explode_index_tuples(list(combinations(range(len(columns)), 2)), "i", "j"),
        )
        .selectExpr("i", "j", "bins[i] AS bin_a", "bins[j] AS bin_b")
        .dropna()
    )
    return _resolve_column_names(
        cells.groupBy(cells.columns).agg(count("*").alias("rows")), columns
    )


def _compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str], index_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the row count ``n``, each column's mean, min and max, and sums of centred products per null pattern."""
    indexes = range(len(columns))
    values = df.select(*[col(name).cast("double") for name in columns]).toDF(
        *[f"v{i}" for i in indexes]
    )
    tagged_df = values.withColumn(
        "pattern", expr(" + ".join(f"if(v{i} IS NULL, {1 << i}L, 0)" for i in indexes))
    )
    stats_sql = ", ".join(
        f"struct(avg(v{i}) AS mean, min(v{i}) AS low, max(v{i}) AS high)"
        for i in indexes
    )
    pattern_stats = tagged_df.groupBy("pattern").agg(
        count("*").alias("n"), expr(f"array({stats_sql}) AS columns")
    )
    pattern_stats = (
        broadcast(pattern_stats)
        if 2 ** len(columns) <= MAX_BROADCAST_PATTERNS
        else pattern_stats
    )

    centred_exprs = [f"v{i} - columns[{i}].mean AS v{i}" for i in indexes]
    sums = (
        tagged_df.join(pattern_stats, "pattern")
        .selectExpr("pattern", *centred_exprs)
        .groupBy("pattern")
        .agg(
            expr(
                f"array({', '.join(f'sum(v{i} * v{j})' for i, j in index_pairs)}) AS products"
            ),
            expr(
                f"array({', '.join(f'sum(v{i} * v{i})' for i in indexes)}) AS squares"
            ),
        )
    )
    return sums.join(pattern_stats, "pattern")


def _explode_index_tuples(
    index_tuples: Sequence[tuple[int, ...]], *names: str
) -> Column:
    """Explode each row into one row per tuple in ``index_tuples``, with its elements as the columns ``names``."""
    structs = [
        ", ".join(
            f"{index} AS {name}" for index, name in zip(indexes, names, strict=True)
        )
        for indexes in index_tuples
    ]
    return expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )


def _resolve_column_names(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the column indexes ``i`` and ``j`` with their names, as ``column_a`` and ``column_b``."""
    names = column_name_from_index(columns, "i").alias(
        "column_a"
    ), column_name_from_index(columns, "j").alias("column_b")
    return pairs_df.select(*names, *pairs_df.drop("i", "j").columns)
