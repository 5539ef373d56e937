"""Input validation and helper expressions for the vector operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, forall, lit, sequence


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count`` (exclusive)."""
    return explode(sequence(lit(0), (lit(count) - 1).cast("int")))
