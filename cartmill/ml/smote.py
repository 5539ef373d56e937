"""SMOTE oversampling: balance the classes by interpolating between minority-class neighbours (Chawla et al., 2002)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, shiftrightunsigned, xxhash64

from cartmill.datasets import LABEL, MODEL_NUMERIC_COLUMNS, NO_PURCHASE, PURCHASE
from cartmill.ml import sparse
from cartmill.ml.features import ID_COLUMN, FeatureEncoder
from cartmill.operators.joins import salted_join
from cartmill.operators.neighbours import find_nearest_neighbours, rank_neighbours
from cartmill.operators.numbering import add_row_numbers
from cartmill.runtime import checkpoint_dataframe, evaluate_once, get_shuffle_partitions

NEIGHBOURS = 2
SEED = 100
ROWS_PER_TASK = 500_000

# Longer vectors are feature-hashed to this size for the search, which then returns several candidates per neighbour.
SEARCH_WIDTH = 256
_CANDIDATES_PER_NEIGHBOUR = 4


@dataclass(frozen=True)
class MinorityClass:
    """The minority class: its label, points (``id``, sparse ``entries``), row count and shortfall against the majority."""

    label: str
    points: DataFrame
    width: int
    size: int
    shortfall: int

    @classmethod
    def of(cls, visits: DataFrame, encoder: FeatureEncoder) -> MinorityClass:
        """Identify the minority class and encode its visits. On a tie, purchases are treated as the minority."""
        label = col(LABEL)
        n_positive, n_negative = visits.agg(
            count_if(label == PURCHASE), count_if(label == NO_PURCHASE)
        ).first()
        minority_label = PURCHASE if n_positive <= n_negative else NO_PURCHASE
        encoded_df = encoder.transform(visits.filter(label == minority_label))
        points = encoded_df.select(
            col(ID_COLUMN).alias("id"),
            sparse.to_entries(col("features")).alias("entries"),
        )
        return cls(
            minority_label,
            checkpoint_dataframe(points),
            encoder.width,
            min(n_positive, n_negative),
            abs(n_positive - n_negative),
        )

    def neighbours(
        self, k: int = NEIGHBOURS, search_width: int = SEARCH_WIDTH
    ) -> DataFrame:
        """Run ``find_nearest_neighbours`` within the class. Returned distances always use the full vectors."""
        entries = col("entries")
        if self.width <= search_width:
            return find_nearest_neighbours(
                self.points.select(
                    "id", sparse.to_array(entries, self.width).alias("vector")
                ),
                k,
            )
        hashed_df = self.points.select(
            "id",
            sparse.hash_features(
                entries, search_width, len(MODEL_NUMERIC_COLUMNS)
            ).alias("vector"),
        )
        candidates = self.with_ends(
            checkpoint_dataframe(
                find_nearest_neighbours(
                    checkpoint_dataframe(hashed_df), _CANDIDATES_PER_NEIGHBOUR * k
                )
            )
        )
        return rank_neighbours(
            candidates.withColumn(
                "distance", sparse.euclidean_distance(entries, col("target"))
            ),
            k,
        )

    def with_ends(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to its feature vectors: ``entries`` for ``id`` and ``target`` for ``neighbour_id``."""
        with_target = salted_join(
            pairs,
            self.points.toDF("neighbour_id", "target"),
            ["neighbour_id"],
            spread_by=["id"],
        )
        return with_target.join(self.points, "id")


def smote(minority: MinorityClass, k: int = NEIGHBOURS, seed: int = SEED) -> DataFrame:
    """Generate enough synthetic samples to balance the classes.

    Returns ``synthetic_no``, ``base_id``, ``neighbour_id``, ``gap`` and sparse ``entries``. Each sample is interpolated
    at fraction ``gap`` (0 to 1) between a visit and one of its ``k`` nearest neighbours. The pair and the gap are chosen
    by hashing the sample number, so task retries produce the same rows. A class with one visit yields no samples.
    """
    spark = minority.points.sparkSession
    pair_count = minority.size * max(min(k, minority.size - 1), 0)
    pairs = add_row_numbers(minority.neighbours(k), ["id", "neighbour_rank"], "pair_no")

    n_samples = minority.shortfall if pair_count else 0
    samples = spark.range(
        1, n_samples + 1, numPartitions=get_shuffle_partitions(spark)
    ).select(
        col("id").alias("synthetic_no"),
        (pmod(xxhash64(lit(seed), lit("pair"), "id"), max(pair_count, 1)) + 1).alias(
            "pair_no"
        ),
        (
            shiftrightunsigned(xxhash64(lit(seed), lit("gap"), "id"), 11) / 2.0**53
        ).alias("gap"),
    )
    # Repartition explicitly: Spark sizes tasks by the input pairs, not by the much larger join output.
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_samples / ROWS_PER_TASK)
    )
    pair_vectors = minority.with_ends(pairs).repartition(n_partitions, "pair_no")
    # A plain column expression would be re-evaluated for every index a caller looks up.
    interpolated = evaluate_once(
        sparse.between(col("entries"), col("target"), col("gap"))
    )
    return samples.join(pair_vectors, "pair_no").select(
        "synthetic_no",
        col("id").alias("base_id"),
        "neighbour_id",
        "gap",
        interpolated.alias("entries"),
    )
