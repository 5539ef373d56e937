"""Train a recurrent network on a size-limited labelled sample and use it to score documents for toxicity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from cartmill.llm.batches import cache_per_worker, slice_by_size
from cartmill.llm.expressions import sanitize_utf8
from cartmill.llm.window_classifier import Settings, WindowClassifier
from cartmill.runtime import checkpoint_dataframe

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    ``prior`` is the fraction of labels that are toxic. ``classifier`` is None unless the sample had both classes.
    """

    prior: float
    classifier: WindowClassifier | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

        Text that is null or has no words scores 0. Without a classifier, every row gets the prior. Rows are scored
        independently with no shuffle, so duplicates and other columns are preserved.
        """
        return docs.withColumn("score", self._probability(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
        return docs.filter(self._probability(docs) < threshold)

    def _probability(self, docs: DataFrame) -> Column:
        if self.classifier is None:
            return lit(self.prior)
        # Settings.max_vocabulary caps the size of both embedding tables: about 10 MB with the defaults.
        get_classifier = cache_per_worker(docs.sparkSession, lambda: self.classifier)

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
                scores[row_slice] = get_classifier().probabilities(texts[row_slice])
            return pa.array(scores)

        return predict_proba(sanitize_utf8("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = 3000,
    max_bytes_per_label: int = 12_000_000,
    settings: Settings = Settings(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1, keyed by ``doc_id``) from the text alone.

    Whole texts are sampled in order of hashed id, up to the per-label count and byte limits, so the sample does not
    depend on partitioning. Null labels and labels with no matching document are ignored. An id with conflicting labels
    is treated as toxic. If an id has several texts, the lexicographically greatest is used.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = checkpoint_dataframe(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    prior = matched_labels.agg(avg("toxic")).first()[0] or 0.0

    sampling_key = xxhash64(lit(settings.seed), "doc_id")
    non_toxic, toxic = (
        matched_labels.filter(col("toxic") == label)
        .orderBy(sampling_key)
        .limit(max_texts_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    eligible_texts = texts.filter(octet_length("text") <= max_bytes_per_label)
    deduplicated = eligible_texts.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_utf8("text")).alias("text")
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(sampling_key)
    )
    within_byte_limit = deduplicated.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= max_bytes_per_label
    )
    sample = within_byte_limit.toArrow().sort_by("doc_id")

    if len(sample["toxic"].unique()) < 2:
        return ToxicityModel(prior, None)
    classifier = WindowClassifier.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, settings
    )
    return ToxicityModel(prior, classifier)
