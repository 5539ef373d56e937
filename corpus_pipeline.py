"""Pipeline that converts raw documents to token ids in training order. Part of ``cartmill.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the last
preserve their input columns. Null text is treated as empty throughout, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cartmill.llm import queries
from cartmill.llm.curriculum import (
    build_round_robin_schedule,
    plan_curriculum,
    build_training_order,
)
from cartmill.llm.expressions import word_count
from cartmill.llm.secret_scan import redact_secrets
from cartmill.llm.simhash import drop_near_duplicates
from cartmill.llm.tables import read_table
from cartmill.runtime import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Documents with no words are kept."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, even if rows are identical. Empty texts form a single cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum and return them in training order, each zero or more times."""
    packed_docs = docs.select("doc_id", "source", struct("*").alias("given"))
    schedule = build_round_robin_schedule(docs, queries.WEIGHT_CURVES)
    plan = plan_curriculum(
        packed_docs,
        schedule,
        word_count(col("given.text")),
        max_epochs=queries.MAX_EPOCHS,
    )
    return build_training_order(plan).select("given.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each sampled row, returning ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``ids``."""
    return queries.token_digests(docs, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>`` and read back, so losing an executor
    never recomputes an earlier stage. ``output_dir`` defaults to a new scratch path in the shared directory. The
    mixing stage's part files, sorted by name, hold the corpus in training order.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
