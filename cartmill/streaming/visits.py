"""Streaming jobs that detect duplicate visits and score prediction requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartmill.datasets import SESSIONS
from cartmill.functions.hashing import key_hash
from cartmill.ml.scoring import ALIASES, score_requests
from cartmill.ml.store import load_model
from cartmill.runtime import create_local_dataframe, get_schema_ddl
from cartmill.sources.lake import Lake
from cartmill.streaming.batches import (
    STREAM_NAMESPACE,
    create_batch_table,
    aggregate_batch_by_key,
    process_available,
    with_running_counts,
)


def track_duplicate_visits(lake: Lake, visits: DataFrame) -> DataFrame:
    """Count duplicate visits (``repeats``) by full-row hash, keeping the minimum session id as ``first_session_id``.

    Each batch writes only its updated hashes to a change log. Once all available data is processed, the log is merged
    into ``visit_repeats``, which has one row per hash, and then truncated. The merge is idempotent.
    """
    counts = visits.groupBy(key_hash(SESSIONS.fields).alias("md5_hash")).agg(
        F.min("session_id").alias("first_session_id"), (count("*") - 1).alias("repeats")
    )
    change_log = create_batch_table(lake, "visit_repeats_log", get_schema_ddl(counts))
    target_table = lake.table(
        STREAM_NAMESPACE, "visit_repeats", get_schema_ddl(counts)
    ).create()
    process_available(
        lake, "visit_repeats", counts, change_log.write_partition, mode="update"
    )

    changes = change_log.read()
    if changes.inputFiles():
        grouped_by_hash = (
            target_table.read()
            .unionByName(changes.drop("batch_id"))
            .groupBy("md5_hash")
        )
        target_table.overwrite(
            grouped_by_hash.agg(F.min("first_session_id"), F.max("repeats")).toDF(
                *counts.columns
            )
        )
        change_log.refill(
            create_local_dataframe(lake.spark, [], get_schema_ddl(changes))
        )
    return target_table.read()


def score_request_stream(
    lake: Lake,
    requests: DataFrame,
    model_path: str,
    aliases: Mapping[str, str] = ALIASES,
) -> DataFrame:
    """Score a stream of requests with the saved model and return all responses.

    Each request id is scored once, no matter how late a duplicate arrives.
    """
    model = load_model(lake.spark, model_path)
    responses_table = create_batch_table(
        lake,
        "answers",
        "request_id bigint, status string, output string, probability double",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = aggregate_batch_by_key(batch, "request_id").filter("is_new")
        responses_table.write_partition(
            score_requests(model, new_requests, aliases), batch_id
        )

    stream_with_counts = with_running_counts(
        requests.select("request_id", "body"), "request_id"
    )
    process_available(lake, "answers", stream_with_counts, write_batch, mode="update")
    return responses_table.read().drop("batch_id")
