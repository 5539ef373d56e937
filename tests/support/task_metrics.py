"""Helpers for reading an action's task metrics from the Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.checks import LARGE_TABLE_SETTINGS, settings

_BULKY_EVENTS = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
)
_TIMEOUT_MS = 120_000


def capture_task_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run the action and return its task-end events. Attaches its own event log listener, so any session works."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set(
        "spark.eventLog.excludedPatterns", ",".join(_BULKY_EVENTS)
    )
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener_args = (
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf, context.hadoopConfiguration()
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(_TIMEOUT_MS)
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty(_TIMEOUT_MS)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        lines = Path(log_dir, "tasks").read_bytes().splitlines()
    return [
        json.loads(line)
        for line in lines
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
    ]


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input rows read by the action when planned with large-table settings."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        tasks = capture_task_events(spark, action)
    return sum(
        task["Task Metrics"]["Input Metrics"]["Records Read"]
        for task in tasks
        if "Task Metrics" in task
    )


def find_skewed_stages(
    spark: SparkSession, action: Callable[[], object], input_rows: int
) -> list[list[int]]:
    """Return the per-task shuffle read counts of each skewed stage.

    A stage is skewed if one task reads over a quarter of the stage total or of ``input_rows``, whichever is larger.
    """
    reads_by_stage = defaultdict(list)
    with settings(spark, LARGE_TABLE_SETTINGS):
        for task in capture_task_events(spark, action):
            if "Task Metrics" in task:
                reads_by_stage[task["Stage ID"]].append(
                    task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    assert reads_by_stage
    return [
        counts
        for counts in reads_by_stage.values()
        if max(counts) > max(input_rows, sum(counts)) / 4
    ]
