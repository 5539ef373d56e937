from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cartmill.llm import queries
from cartmill.llm.curriculum import (
    build_round_robin_schedule,
    plan_curriculum,
    build_training_order,
)
from cartmill.runtime import create_local_dataframe
from tests.llm.support import (
    make_documents,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.checks import read_rows, collect_dicts, settings, collect_tuples

SCHEDULE_SCHEMA = "source string, weights array<double>"


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        targets |= capped_targets or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(rows: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
            for row in source_rows
        )


def test_sample_mix_meets_targets_and_is_deterministic(spark, sample_dir):
    mix = queries.curriculum_mix(spark, sample_dir)
    rows = collect_dicts(mix)
    word_counts = {
        doc["doc_id"]: len((doc["text"] or "").encode().split())
        for doc in read_rows(sample_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        word_counts.items()
    )
    assert_meets_targets(rows)
    assert not uses_python_udf(mix)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_dicts(queries.curriculum_mix(spark, sample_dir)) == rows


def test_handles_edge_case_rows_and_epoch_capped_sources(spark):
    rows = [
        (1, "a b", "A"),
        (2, None, "B"),
        (3, "", "a"),
        (4, prose(30_000), "é"),
        (5, "x y\tz", "\U0001f600"),
    ]
    rows += [
        (6, prose(900), "￿"),
        (6, prose(900), "￿"),
        (None, prose(70), ""),
        (None, prose(80), ""),
    ]
    rows += [(doc_id, prose(doc_id), None) for doc_id in range(10, 200)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "target", "weights", "start"
    )
    plan = collect_dicts(
        plan_curriculum(docs, build_round_robin_schedule(docs, queries.WEIGHT_CURVES))
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in plan
    ) == Counter(rows)
    assert {(row["key"], row["weights"], row["doc"]) for row in plan} == {
        ("theirs",) * 3
    }
    assert_meets_targets(plan)


def test_source_sampling_follows_weight_curves(spark):
    curves = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 6.0],
        "steady": [1.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
    }
    source = lit([*curves, "unscheduled"])[(col("id") % 5).cast("int")]
    docs = spark.range(5000).select(col("id").alias("doc_id"), source.alias("source"))
    plan = plan_curriculum(
        docs,
        create_local_dataframe(spark, curves.items(), SCHEDULE_SCHEMA),
        col("doc_id") % 7 + 1,
        budget=1.2,
    )
    samples = collect_tuples(
        build_training_order(plan).select("position", "source", "size", "target")
    )

    assert [sample[0] for sample in samples] == sorted(sample[0] for sample in samples)
    assert {sample[1] for sample in samples} == curves.keys()
    progress = np.linspace(0, 1, 60_001)
    for name, curve in curves.items():
        cumulative_weight = np.cumsum(
            np.interp(progress, np.linspace(0, 1, len(curve)), curve)
        )
        source_samples = [sample for sample in samples if sample[1] == name]
        for step in range(6000, 60_001, 6000):
            sampled_size = sum(
                size
                for position, _, size, _ in source_samples
                if position <= progress[step]
            )
            assert sampled_size == pytest.approx(
                source_samples[0][3] * cumulative_weight[step] / cumulative_weight[-1],
                abs=4,
            )


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="not negative"):
        plan_curriculum(
            make_documents(spark, [(1, "a", "s")]),
            create_local_dataframe(spark, [("s", [1.0, -1.0])], SCHEDULE_SCHEMA),
        )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        build_training_order(
            plan_curriculum(docs, build_round_robin_schedule(docs, [[1]]))
        ).collect()
        == []
    )
