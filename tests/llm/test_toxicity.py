from __future__ import annotations

import pickle
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list

from cartmill.llm import queries
from cartmill.llm.recurrent import initial_weights, window_logits
from cartmill.llm.toxicity import fit_toxicity
from cartmill.llm.window_classifier import Settings, WindowClassifier, TokenizedTexts
from cartmill.runtime import create_local_dataframe
from tests.llm.support import make_documents, prose, with_conflicting_columns
from tests.support.checks import read_rows, collect_dicts

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int, suffixes: str = "abcdefgh") -> str:
    """Generate synthetic toxic text, using words prefixed with "grrx" as placeholder insults."""
    rng = random.Random(seed)
    words = prose(60, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "grrx" + rng.choice(suffixes))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, make_toxic_text(doc_id) if doc_id < 60 else prose(70, doc_id))
            for doc_id in range(300)
        ],
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)] + [
        (0, 0),
        (70, None),
        (None, 1),
        (999, 1),
    ]
    return with_conflicting_columns(docs, "toxic"), create_local_dataframe(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled, settings=Settings(steps=80))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = window_logits(weights, inputs, mask, training=True)[1](
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(window_logits(weights, inputs, mask)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    tokenized = TokenizedTexts.of(
        pa.array(["", " A,b  c-d ", "?! |", "a b c d e f g h i"])
    )
    windows, text_indices = tokenized.windows(
        Settings(window=5, stride=3), np.arange(4)
    )
    decoded = [
        "".join(
            tokenized.distinct[token_id].as_py() for token_id in window if token_id >= 0
        )
        for window in windows.T
    ]
    assert list(zip(text_indices, decoded, strict=True)) == [
        (1, "abcd"),
        (3, "abcde"),
        (3, "defgh"),
        (3, "efghi"),
    ]


def test_detects_toxicity_at_any_position_and_with_unseen_spellings(spark, model):
    long_text = prose(100_000, seed=1000)
    toxic = [
        make_toxic_text(1001),
        make_toxic_text(1002, "xyz"),
        make_toxic_text(1003).upper(),
        f"{long_text} {make_toxic_text(1004)}",
        f"{make_toxic_text(1005)} {long_text}",
    ]
    clean = [prose(50, 1006), long_text, "a", "x" * 100_000]
    scored = model.score(make_documents(spark, enumerate(toxic + clean)))
    assert [row.score >= 0.5 for row in scored.collect()] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_handles_null_empty_and_duplicate_input(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, " ?! "),
        (3, make_toxic_text(7)),
        (3, make_toxic_text(7)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "score")
    scores = [row.score for row in model.score(docs).collect()]
    assert scores[:3] == [0, 0, 0] and 0.5 < scores[3] == scores[4] <= 1
    assert collect_dicts(model.drop_toxic(docs)) == collect_dicts(docs)[:3]
    assert model.score(make_documents(spark, [])).collect() == []


def test_executors_can_load_the_model_without_this_package(spark, model, monkeypatch):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    model.score(make_documents(spark, []))
    script = "import pickle, sys; sys.modules['cartmill'] = None; pickle.loads(pickle.load(sys.stdin.buffer)['build'])"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(broadcast_values[0]),
        check=True,
        timeout=120,
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    samples, (docs, labels) = [], labelled
    monkeypatch.setattr(
        WindowClassifier,
        "fit",
        lambda texts, labels, *_: samples.append((texts, labels.tolist())),
    )
    for n_partitions in (1, 5):
        assert (
            fit_toxicity(
                docs.repartition(n_partitions), labels, max_texts_per_label=20
            ).prior
            == 0.2
        )
    fit_toxicity(docs, labels, max_bytes_per_label=2000)
    assert samples[0] == samples[1] and sorted(samples[0][1]) == [0] * 20 + [1] * 20
    assert 3000 < sum(len(text.encode()) for text in samples[2][0].to_pylist()) <= 4000


def test_returns_scores_with_insufficient_labels(spark):
    docs = make_documents(spark, [(1, "a"), (2, ""), (3, None)])
    for labels in ([], [(1, 0)], [(1, 0), (2, 1)]):
        model = fit_toxicity(
            docs,
            create_local_dataframe(spark, labels, LABELS_SCHEMA),
            settings=Settings(steps=5),
        )
        assert all(0 <= row.score <= 0.5 for row in model.score(docs).collect())


def test_held_out_per_class_recall_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = collect_dicts(queries.toxicity_scores(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        queries,
        "fit_toxicity",
        lambda docs, labels: labels.agg(collect_list("doc_id")).first()[0],
    )
    training_buckets = {
        zlib.crc32(str(doc_id).encode()) % 5
        for doc_id in queries.toxicity_model(spark, sample_dir)
    }
    assert training_buckets == {1, 2, 3, 4}
