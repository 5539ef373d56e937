"""Test the purchase models with full hyperparameters: holdout metrics, persistence and scoring."""

from __future__ import annotations

import json

import numpy as np
import pytest

from cartmill.datasets import LABEL_CLASSES, PURCHASE, SESSIONS
from cartmill.ml import training
from cartmill.plans import models, refreshes, streams
from cartmill.sources.folder import TableFolder
from cartmill.sources.lake import Lake
from tests.support import one_by_one as slow
from tests.support.checks import assert_same_rows, read_rows, run_jobs
from tests.support.encoding import ReferenceEncoder, macro_f1, parse_request_features

# Minimum macro F1 and ROC AUC that each candidate must reach on the sample's test split.
MIN_SCORES = {
    "gradient_boosting": (0.75, 0.90),
    "logistic": (0.75, 0.90),
    "rbf_svm": (0.65, 0.87),
    "decision_tree": (0.70, 0.70),
    "random_forest": (0.68, 0.90),
    "boosting_deep": (0.75, 0.90),
    "boosting_binned": (0.75, 0.90),
    "mlp": (0.70, 0.87),
}


@pytest.fixture(scope="module")
def model_lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="module")
def results(spark, sample_dir, model_lake):
    def compare_models(spark, data_dir):
        return training.compare_models(
            model_lake, TableFolder(spark, data_dir).stored(SESSIONS)
        )

    jobs = [
        compare_models,
        models.fit_decision_tree,
        models.train_purchase_model,
        models.feature_importance,
        models.score_purchase_requests,
        streams.stream_score_requests,
        refreshes.csv_to_purchase_model,
    ]
    return {
        job.__name__: future.result()
        for job, future in run_jobs(spark, sample_dir, jobs).items()
    }


@pytest.fixture(scope="module")
def written(results, model_lake):
    return lambda table: model_lake.spark.table(
        f"{model_lake.namespace(training.MODEL_NAMESPACE)}.{table}"
    )


def test_candidates_are_ranked_by_macro_f1(results):
    ranking = sorted(
        results["compare_models"], key=lambda row: (-row["macro_f1"], row["model"])
    )
    assert [row["model_rank"] for row in ranking] == list(range(1, 9))
    assert ranking[0]["macro_f1"] >= 0.78


def test_logistic_regression_matches_newtons_method(written, sample_dir):
    predictions = written("logistic_predictions").toPandas()
    visits_by_id = {
        visit["session_id"]: visit for visit in read_rows(sample_dir, "web_sessions")
    }
    train_mask = (predictions.split == "train").to_numpy()
    encoder = ReferenceEncoder(
        [visits_by_id[session_id] for session_id in predictions.session_id[train_mask]]
    )
    x = np.array(
        [
            [*encoder.vector(visits_by_id[session_id]), 1]
            for session_id in predictions.session_id
        ]
    )
    y = (predictions.revenue == PURCHASE).to_numpy()

    weights = np.zeros(x.shape[1])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (train_mask * p * (1 - p))) @ x + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (train_mask * (p - y)) + penalty @ weights
        )
    assert np.abs(predictions.probability - p).max() < 0.002


def test_standalone_candidate_predictions_match_model_comparison(results, written):
    assert_same_rows(results["fit_decision_tree"], written("decision_tree_predictions"))


def test_reloaded_model_predictions_match_in_memory_model(results, written):
    assert_same_rows(
        results["train_purchase_model"], written("gradient_boosting_predictions")
    )


def test_pagevalues_has_highest_feature_importance(results, sample_dir):
    ranking = sorted(
        results["feature_importance"],
        key=lambda row: (-row["importance"], row["feature"]),
    )
    assert [row["importance_rank"] for row in ranking] == list(range(1, 21))
    assert ranking[0]["feature"] == "pagevalues"
    assert {row["feature"] for row in ranking} <= set(
        ReferenceEncoder(read_rows(sample_dir, "web_sessions")).names
    )


def test_requests_are_scored_once_with_matching_batch_and_stream_results(
    results, sample_dir
):
    requests = {
        row["request_id"]: parse_request_features(row["body"])
        for row in read_rows(sample_dir, "score_requests")
    }
    responses = results["score_purchase_requests"]
    assert_same_rows(results["stream_score_requests"], responses)
    assert sorted(row["request_id"] for row in responses) == sorted(requests)
    for row in responses:
        is_invalid = requests[row["request_id"]] is None
        assert (
            row["status"] == "rejected",
            row["output"] is None,
            row["probability"] is None,
        ) == (is_invalid,) * 3

    page_values = np.array(
        [(requests[row["request_id"]] or {}).get("pagevalues") for row in responses],
        float,
    )
    predicted_purchase = np.array([row["output"] == PURCHASE for row in responses])
    assert predicted_purchase[page_values > 30].mean() > 0.5
    assert predicted_purchase[page_values == 0].mean() < 0.1


def test_retraining_uses_stored_and_newly_loaded_visits(results, sample_dir):
    visits = (
        read_rows(sample_dir, "web_sessions") + slow.load_sessions(sample_dir).final
    )
    report = results["csv_to_purchase_model"]
    assert sorted(row["revenue"] for row in report) == list(LABEL_CLASSES)
    for row in report:
        class_size = sum(visit["revenue"] == row["revenue"] for visit in visits)
        assert (row["train_rows"] + row["test_rows"], row["test_rows"]) == (
            class_size,
            round(class_size / 5),
        )
    assert np.mean([row["f1"] for row in report]) >= 0.75


# Expected Spark ML estimator and hyperparameters for each job.
EXPECTED_MODEL_PARAMS = {
    models.fit_logistic: (
        "LogisticRegression",
        {"standardization": False, "elasticNetParam": 0},
    ),
    models.fit_rbf_svm: ("LinearSVC", {"featuresCol": "kernel_features"}),
    models.fit_decision_tree: (
        "DecisionTreeClassifier",
        {"maxDepth": 30, "impurity": "gini"},
    ),
    models.fit_random_forest: (
        "RandomForestClassifier",
        {"numTrees": 100, "featureSubsetStrategy": "sqrt"},
    ),
    models.train_purchase_model: (
        "GBTClassifier",
        {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1},
    ),
    models.fit_boosting_deep: (
        "GBTClassifier",
        {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3},
    ),
    models.fit_boosting_binned: (
        "GBTClassifier",
        {"maxIter": 100, "maxBins": 255, "minInstancesPerNode": 20},
    ),
    models.fit_mlp: ("MultilayerPerceptronClassifier", {"solver": "l-bfgs"}),
}
