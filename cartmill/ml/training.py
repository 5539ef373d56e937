"""Training, comparison and feature importance for purchase models.

Each evaluation writes three tables to the lake's ``models`` namespace: ``<model>_predictions`` for every labelled
visit, and ``<model>_confusion`` and ``<model>_report`` for the test set.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from cartmill.datasets import LABEL
from cartmill.ml import evaluation, sparse
from cartmill.ml.classifiers import CANDIDATES, CHOSEN, fit_random_forest
from cartmill.ml.features import ID_COLUMN, FeatureEncoder
from cartmill.ml.scoring import score_sessions
from cartmill.ml.smote import MinorityClass, smote
from cartmill.ml.split import (
    TEST,
    TRAIN,
    Experiment,
    TrainingSet,
    lay_out,
    split_visits,
)
from cartmill.ml.store import load_model, save_model
from cartmill.runtime import run_concurrently, create_local_dataframe, get_schema_ddl
from cartmill.sources.lake import Lake

logger = logging.getLogger(__name__)

MODEL_NAMESPACE = "models"


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions for all labelled visits, plus its test-set outcome counts and classification report."""

    predictions: DataFrame
    outcomes: DataFrame
    report: DataFrame


def model_path(lake: Lake) -> str:
    """Return the path of the lake's purchase model."""
    return f"{lake.root}/purchase_model"


def fit_candidate(experiment: Experiment, name: str = CHOSEN) -> PipelineModel:
    """Fit one of ``CANDIDATES`` and return a pipeline of the experiment's encoder followed by the classifier."""
    return PipelineModel(
        [*experiment.encoder.stages, CANDIDATES[name](experiment.training)]
    )


def evaluate(
    lake: Lake, experiment: Experiment, name: str, model: PipelineModel
) -> Evaluation:
    """Score every labelled visit, then write the predictions and test metrics."""
    scored_df = score_sessions(model, experiment.visits).select(
        ID_COLUMN, LABEL, "split", "probability", "predicted"
    )
    predictions = lake.save(MODEL_NAMESPACE, f"{name}_predictions", scored_df)
    counts_df = evaluation.count_outcomes(predictions.filter(col("split") == TEST))
    counts_row = counts_df.first()
    logger.info("%s on the test rows: %s", name, counts_row.asDict())

    outcomes = create_local_dataframe(
        lake.spark, [(name, *counts_row)], f"model string, {get_schema_ddl(counts_df)}"
    )
    _, report = run_concurrently(
        lake.spark,
        [
            lambda: lake.save(
                MODEL_NAMESPACE,
                f"{name}_confusion",
                evaluation.confusion_matrix(outcomes),
            ),
            lambda: lake.save(
                MODEL_NAMESPACE,
                f"{name}_report",
                evaluation.classification_report(outcomes),
            ),
        ],
    )
    return Evaluation(predictions, outcomes, report)


def try_candidate(lake: Lake, experiment: Experiment, name: str) -> Evaluation:
    return evaluate(lake, experiment, name, fit_candidate(experiment, name))


def compare_models(
    lake: Lake, visits: DataFrame, names: Sequence[str] = tuple(CANDIDATES)
) -> DataFrame:
    """Fit the candidates concurrently on the same encoded training set and rank them by macro F1 on the test set."""
    experiment = Experiment.prepare(visits)
    evaluations = run_concurrently(
        lake.spark, [partial(try_candidate, lake, experiment, name) for name in names]
    )
    return evaluation.rank_models(
        reduce(DataFrame.union, [result.outcomes for result in evaluations])
    )


def train_purchase_model(lake: Lake, visits: DataFrame, path: str) -> Evaluation:
    """Fit the chosen model, save it with its encoder, then reload it from ``path`` and evaluate the reloaded copy."""
    experiment = Experiment.prepare(visits)
    save_model(lake.spark, fit_candidate(experiment), path)
    return evaluate(lake, experiment, CHOSEN, load_model(lake.spark, path))


def feature_importance(visits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` features by impurity-based importance in a random forest fitted on SMOTE-balanced training data."""
    spark = visits.sparkSession
    train_df = split_visits(visits).filter(col("split") == TRAIN)
    encoder = FeatureEncoder.fit(train_df)
    forest = fit_random_forest(build_balanced_training_set(train_df, encoder))

    importances = [
        round(importance, 3)
        for importance in forest.featureImportances.toArray().tolist()
    ]
    importance_df = encoder.feature_names(spark).join(
        create_local_dataframe(
            spark, enumerate(importances), "slot long, share double"
        ),
        "slot",
    )
    top_features = importance_df.orderBy(desc("share"), "feature").take(top_n)
    rows = [(rank, row.feature, row.share) for rank, row in enumerate(top_features, 1)]
    return create_local_dataframe(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def build_balanced_training_set(
    train_df: DataFrame, encoder: FeatureEncoder
) -> TrainingSet:
    """Encode the visits and oversample the minority class with SMOTE so both classes are the same size."""
    minority = MinorityClass.of(train_df, encoder)
    real_df = encoder.transform(train_df).select(
        ID_COLUMN, lit(False).alias("is_synthetic"), LABEL, "features"
    )
    features = sparse.to_vector(col("entries"), encoder.width)
    synthetic_df = smote(minority).select(
        "synthetic_no", lit(True), lit(minority.label), features
    )
    n_rows = 2 * (minority.size + minority.shortfall)
    return TrainingSet.of(
        lay_out(real_df.union(synthetic_df), n_rows, ID_COLUMN, "is_synthetic"), encoder
    )
