"""Feature engineering and purchase model jobs for the stored visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartmill.datasets import LABEL, MODEL_NUMERIC_COLUMNS, SESSIONS
from cartmill.ml import evaluation, features, scoring, smote, sparse, training
from cartmill.ml.features import ID_COLUMN, FeatureEncoder, Scaling, Vocabulary
from cartmill.ml.split import Experiment, split_visits
from cartmill.ml.store import load_model, save_model
from cartmill.runtime import run_concurrently, new_scratch_path
from cartmill.sources.folder import TableFolder
from cartmill.sources.lake import Lake


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).stored(SESSIONS)


def _build_minority_class(spark: SparkSession, data_dir: str) -> smote.MinorityClass:
    visits = features.filter_labelled(_read_visits(spark, data_dir))
    return smote.MinorityClass.of(visits, FeatureEncoder.fit(visits))


def _train_and_predict(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    experiment = Experiment.prepare(_read_visits(spark, data_dir))
    return training.try_candidate(
        Lake.scratch(spark), experiment, model_name
    ).predictions


def _count_baseline_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_outcomes(
        evaluation.page_value_rule(_read_visits(spark, data_dir))
    )


def save_purchase_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the selected model, save it to a scratch directory and return the path."""
    path = new_scratch_path(spark, "model")
    save_model(
        spark,
        training.fit_candidate(Experiment.prepare(_read_visits(spark, data_dir))),
        path,
    )
    return path


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and the 0/1 label of each visit."""
    return features.model_input(_read_visits(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled visit to ``train`` or ``test``, holding out exactly 20% of each class."""
    return split_visits(_read_visits(spark, data_dir)).select(ID_COLUMN, LABEL, "split")


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features to mean 0 and standard deviation 1."""
    visits = _read_visits(spark, data_dir).select(ID_COLUMN, *MODEL_NUMERIC_COLUMNS)
    return Scaling.fit(visits).apply(visits)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features and return the active indices of each visit."""
    visits = _read_visits(spark, data_dir)
    return features.one_hot_encode(visits, Vocabulary(visits))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's feature vector in long format, using an encoding fitted on the stored visits."""
    visits = _read_visits(spark, data_dir)
    scaling, vocabulary = run_concurrently(
        spark, [lambda: Scaling.fit(visits), lambda: Vocabulary(visits)]
    )
    requests = scoring.parse_requests(
        TableFolder(spark, data_dir).read("score_requests")
    ).filter("is_object")
    return features.explode_features(requests, "request_id", scaling, vocabulary)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minority-class visit's two nearest neighbours within that class."""
    return (
        _build_minority_class(spark, data_dir)
        .neighbours()
        .withColumnRenamed("id", ID_COLUMN)
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class visits with SMOTE to balance the classes."""
    minority = _build_minority_class(spark, data_dir)
    label = lit(minority.label).alias(LABEL)
    vector = sparse.to_array(col("entries"), minority.width).alias("features")
    return smote.smote(minority).select(
        "synthetic_no", label, "base_id", "neighbour_id", "gap", vector
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised logistic regression and return its predictions."""
    return _train_and_predict(spark, data_dir, "logistic")


def fit_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibrated RBF-kernel support vector machine and return its predictions."""
    return _train_and_predict(spark, data_dir, "rbf_svm")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fully grown decision tree and return its predictions."""
    return _train_and_predict(spark, data_dir, "decision_tree")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 trees and return its predictions."""
    return _train_and_predict(spark, data_dir, "random_forest")


def fit_boosting_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deep gradient-boosted trees with a high learning rate and return their predictions."""
    return _train_and_predict(spark, data_dir, "boosting_deep")


def fit_boosting_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on finely binned features and return their predictions."""
    return _train_and_predict(spark, data_dir, "boosting_binned")


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multilayer perceptron with one hidden layer and return its predictions."""
    return _train_and_predict(spark, data_dir, "mlp")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by actual and predicted class for the page-value baseline."""
    return evaluation.confusion_matrix(_count_baseline_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and accuracy for the page-value baseline."""
    return evaluation.classification_report(_count_baseline_outcomes(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all eight classifiers on the same split and rank them by macro F1."""
    return training.compare_models(Lake.scratch(spark), _read_visits(spark, data_dir))


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the selected model, and return its predictions."""
    lake = Lake.scratch(spark)
    return training.train_purchase_model(
        lake, _read_visits(spark, data_dir), training.model_path(lake)
    ).predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by importance in a random forest fitted on balanced classes."""
    return training.feature_importance(_read_visits(spark, data_dir))


def score_purchase_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request with the saved model."""
    model = load_model(spark, save_purchase_model(spark, data_dir))
    return scoring.score_requests(
        model, TableFolder(spark, data_dir).read("score_requests")
    )
