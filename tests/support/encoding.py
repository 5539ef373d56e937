"""NumPy reference implementations of feature encoding and evaluation metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cartmill.datasets import (
    CATEGORICAL_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
    PURCHASE,
    SESSIONS,
)
from tests.support.one_by_one import stringify_values, parse_json_body, cast_record


class ReferenceEncoder:
    def __init__(self, sessions: list[dict]):
        values = {
            name: [row[name] for row in sessions if row[name] is not None]
            for name in MODEL_NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
        }
        self.scales = {
            name: (
                (np.mean(values[name]), np.std(values[name]))
                if len(set(values[name])) > 1
                else (values[name][0], 1)
            )
            for name in MODEL_NUMERIC_COLUMNS
            if values[name]
        }
        self.categories = [
            (name, category)
            for name in CATEGORICAL_COLUMNS
            for category in sorted(set(values[name]), key=str)
        ]
        self.names = [
            *MODEL_NUMERIC_COLUMNS,
            *(f"{name}_{value}" for name, value in self.categories),
        ]

    def vector(self, session: dict) -> np.ndarray:
        scaled = {
            column: (session[column] - mean) / scale
            for column, (mean, scale) in self.scales.items()
            if session[column] is not None
        }
        one_hot = [session[name] == value for name, value in self.categories]
        return np.array(
            [*(scaled.get(name, 0) for name in MODEL_NUMERIC_COLUMNS), *one_hot], float
        )


def parse_request_features(body: str | None) -> dict | None:
    payload = parse_json_body(body)
    if not isinstance(payload, dict):
        return None
    raw_values = stringify_values(payload)
    aliases = {
        name: raw_values.get(f"input_{name}")
        for name in ("traffictype", "visitortype", "weekend")
    }
    return cast_record(aliases | raw_values, SESSIONS)


def macro_f1(predictions: pd.DataFrame) -> float:
    n_misclassified = (predictions.revenue != predictions.predicted).sum()
    true_positives = predictions[
        predictions.revenue == predictions.predicted
    ].revenue.value_counts()
    return (2 * true_positives / (2 * true_positives + n_misclassified)).sum() / 2


def roc_auc(predictions: pd.DataFrame) -> float:
    is_purchase = predictions.revenue == PURCHASE
    return (
        predictions.probability.rank()[is_purchase].mean() - (is_purchase.sum() + 1) / 2
    ) / (~is_purchase).sum()
