"""Scoring feature vectors with fitted classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from txnrisk.functions.sql import array_literal
from txnrisk.functions.vectors import map_vectors


class Classifier(Protocol):
    """Interface for a fitted binary classifier."""

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's fraud probability."""


def predict_probability_matrix(
    classifiers: Sequence[Classifier], vectors: np.ndarray
) -> np.ndarray:
    """Return a probability matrix with one column per classifier."""
    return np.column_stack(
        [
            np.empty((len(vectors), 0)),
            *(model.probabilities(vectors) for model in classifiers),
        ]
    )


def score(vectors: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Score the vectors in a single pass, replacing `features` with one (model_name, score) row per classifier."""

    def predict_batch(*args) -> np.ndarray:
        *models, matrix = args
        return predict_probability_matrix(models, matrix)

    keep_cols = vectors.drop("features").columns
    scores = map_vectors(
        vectors.sparkSession, predict_batch, col("features"), *classifiers.values()
    )
    return vectors.select(
        *keep_cols, posexplode(scores).alias("_place", "score")
    ).selectExpr(
        *keep_cols,
        f"string({array_literal(classifiers)}[_place]) as model_name",
        "score",
    )
