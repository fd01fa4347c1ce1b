"""A quality classifier: kernel ridge regression on random Fourier features, with isotonic calibration.

Cosines of random projections approximate a Gaussian kernel over text statistics (Rahimi and Recht, 2007).
The ridge solution then needs only the normal equations, which are accumulated per partition; their size
depends on the number of features, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, stddev_pop

from txnrisk.llm.corpus import (
    MAX_LABELLED,
    Columns,
    join_labels,
    map_text_batches,
    make_text_udf,
    prepare_texts,
)
from txnrisk.llm.statistics import STATISTICS, text_statistics
from txnrisk.runtime import materialize

# Lower bound on the scale, so standardisation doesn't over-amplify ratios with near-zero training variance.
MIN_SCALE = 0.02
MAX_Z_SCORE = 6.0
EXAMPLES_PER_PARTITION = 10_000
CALIBRATION_DIGITS = 2


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate exp(-|x - y|^2 / (2 bandwidth^2)) on standardised statistics."""

    centres: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        centres: np.ndarray,
        scales: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample random frequencies and phases for `n_features` features."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(scale=1 / bandwidth, size=(len(centres), n_features))
        return cls(centres, scales, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centres) / self.scales, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over `features`, with isotonic calibration from scores (`knots`) to probabilities (`chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null text is scored as an empty string."""

        def predict(texts: pa.Array) -> Columns:
            ridge_scores = self.features(text_statistics(texts)) @ self.weights
            return {"score": np.interp(ridge_scores, self.knots, self.chances)}

        return make_text_udf(predict, "score double")(text)["score"]

    def assess(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return (doc_id, score) for every document, following the package conventions for input handling."""
        return prepare_texts(docs, id_col, text_col).select(
            "doc_id", self.score("text").alias("score")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 512,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on a sample of at most `max_labelled` rows from `labels` (doc_id, label).

    Calibration uses leave-one-out scores, which ridge regression provides without refitting.
    With only one class, every text scores as that class; without labels, every text scores 0.5.
    """
    labelled_df = join_labels(
        prepare_texts(docs, id_col, text_col), labels, max_labelled
    )
    train_df = materialize(
        map_text_batches(
            labelled_df,
            _extract_statistics,
            ", ".join(f"{c} double" for c in ("label", *STATISTICS)),
        )
    )
    n_examples, base_rate, centres, scales = train_df.agg(
        count("*"),
        avg("label"),
        array(*map(avg, STATISTICS)),
        array(*map(stddev_pop, STATISTICS)),
    ).first()
    centres, scales = np.nan_to_num(np.array([centres, scales], float))
    features = FourierFeatures.draw(
        centres, np.maximum(scales, MIN_SCALE), n_features, bandwidth, seed
    )
    if n_examples == 0:
        return QualityModel(
            features, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    # Consolidate partitions: labelled rows are sparse in a large corpus, and each partition shuffles one matrix.
    train_df = train_df.repartition(2 + n_examples // EXAMPLES_PER_PARTITION)
    gram, moments = _normal_equations(train_df, features, base_rate)
    # Avoid `inv`: OpenBLAS can deadlock in threaded LU factorisation after the process forks to start Spark.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments
    calibration = IsotonicRegression(featuresCol="score", weightCol="n").fit(
        _leave_one_out_scores(train_df, features, base_rate, weights, inverse)
        .groupBy(F.round("score", CALIBRATION_DIGITS).alias("score"))
        .agg(avg("label").alias("label"), count("*").alias("n"))
    )
    return QualityModel(
        features,
        weights,
        calibration.boundaries.toArray(),
        calibration.predictions.toArray(),
    )


def _extract_statistics(batch: pa.RecordBatch) -> Columns:
    return {
        "label": batch["label"].cast(pa.float64()),
        **dict(zip(STATISTICS, text_statistics(batch["text"]).T)),
    }


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> np.ndarray:
    return features(np.column_stack([batch[name].to_numpy() for name in STATISTICS]))


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for centred labels y by merging per-partition sums by matrix row."""
    n_features = len(features.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack(
                (design, batch["label"].to_numpy() - base_rate)
            )
        yield pa.record_batch({"row": np.arange(n_features), "sums": list(sums)})

    sum_expr = f"aggregate(collect_list(sums), array_repeat(0D, {n_features + 1}), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    grouped_sums = train_df.mapInArrow(
        compute_partial_sums, "row long, sums array<double>"
    ).groupBy("row")
    totals = np.array(
        grouped_sums.agg(expr(sum_expr).alias("sums"))
        .toArrow()
        .sort_by("row")["sums"]
        .to_pylist()
    )
    return totals[:, :-1], totals[:, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Return (label, score) for each example, scored as if the model were fitted on all other examples."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = _build_design_matrix(batch, features)
            centred_labels = batch["label"].to_numpy() - base_rate
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            scores = (design @ weights - leverage * centred_labels) / (1 - leverage)
            yield pa.record_batch({"label": batch["label"], "score": scores})

    return train_df.mapInArrow(score_partition, "label double, score double")
