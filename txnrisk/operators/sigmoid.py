"""Sigmoid calibration (Platt, 1999). With two parameters per model, it needs far fewer fraud cases than isotonic."""

from __future__ import annotations

import math
from collections.abc import Generator
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from txnrisk.functions.sql import to_aliased_columns
from txnrisk.operators.metrics import MAX_MODELS
from txnrisk.runtime import collect_bounded, materialize, create_small_df

MAX_PASSES = 200

# Take a final step once the predicted relative loss reduction falls below this; the remaining error is its square.
_CONVERGENCE_TOLERANCE = 1e-12
_TRIAL_SCHEMA = "model_name string, centre double, scale double, low double, high double, slope double, intercept double"
_LOSS_TERMS = {
    "loss": "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - target * margin)",
    "gradient": "array(sum((p - target) * x), sum(p - target))",
    "curvature": "array(sum(p * (1 - p) * x * x), sum(p * (1 - p) * x), sum(p * (1 - p)))",
}


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Calibrator that maps a score to 1 / (1 + exp(-(slope * score + intercept)))."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))


def fit_sigmoids(scores: DataFrame) -> dict[str, SigmoidCalibrator]:
    """Fit one calibrator per model on (model_name, score, is_fraud) by minimising log loss.

    All models share one scan per iteration. With n1 fraud and n0 non-fraud rows, the targets are smoothed to
    (n1 + 1) / (n1 + 2) and 1 / (n0 + 2), so the optimum is finite even if the classes are perfectly separable
    or one is absent. Constant scores give a slope of 0.
    """
    training_df = materialize(scores.select("model_name", "score", "is_fraud"))
    stats_df = training_df.groupBy("model_name").agg(
        *to_aliased_columns(
            n="count(*)", n1="sum(is_fraud)", least="min(score)", greatest="max(score)"
        )
    )
    solvers = {
        row.model_name: _newton_solver(row)
        for row in collect_bounded(stats_df, MAX_MODELS, "models")
    }
    trials = {name: next(solver) for name, solver in solvers.items()}
    calibrators = {}
    while trials:
        params_df = create_small_df(
            training_df.sparkSession,
            [(name, *trial) for name, trial in trials.items()],
            _TRIAL_SCHEMA,
        )
        predictions = training_df.join(broadcast(params_df), "model_name").selectExpr(
            "model_name",
            "if(is_fraud = 1, high, low) as target",
            "(score - centre) / scale as x",
            "slope * x + intercept as margin",
            "1 / (1 + exp(-margin)) as p",
        )
        for loss_terms in (
            predictions.groupBy("model_name")
            .agg(*to_aliased_columns(**_LOSS_TERMS))
            .collect()
        ):
            try:
                trials[loss_terms.model_name] = solvers[loss_terms.model_name].send(
                    loss_terms
                )
            except StopIteration as stop:
                calibrators[loss_terms.model_name] = stop.value
                del trials[loss_terms.model_name]
    return calibrators


def fit_sigmoid(scores: DataFrame) -> tuple[float, float]:
    """Fit a single model's (score, label) rows and return (slope, intercept). Both are 0 for empty input."""
    calibrators = fit_sigmoids(
        scores.selectExpr("'' as model_name", "score", "label as is_fraud")
    )
    return astuple(calibrators.get("", SigmoidCalibrator(0.0, 0.0)))


def _newton_solver(stats: Row) -> Generator[tuple[float, ...], Row, SigmoidCalibrator]:
    """Run Newton's method with step halving on scores scaled to [0, 1].

    Yields trial parameters and receives their loss terms via `send`.
    """
    n1, n0 = stats.n1, stats.n - stats.n1
    centre = stats.least
    scale = (stats.greatest - stats.least) or 1.0
    params = np.array([0.0, math.log((n1 + 1) / (n0 + 1))])
    current_loss = math.inf
    step = np.zeros(2)
    for _ in range(MAX_PASSES):
        loss_terms = (
            yield centre,
            scale,
            1 / (n0 + 2),
            (n1 + 1) / (n1 + 2),
            *(params - step).tolist(),
        )
        if loss_terms.loss > current_loss * (1 + _CONVERGENCE_TOLERANCE):
            step = step / 2
            continue
        params = params - step
        current_loss = loss_terms.loss
        step = np.linalg.lstsq(
            [loss_terms.curvature[:2], loss_terms.curvature[1:]], loss_terms.gradient
        )[0]
        if step @ loss_terms.gradient <= _CONVERGENCE_TOLERANCE * loss_terms.loss:
            slope, intercept = (params - step).tolist()
            return SigmoidCalibrator(slope / scale, intercept - slope * centre / scale)
    raise ArithmeticError(
        f"sigmoid calibration did not converge in {MAX_PASSES} passes"
    )
