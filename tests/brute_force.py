"""The definitions behind the jobs, computed in the slowest and plainest way."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations
from statistics import fmean

import numpy as np


def is_missing(value: float | None) -> bool:
    """Whether a feature value is null or NaN."""
    return value is None or math.isnan(value)


def average_precision(scores, labels) -> float | None:
    """The mean, over frauds, of the precision when everything scored at least as high is flagged."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    return (
        fmean(labels[scores >= score].mean() for score in scores[labels == 1])
        if labels.any()
        else None
    )


def roc_auc(scores, labels) -> float | None:
    """The share of fraud-legit pairs that are in the right order, ties counting half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def operating_threshold(scores, labels) -> float:
    """The most precise, and then lowest, threshold with recall of at least a half."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    reaching = [
        score
        for score in set(scores)
        if 2 * labels[scores >= score].sum() >= labels.sum()
    ]
    return max(reaching, key=lambda score: (labels[scores >= score].mean(), -score))


def isotonic_regression(scores, labels, at) -> np.ndarray:
    """The isotonic fit by its max-min formula, interpolated at other scores."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    knots, places = np.unique(scores, return_inverse=True)
    rows = np.r_[0, np.bincount(places).cumsum()]
    frauds = np.r_[0, np.bincount(places, labels).cumsum()]
    fitted = [
        max(
            ((frauds[no + 1 :] - frauds[start]) / (rows[no + 1 :] - rows[start])).min()
            for start in range(no + 1)
        )
        for no in range(len(knots))
    ]
    return np.interp(at, knots, fitted)


def build_design_matrix(
    fitted: list[dict], cases: list[dict], numbers, categories
) -> np.ndarray:
    """Median-filled, standardised numbers and one-hot categories, as fitted on some of the cases."""

    def filled(rows: list[dict], name: str, median: float) -> np.ndarray:
        return np.array(
            [median if is_missing(case[name]) else case[name] for case in rows]
        )

    columns = []
    for name in numbers:
        if present := [case[name] for case in fitted if not is_missing(case[name])]:
            own = filled(fitted, name, np.median(present))
            every = filled(cases, name, np.median(present))
            columns.append(
                (every - own.mean()) / (own.std() if len(set(own)) > 1 else 1)
            )
    for name in categories:
        for level in sorted({case[name] or "missing" for case in fitted}):
            columns.append(
                [float((case[name] or "missing") == level) for case in cases]
            )
    return np.array(columns).T


def predict_balanced_logistic(
    vectors: np.ndarray, labels, at: np.ndarray
) -> np.ndarray:
    """Probabilities of the penalised optimum, by steps that use a fixed bound on the curvature."""
    labels = np.asarray(labels)
    inputs = np.c_[vectors, np.ones(len(labels))]
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    ridge = np.diag([1.0] * vectors.shape[1] + [0.0])
    bound = np.linalg.inv(inputs.T * weights / 4 @ inputs + ridge)
    parameters = np.zeros(len(ridge))
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-inputs @ parameters)) - labels
        parameters -= bound @ (weights * errors @ inputs + ridge @ parameters)
    return 1 / (1 + np.exp(-at @ parameters[:-1] - parameters[-1]))


def find_nearest_neighbours(
    points: dict[int, list[float]], k: int
) -> dict[int, list[tuple[float, int]]]:
    """Each point's k nearest others, as distance and id."""
    ids = list(points)
    matrix = np.array(list(points.values()))
    return {
        own: sorted(
            pair
            for pair in zip(np.linalg.norm(matrix - points[own], axis=1), ids)
            if pair[1] != own
        )[:k]
        for own in ids
    }


def shapley_values(nodes: list[dict], case: dict) -> tuple[float, dict[str, float]]:
    """The base value and each feature's contribution, from all subsets of the features."""
    by_place = {(node["tree_no"], node["node_no"]): node for node in nodes}
    features = sorted({node["feature"] for node in nodes} - {""})

    def expected(node: dict, known: set[str]) -> float:
        if node["left_no"] == -1:
            return node["node_value"]
        left, right = (
            by_place[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature"] not in known:
            return (
                sum(
                    child["n_samples"] * expected(child, known)
                    for child in (left, right)
                )
                / node["n_samples"]
            )
        value = case[node["feature"]]
        goes_left = (
            node["missing_left"] if is_missing(value) else value <= node["threshold"]
        )
        return expected(left if goes_left else right, known)

    def worth(known) -> float:
        return sum(expected(node, set(known)) for node in nodes if node["node_no"] == 0)

    return worth([]), {
        feature: sum(
            (worth([*subset, feature]) - worth(subset))
            / (len(features) * math.comb(len(features) - 1, size))
            for size in range(len(features))
            for subset in combinations(set(features) - {feature}, size)
        )
        for feature in features
    }


def get_flagged_case_ids(conditions: list[dict], cases: list[dict]) -> set[int]:
    """The ids of the cases on which a rule fires."""

    def holds(case: dict, feature: str, op: str, threshold: float) -> bool:
        return (
            feature not in case
            or not is_missing(case[feature])
            and (case[feature] > threshold) == (op == ">")
        )

    return {
        case["case_id"]
        for case in cases
        if all(holds(case, **condition) for condition in conditions)
    }


def shortlist(fired: dict[int, set[int]], frauds: set[int]) -> list[int]:
    """The firing rules by falling precision, without those that overlap a kept one by 90%."""
    precision = {
        rule_id: Fraction(len(cases & frauds), len(cases))
        for rule_id, cases in fired.items()
        if cases
    }
    kept = []
    for rule_id in sorted(precision, key=lambda no: (-precision[no], no)):
        if all(
            10 * len(fired[rule_id] & fired[other])
            < 9 * len(fired[rule_id] | fired[other])
            for other in kept
        ):
            kept.append(rule_id)
    return kept


def greedy_cover(fired: dict[int, set[int]], frauds: set[int]) -> list[int]:
    """Up to fifteen rules of the shortlist, each catching the most frauds that are left."""
    candidates, picked, uncaught = shortlist(fired, frauds), [], set(frauds)
    while len(picked) < 15 and any(fired[rule_id] & uncaught for rule_id in candidates):
        picked.append(
            max(candidates, key=lambda rule_id: len(fired[rule_id] & uncaught))
        )
        uncaught -= fired[picked[-1]]
    return picked
