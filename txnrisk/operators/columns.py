"""Schema validation for required columns and feature columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Fail fast with a ValueError if `df` is missing any required column."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise ValueError(
            f"required columns are absent from {dataset_name}: {', '.join(missing_cols)}"
        )


def require_same_features(
    training_cols: Iterable[str], other_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ValueError if the feature columns differ, listing the columns unique to each side."""
    training_cols = set(training_cols)
    other_cols = set(other_cols)
    if training_cols != other_cols:
        raise ValueError(
            f"feature columns differ: only in training {sorted(training_cols - other_cols)}, "
            f"only in {dataset_name} {sorted(other_cols - training_cols)}"
        )
