"""Build feature vectors by imputing and standardising numeric columns and one-hot encoding categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from txnrisk.catalog import FeatureCatalog
from txnrisk.functions.measures import Sum
from txnrisk.functions.sql import (
    array_literal,
    split_for_codegen,
    literal,
    to_aliased_columns,
    with_columns,
    nan_to_null,
)
from txnrisk.functions.vectors import assemble_vector
from txnrisk.operators.ranks import quantile_expr, rank_distinct_values
from txnrisk.runtime import run_concurrently

MISSING_LEVEL = "missing"


def _unpivot_numeric_features(
    cases: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    exploded = cases.select(
        posexplode(assemble_vector(numeric_cols)).alias("place", "value")
    )
    return exploded.selectExpr("place", f"{nan_to_null('value')} as value")


def numeric_statistics(cases: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's exact median, and its mean and scale after median imputation.

    All three come from a single scan: imputed values are merged in afterwards as one group of identical values.
    """
    ranked = rank_distinct_values(
        _unpivot_numeric_features(cases, numeric_cols),
        ["place"],
        overall={"total": Sum("n * value")},
    )
    non_null_mean = "try_divide(total, n_values)"
    missing_fraction = "(n_missing / (n_missing + n_values))"
    variance = f"(squares + pow(median - present_mean, 2) * n_values * {missing_fraction}) / (n_missing + n_values)"
    return (
        ranked.filter("n_values > 0")
        .groupBy("place", "n_values")
        .agg(
            *to_aliased_columns(
                n_missing="sum(if(value is null, n, 0))",
                median=quantile_expr("0.5D"),
                present_mean=f"max({non_null_mean})",
                squares=f"sum(n * pow(value - {non_null_mean}, 2))",
                varies="count(value) > 1",
            )
        )
        .selectExpr(
            f"string({array_literal(numeric_cols)}[place]) as feature",
            "n_missing",
            "median",
            f"if(varies, present_mean + (median - present_mean) * {missing_fraction}, median) as mean",
            f"if(varies, sqrt({variance}), 1D) as scale",
        )
    )


def approx_quantiles(
    cases: DataFrame,
    numeric_cols: Sequence[str],
    quantiles: Sequence[float],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate each feature's quantiles using mergeable sketches, which avoids shuffling the raw values."""
    percentile_expr = (
        f"approx_percentile(value, {array_literal(quantiles)}, {round(1 / rank_error)})"
    )
    return (
        _unpivot_numeric_features(cases, numeric_cols)
        .filter("value is not null")
        .groupBy("place")
        .agg(*to_aliased_columns(n_values="count(*)", estimates=percentile_expr))
        .selectExpr("*", f"posexplode({array_literal(quantiles)}) as (no, quantile)")
        .selectExpr(
            f"{array_literal(numeric_cols)}[place] as feature",
            "quantile",
            "n_values",
            "estimates[no] as estimate",
        )
    )


def _one_hot(col_name: str, levels: Sequence[str]) -> str:
    """Build SQL to one-hot encode a column. Unknown levels map to position 0, which is sliced off."""
    position = f"int(array_position({array_literal(levels)}, coalesce(`{col_name}`, '{MISSING_LEVEL}')))"
    return f"slice(array_insert(array_repeat(0D, {len(levels)}), {position} + 1, 1D), 2, {len(levels)})"


class ScalingParams(NamedTuple):
    """Imputation and standardisation parameters for one numeric feature."""

    median: float
    mean: float
    scale: float


@dataclass(frozen=True)
class Preprocessor:
    """A fitted feature preprocessor. Both mappings are in feature vector order."""

    numbers: dict[str, ScalingParams]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, cases: DataFrame, catalog: FeatureCatalog) -> Preprocessor:
        """Fit on the given cases only, excluding absent columns and numeric features whose values are all missing."""
        catalog = catalog.limited_to(cases.columns)
        imputed_categories = ", ".join(
            f"coalesce(`{name}`, '{MISSING_LEVEL}')" for name in catalog.categories
        )
        levels = cases.selectExpr(
            f"posexplode(cast(array({imputed_categories}) as array<string>)) as (place, level)"
        ).distinct()
        results = run_concurrently(
            cases.sparkSession,
            {
                "numbers": lambda: numeric_statistics(cases, catalog.numbers).collect(),
                "levels": levels.collect,
            },
        )
        scaling_params = {
            row.feature: ScalingParams(row.median, row.mean, row.scale)
            for row in results["numbers"]
        }
        return cls(
            {
                name: scaling_params[name]
                for name in catalog.numbers
                if name in scaling_params
            },
            {
                name: sorted(row.level for row in results["levels"] if row.place == i)
                for i, name in enumerate(catalog.categories)
            },
        )

    @property
    def slot_names(self) -> list[str]:
        """The output feature names, in vector order."""
        return [
            *self.numbers,
            *(
                f"{name}={level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def transform(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols` and the `features` vector. Levels not seen during fitting are encoded as all zeros."""
        standardised_exprs = [
            f"(coalesce({nan_to_null(f'`{name}`')}, {literal(median)}) - {literal(mean)}) / {literal(scale)}"
            for name, (median, mean, scale) in self.numbers.items()
        ]
        numeric_expr = f"cast(array({', '.join(split_for_codegen(standardised_exprs))}) as array<double>)"
        one_hot_exprs = [
            _one_hot(name, levels) for name, levels in self.levels.items() if levels
        ]
        return cases.selectExpr(
            *keep_cols,
            f"concat({', '.join([numeric_expr, *one_hot_exprs])}) as features",
        )

    def with_original_units(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Apply `transform` and add a second vector, `shown`, whose numeric features are not imputed or scaled."""
        vectors = self.transform(
            cases.withColumn("shown", assemble_vector(self.numbers)),
            *keep_cols,
            "shown",
        )
        return with_columns(
            vectors,
            {
                "shown": f"concat(shown, slice(features, size(shown) + 1, size(features)))"
            },
        )

    def to_json(self) -> dict:
        """Serialise the preprocessor to a JSON-compatible dict that `from_json` restores exactly."""
        scaling_params = {
            name: params._asdict() for name, params in self.numbers.items()
        }
        return {
            "numbers": scaling_params,
            "levels": self.levels,
            "slot_names": self.slot_names,
        }

    @classmethod
    def from_json(cls, document: dict) -> Preprocessor:
        """Deserialise a preprocessor from the output of `to_json`."""
        return cls(
            {
                name: ScalingParams(**params)
                for name, params in document["numbers"].items()
            },
            document["levels"],
        )
