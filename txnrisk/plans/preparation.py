"""Jobs that preprocess cases into model input and rebalance the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.features.lookups import AMOUNT_CAP_QUANTILE
from txnrisk.operators import preprocessing, resampling
from txnrisk.operators.neighbours import nearest_neighbours
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.operators.splits import filter_labelled
from txnrisk.runtime import materialize
from txnrisk.schema import NUMERIC_FEATURES
from txnrisk.sources import tables
from txnrisk.sources.output import OutputFolder


def _load_training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(tables.read_cases(spark, data_dir), "train")


def _fit_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    return Preprocessor.fit(
        _load_training_cases(spark, data_dir), tables.feature_catalog(spark, data_dir)
    )


def _build_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_preprocessor(spark, data_dir).transform(
        _load_training_cases(spark, data_dir), "case_id", "is_fraud"
    )


def preprocessor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value, mean and scale of every numeric feature from the labelled training cases."""
    return preprocessing.numeric_statistics(
        _load_training_cases(spark, data_dir), NUMERIC_FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every numeric feature's median and outlier cap in a single scan."""
    probabilities = (0.5, AMOUNT_CAP_QUANTILE)
    return preprocessing.approx_quantiles(
        _load_training_cases(spark, data_dir), NUMERIC_FEATURES, probabilities
    )


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on labelled training cases, save it and return the feature vector of every case."""
    out = OutputFolder.for_job(spark, out_dir, "design_matrix")
    preprocessor = _fit_preprocessor(spark, data_dir)
    (out / "models").write_json("preprocessor.json", preprocessor.to_json())
    return preprocessor.transform(tables.read_cases(spark, data_dir), "case_id")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each training fraud case within the fraud class."""
    return nearest_neighbours(
        _build_training_vectors(spark, data_dir).filter("is_fraud = 1"),
        resampling.N_NEIGHBOURS,
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest fraud neighbours of each training fraud case, searching only nearby regions."""
    fraud_df = _build_training_vectors(spark, data_dir).filter("is_fraud = 1")
    return nearest_neighbours(fraud_df, resampling.N_NEIGHBOURS, exact=False)


def smote_oversample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `balanced_training_set`, and return the synthetic frauds that make its classes equal."""
    out = OutputFolder.for_job(spark, out_dir, "smote_oversample")
    vectors_df = _build_training_vectors(spark, data_dir)
    synthetic_df = materialize(resampling.synthetic_frauds(vectors_df))
    out.write_table(
        "balanced_training_set",
        resampling.with_synthetic_frauds(vectors_df, synthetic_df),
    )
    return synthetic_df


def random_undersample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `thinned_training_set`, with twenty legitimate cases per fraud, and say which cases it keeps."""
    out = OutputFolder.for_job(spark, out_dir, "random_undersample")
    cases_df = resampling.with_undersampling(_load_training_cases(spark, data_dir))
    out.write_table("thinned_training_set", cases_df.filter("is_kept").drop("is_kept"))
    return cases_df.select("case_id", "is_fraud", "is_kept")
