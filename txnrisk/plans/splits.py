"""Jobs that assign rows to train/validation splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import splits
from txnrisk.operators.cleaning import clean_training
from txnrisk.runtime import materialize
from txnrisk.sources import tables


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the cleaned transactions by booking time and split them 80/20 into training and validation sets.

    Validating on the latest rows mirrors how the model is used. The validation set is split in half again so that
    calibration is evaluated on rows it wasn't fitted on.
    """
    cleaned = clean_training(tables.read_training_messages(spark, data_dir))
    _, time_col, _ = splits.booking_order(cleaned)
    return splits.with_time_split(cleaned.select("row_id", "label", time_col)).drop(
        time_col
    )


def approx_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned transactions approximately 80/20 at a booking time cutoff, without numbering the rows."""
    cleaned = clean_training(tables.read_training_messages(spark, data_dir))
    return splits.with_cutoff_split(
        materialize(cleaned.select("row_id", "txntimestamp"))
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled training cases to three expanding-window folds that always test on later cases."""
    return splits.time_fold_roles(
        splits.filter_labelled(tables.read_cases(spark, data_dir), "train")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled cases to a reproducible random 80/20 split and five folds, stratified by class."""
    return splits.with_stratified_split(
        splits.filter_labelled(tables.read_cases(spark, data_dir)).select(
            "case_id", "is_fraud"
        )
    )
