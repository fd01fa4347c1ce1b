"""Readers for the input tables, each stored as `<name>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema
from txnrisk.catalog import FeatureCatalog


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema_ddl: str | None = None
) -> DataFrame:
    reader = spark.read.schema(schema_ddl) if schema_ddl else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_training_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled gateway messages, inferring the schema from the files."""
    return _read_table(spark, data_dir, "txn_train")


def read_holdout_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw unlabelled gateway messages, inferring the schema from the files."""
    return _read_table(spark, data_dir, "txn_holdout")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the gateway's CSV exports as raw bytes."""
    return _read_table(spark, data_dir, "export_lines", schema.EXPORT_LINES_SCHEMA)


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cases with their precomputed features, split and label (where known)."""
    return _read_table(spark, data_dir, "feature_rows", schema.CASES_SCHEMA)


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores per model and case, including duplicates and failed scores."""
    return _read_table(spark, data_dir, "model_scores", schema.SCORE_LOG_SCHEMA)


def candidate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate fraud rules."""
    return _read_table(spark, data_dir, "candidate_rules", schema.RULES_SCHEMA)


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nodes of the saved tree models."""
    return _read_table(spark, data_dir, "tree_nodes", schema.TREE_NODES_SCHEMA)


def feature_catalog(spark: SparkSession, data_dir: str) -> FeatureCatalog:
    """Read the order, kind and display name of each model feature."""
    return FeatureCatalog.from_table(
        _read_table(spark, data_dir, "feature_catalog", schema.FEATURE_CATALOG_SCHEMA)
    )
