"""Scoring and explanation jobs for saved tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.features.history import fit_on_all_history
from txnrisk.functions.vectors import assemble_vector
from txnrisk.models import shapley
from txnrisk.models.imported import BOOSTED, FOREST, ImportedModel
from txnrisk.models.inference import (
    IDENTITY_COLUMNS,
    publish_predictions,
    transaction_features,
)
from txnrisk.models.scoring import score
from txnrisk.models.shapley import TreeExplainer
from txnrisk.models.trees import get_top_features
from txnrisk.operators.cleaning import clean_holdout
from txnrisk.rules.conditions import collect_rules, evaluate_rules
from txnrisk.runtime import materialize, ensure_parallelism
from txnrisk.sources import tables
from txnrisk.sources.output import OutputFolder


def _prepare_holdout_and_model(
    spark: SparkSession, data_dir: str, out: OutputFolder
) -> tuple[DataFrame, ImportedModel]:
    """Fit and save the lookups, then return the holdout features built from them and the boosted model."""
    lookups = fit_on_all_history(tables.read_training_messages(spark, data_dir), out)
    model = ImportedModel.load(
        tables.tree_nodes(spark, data_dir), BOOSTED, lookups.features
    )
    return (
        transaction_features(
            clean_holdout(tables.read_holdout_messages(spark, data_dir)), lookups
        ),
        model,
    )


def score_holdout_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the holdout messages, score them with the saved boosted model and write `test_predictions`."""
    out = OutputFolder.for_job(spark, out_dir, "score_holdout_saved_model")
    features_df, model = _prepare_holdout_and_model(spark, data_dir, out)
    return publish_predictions(
        model.predict(features_df, *IDENTITY_COLUMNS), out / "reports"
    )


def alert_review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the analyst review queue of holdout transactions flagged by the saved boosted model.

    Each alert includes the three features that increased its score most and the matching candidate rules.
    """
    out = OutputFolder.for_job(spark, out_dir, "alert_review_queue")
    features_df, model = _prepare_holdout_and_model(spark, data_dir, out)
    flagged_df = materialize(
        model.predict(features_df, *features_df.columns).filter("fraud_prediction = 1")
    )
    output_columns = (*IDENTITY_COLUMNS, "fraud_probability")
    rules = collect_rules(tables.candidate_rules(spark, data_dir))
    vectors_df = ensure_parallelism(flagged_df).withColumn(
        "features", assemble_vector(model.features)
    )
    queue_df = TreeExplainer(model.trees, model.features).with_reasons(
        evaluate_rules(vectors_df, rules, *output_columns, "features")
    )
    return (out / "tables").write_table(
        "review_queue",
        queue_df.select(*output_columns, "reasons", "contributions", "rule_ids"),
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability of every case with the saved boosted and forest models."""
    models = {
        name: ImportedModel.load(tables.tree_nodes(spark, data_dir), name)
        for name in (BOOSTED, FOREST)
    }
    ensembles = {
        name: model.trees for name, model in models.items() if model.trees.roots.size
    }
    vectors_df = ensure_parallelism(
        models[BOOSTED].vectors(tables.read_cases(spark, data_dir), "case_id")
    )
    return score(vectors_df, ensembles).withColumnRenamed("score", "fraud_probability")


def feature_importance_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by total split gain for each saved tree model."""
    return get_top_features(tables.tree_nodes(spark, data_dir))


def _prepare_explainer_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[TreeExplainer, DataFrame]:
    model = ImportedModel.load(tables.tree_nodes(spark, data_dir), BOOSTED)
    cases_df = tables.read_cases(spark, data_dir).filter("split_name = 'val'")
    return TreeExplainer(model.trees, model.features), ensure_parallelism(
        model.vectors(cases_df, "case_id")
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved boosted model's per-feature SHAP values, in log-odds, for each validation case."""
    explainer, vectors_df = _prepare_explainer_and_vectors(spark, data_dir)
    return explainer.explain(vectors_df)


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by mean absolute SHAP value over all validation cases."""
    return shapley.shapley_importance(*_prepare_explainer_and_vectors(spark, data_dir))


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample feature values and SHAP values for the six most important features, to help choose thresholds."""
    explainer, vectors_df = _prepare_explainer_and_vectors(spark, data_dir)
    importance_df = shapley.shapley_importance(explainer, vectors_df)
    return shapley.shapley_dependence(
        explainer, vectors_df.selectExpr("*", "features as shown"), importance_df
    )
