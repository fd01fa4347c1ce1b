"""Jobs that evaluate, ensemble and calibrate models from their score log."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.functions.sql import literal
from txnrisk.models import comparison, reports, stacking
from txnrisk.models.saved import with_prediction
from txnrisk.models.scoring import score
from txnrisk.operators import calibration, metrics, thresholds
from txnrisk.operators.binned_metrics import binned_ranking_metrics
from txnrisk.operators.calibration import TOLERANCE
from txnrisk.operators.thresholds import ThresholdPolicy
from txnrisk.runtime import materialize, create_small_df
from txnrisk.sources import tables
from txnrisk.sources.output import OutputFolder


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *split_names: str
) -> DataFrame:
    return metrics.filter_labelled_scores(
        tables.read_score_log(spark, data_dir), *split_names
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ThresholdPolicy = ThresholdPolicy(),
) -> DataFrame:
    """Compute ranking metrics and confusion counts for each model on the train and validation splits.

    Also writes the validation classification reports, all curve points and the recall operating points.
    """
    out = OutputFolder.for_job(spark, out_dir, "evaluate_models")
    return reports.write_evaluation(
        _load_labelled_scores(spark, data_dir, "train", "val"), out / "reports", policy
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC and average precision without sorting its scores."""
    return binned_ranking_metrics(
        _load_labelled_scores(spark, data_dir, "train", "val")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's validation metrics, overfitting gaps, stack membership and best-model flag."""
    return comparison.build_comparison_table(
        _load_labelled_scores(spark, data_dir, "train", "val")
    )


def pr_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's validation precision-recall and ROC curves."""
    return metrics.curve_points(
        metrics.build_score_curve(_load_labelled_scores(spark, data_dir, "val"))
    )


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's validation precision, recall and F1 per class, with accuracy and averages."""
    return metrics.class_report(
        metrics.confusion_counts(_load_labelled_scores(spark, data_dir, "val"))
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's validation scores with 50 equal-width bins."""
    return metrics.score_histogram(_load_labelled_scores(spark, data_dir, "val"))


def recall_thresholds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ThresholdPolicy = ThresholdPolicy(),
) -> DataFrame:
    """Write each model's highest-precision thresholds for validation recall targets from 30% to 60%."""
    out = OutputFolder.for_job(spark, out_dir, "recall_thresholds")
    return reports.write_recall_summary(
        metrics.build_score_curve(_load_labelled_scores(spark, data_dir, "val")),
        out / "reports",
        policy,
    )


def fbeta_thresholds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ThresholdPolicy = ThresholdPolicy(),
) -> DataFrame:
    """Write the thresholds that maximise each model's F-beta score for beta = 0.5, 1 and 2."""
    out = OutputFolder.for_job(spark, out_dir, "fbeta_thresholds")
    return reports.write_fbeta_thresholds(
        metrics.build_score_curve(_load_labelled_scores(spark, data_dir, "val")),
        out / "reports",
        policy,
    )


def cost_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ThresholdPolicy = ThresholdPolicy(),
) -> DataFrame:
    """Write each model's validation misclassification cost at 50 thresholds."""
    out = OutputFolder.for_job(spark, out_dir, "cost_curve")
    return reports.write_cost_analysis(
        _load_labelled_scores(spark, data_dir, "val"), out / "reports", policy
    )


def threshold_policy_backtest(
    spark: SparkSession, data_dir: str, policy: ThresholdPolicy = ThresholdPolicy()
) -> DataFrame:
    """Select each model's policy thresholds on the earlier validation half and backtest them on the later half."""
    val_df, calibrators = calibration.calibrate_on_earlier_half(
        _load_labelled_scores(spark, data_dir, "val")
    )
    calibrated_df = calibration.with_calibrated(val_df, calibrators)
    scores = materialize(
        calibrated_df.selectExpr(
            "model_name", "val_half", "is_fraud", "calibrated as score"
        )
    )
    selected_thresholds = thresholds.policy_thresholds(
        scores.filter("val_half = 'calibration'"), policy, TOLERANCE
    )
    return thresholds.backtest(
        selected_thresholds, scores.filter("val_half = 'evaluation'"), policy, TOLERANCE
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibrator for each model, using the earlier half of its validation cases."""
    out = OutputFolder.for_job(spark, out_dir, "isotonic_calibration")
    val_df, calibrators = calibration.calibrate_on_earlier_half(
        _load_labelled_scores(spark, data_dir, "val")
    )
    (out / "models").write_json(
        "calibrations.json",
        {name: asdict(calibrator) for name, calibrator in calibrators.items()},
    )
    return calibration.with_calibrated(val_df, calibrators).select(
        "model_name", "case_id", "val_half", "score", "calibrated"
    )


def sigmoid_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate as in `isotonic_calibration`, using a two-parameter sigmoid suited to periods with few fraud cases.

    Also writes the reliability curve and Brier score of the later half, before and after calibration.
    """
    out = OutputFolder.for_job(spark, out_dir, "sigmoid_calibration")
    val_df, calibrators = calibration.calibrate_on_earlier_half(
        _load_labelled_scores(spark, data_dir, "val"), "sigmoid"
    )
    (out / "models").write_json(
        "calibrations.json",
        {name: asdict(calibrator) for name, calibrator in calibrators.items()},
    )
    calibrated_df = calibration.with_calibrated(val_df, calibrators)
    report = calibration.reliability_report(calibrated_df)
    (out / "reports").write_report(
        "calibration_report", report, "model_name", "stage", "bin"
    )
    return calibrated_df.select(
        "model_name", "case_id", "val_half", "score", "calibrated"
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reliability curve and Brier score on held-out cases, before and after calibration."""
    val_df, calibrators = calibration.calibrate_on_earlier_half(
        _load_labelled_scores(spark, data_dir, "val")
    )
    return calibration.reliability_report(
        calibration.with_calibrated(val_df, calibrators)
    )


def calibrate_and_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ThresholdPolicy = ThresholdPolicy(),
) -> DataFrame:
    """Select and calibrate the best model, set its threshold for 50% recall and predict on the test split.

    If there are no validation fraud cases or no calibration data, no predictions are made and the outputs are empty.
    """
    out = OutputFolder.for_job(spark, out_dir, "calibrate_and_predict")
    score_log = tables.read_score_log(spark, data_dir)
    best_model = comparison.find_best_model(
        metrics.filter_labelled_scores(score_log, "val")
    )
    best_model_scores = score_log.filter(score_log.model_name == best_model)
    val_df, calibrators = calibration.calibrate_on_earlier_half(
        metrics.filter_labelled_scores(best_model_scores, "val")
    )
    threshold = reports.choose_threshold(
        calibration.with_calibrated(val_df, calibrators), out / "reports", policy
    )
    decision = {
        "model_name": best_model,
        "threshold": threshold,
        "calibration": asdict(calibrators[best_model]) if calibrators else None,
    }
    (out / "models").write_json("decision.json", decision)
    if threshold is None:
        schema = "case_id bigint, model_name string, fraud_probability double, fraud_prediction int, threshold double"
        predictions = create_small_df(spark, [], schema)
    else:
        test_df = metrics.filter_valid_scores(
            best_model_scores.select("case_id", "model_name", "split_name", "score"),
            "test",
        )
        calibrated_df = calibration.with_calibrated(test_df, calibrators)
        scored_df = calibrated_df.selectExpr(
            "case_id", "model_name", "calibrated as fraud_probability"
        )
        classified_df = with_prediction(scored_df, threshold - TOLERANCE)
        predictions = materialize(classified_df.withColumn("threshold", lit(threshold)))
    (out / "reports").write_csv("test_predictions", predictions)
    return predictions


def stacking_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stack base models selected by ROC-AUC and score the validation and test cases covered by all of them."""
    out = OutputFolder.for_job(spark, out_dir, "stacking_ensemble")
    score_log = tables.read_score_log(spark, data_dir)
    val_metrics = comparison.metrics_by_model(
        metrics.filter_labelled_scores(score_log, "val")
    )
    base_models = stacking.stack_members(
        {name: row.roc_auc for name, row in val_metrics.items()}
    )
    valid_scores = score_log.filter(
        f"split_name in ('val', 'test') and {metrics.VALID_SCORE}"
    )
    vectors = materialize(stacking.score_vectors(valid_scores, base_models))
    meta_model = stacking.fit_meta_model(vectors)
    (out / "models").write_json(
        "meta_model.json",
        {"base_models": base_models, "model": meta_model and asdict(meta_model)},
    )
    return score(vectors, {"stack": meta_model} if meta_model else {}).selectExpr(
        "case_id",
        "split_name",
        "score as fraud_probability",
        f"{literal(','.join(base_models))} as base_models",
    )
