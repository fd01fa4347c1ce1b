"""Jobs that mine, format, apply and evaluate fraud rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.features.history import split_history
from txnrisk.features.inputs import feature_messages, stored_sources
from txnrisk.features.tables import scoring_features, training_features
from txnrisk.models.comparison import find_best_model
from txnrisk.operators import metrics
from txnrisk.operators.metrics import ALERT_SCORE, MAX_MODELS
from txnrisk.operators.splits import filter_labelled
from txnrisk.rules import conditions, hits, mining, surrogates
from txnrisk.rules.hits import SCORE_COLUMNS, Hits
from txnrisk.rules.mining import MiningOptions
from txnrisk.rules.paths import with_paths
from txnrisk.rules.review import RuleReview, agreement_with_models
from txnrisk.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_df,
)
from txnrisk.schema import CATEGORY_FEATURES, NUMERIC_FEATURES
from txnrisk.sources import tables
from txnrisk.sources.output import OutputFolder


def _load_rules(spark: SparkSession, data_dir: str) -> dict[int, list]:
    return conditions.collect_rules(tables.candidate_rules(spark, data_dir))


def _load_validation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(tables.read_cases(spark, data_dir), "val")


def _build_rule_review(spark: SparkSession, data_dir: str) -> RuleReview:
    rules_df = tables.candidate_rules(spark, data_dir).withColumnRenamed(
        "rule_source", "source"
    )
    return RuleReview.of(
        rules_df,
        _load_validation_cases(spark, data_dir),
        tables.feature_catalog(spark, data_dir),
    )


def mine_fraud_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_options: MiningOptions = MiningOptions(),
) -> DataFrame:
    """Extract readable rules from every logged model and from the labels, and rank them on validation cases.

    Writes the rule summary, both coverage reports and the best model's surrogate tree as text.
    """
    out = OutputFolder.for_job(spark, out_dir, "mine_fraud_rules")
    cases_df = tables.read_cases(spark, data_dir)
    score_log_df = tables.read_score_log(spark, data_dir)
    model_names = sorted(
        name
        for (name,) in collect_bounded(
            score_log_df.select("model_name").distinct(), MAX_MODELS, "models"
        )
    )
    return mining.mine_rules(
        filter_labelled(cases_df, "train"),
        filter_labelled(cases_df, "val"),
        score_log_df,
        dict.fromkeys(model_names, ALERT_SCORE),
        find_best_model(metrics.filter_labelled_scores(score_log_df, "val")),
        tables.feature_catalog(spark, data_dir),
        out,
        rule_options,
    )


def surrogate_tree_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = "challenger",
) -> DataFrame:
    """Fit a shallow surrogate tree to one model's alerts on the training cases, and write it as text."""
    out = OutputFolder.for_job(spark, out_dir, "surrogate_tree_fit")
    cases_df = filter_labelled(tables.read_cases(spark, data_dir), "train").select(
        "case_id", "is_fraud", *NUMERIC_FEATURES
    )
    cases_df = mining.with_targets(
        cases_df, tables.read_score_log(spark, data_dir), {model_name: ALERT_SCORE}
    )
    (nodes,) = surrogates.grow_surrogates(
        cases_df, NUMERIC_FEATURES, [surrogates.Surrogate(target=0)]
    )
    (out / "models").write_text("surrogate_tree.txt", surrogates.tree_text(nodes))
    return create_small_df(spark, nodes, surrogates.NODES)


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision path of each leaf with a weighted fraud majority in the saved surrogate and forest trees."""
    nodes_df = tables.tree_nodes(spark, data_dir).filter(
        "model_name in ('surrogate', 'forest')"
    )
    leaves_df = with_paths(nodes_df, ["model_name", "tree_no"]).filter(
        "left_no = -1 and node_no <> 0 and node_value > 0.5"
    )
    return leaves_df.select(
        "model_name", "tree_no", "node_no", "conditions", "n_samples"
    )


def rule_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each candidate rule to its tightest bounds and add the ID of the first equivalent rule."""
    rules_df = tables.candidate_rules(spark, data_dir).select("rule_id", "conditions")
    return conditions.with_canonical_rule_id(conditions.simplify_rules(rules_df))


def rule_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each candidate rule as text in both the current and legacy report formats."""
    rules_df = conditions.simplify_rules(tables.candidate_rules(spark, data_dir))
    catalog = tables.feature_catalog(spark, data_dir)
    return rules_df.select(
        "rule_id",
        conditions.format_rule_text(rules_df, catalog).alias("rule"),
        conditions.format_rule_text(rules_df, catalog, legacy=True).alias(
            "legacy_rule"
        ),
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every case flagged by a candidate rule, with all of its matching rules."""
    return conditions.generate_alerts(
        tables.read_cases(spark, data_dir), _load_rules(spark, data_dir), "case_id"
    )


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, coverage and lift for every candidate rule that fires on the validation cases."""
    return hits.rule_scores(
        Hits.of(_load_validation_cases(spark, data_dir), _load_rules(spark, data_dir))
    )


def rule_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in flagged validation cases for each pair of candidate rules."""
    return hits.rule_overlaps(
        Hits.of(_load_validation_cases(spark, data_dir), _load_rules(spark, data_dir))
    )


def rule_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each candidate rule's lift across three consecutive validation periods."""
    return hits.rule_stability(
        Hits.by_period(
            _load_validation_cases(spark, data_dir), _load_rules(spark, data_dir)
        )
    )


def rule_summary_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ranked summary of candidate rules, excluding near-duplicates and rules that never fire."""
    out = OutputFolder.for_job(spark, out_dir, "rule_summary_report")
    return _build_rule_review(spark, data_dir).write_summary(out / "reports")


def rule_leaderboard(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` deduplicated candidate rules by lift, with the key metrics for rule selection."""
    top_rules_df = _build_rule_review(spark, data_dir).summary.filter(
        f"rule_rank <= {top_n}"
    )
    return top_rules_df.select(
        "rule_rank",
        "rule_id",
        "rule",
        "precision",
        "recall",
        "lift",
        "n_flagged",
        "stability_score",
    )


def rule_combined_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the combined validation fraud coverage of the top 15 rules by lift."""
    out = OutputFolder.for_job(spark, out_dir, "rule_combined_coverage")
    return _build_rule_review(spark, data_dir).write_combined_coverage(out / "reports")


def rule_greedy_cover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a small rule set built by greedy set cover: each step adds the rule covering the most remaining fraud."""
    out = OutputFolder.for_job(spark, out_dir, "rule_greedy_cover")
    return _build_rule_review(spark, data_dir).write_greedy_coverage(out / "reports")


def rule_backtest_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the candidate rules on the training and validation splits of the raw gateway messages."""
    out = OutputFolder.for_job(spark, out_dir, "rule_backtest_raw")
    history = split_history(
        feature_messages(tables.read_training_messages(spark, data_dir)), out
    )

    def materialize_numeric_features(df: DataFrame) -> DataFrame:
        """Materialize without the categorical features, which rules never read, to avoid shuffling them."""
        return materialize(df.drop(*CATEGORY_FEATURES))

    val_df = stored_sources(history.val, keep=["label"])
    feature_dfs = run_concurrently(
        spark,
        {
            "train": lambda: materialize_numeric_features(
                training_features(history.train, history.lookups, keep=["label"])
            ),
            "val": lambda: materialize_numeric_features(
                scoring_features(val_df, history.lookups, keep=["label"])
            ),
        },
    )
    cases_df = (
        feature_dfs["train"]
        .selectExpr("*", "0 as share")
        .union(feature_dfs["val"].selectExpr("*", "1 as share"))
    )
    hits_by_split = Hits.of(
        cases_df.withColumnRenamed("label", "is_fraud"),
        _load_rules(spark, data_dir),
        "share",
        n_parts=2,
    )
    split_name_expr = "if(part = 0, 'train', 'val') as split_name"
    return hits.scores_by_part(hits_by_split).selectExpr(
        "rule_id", split_name_expr, *SCORE_COLUMNS
    )


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cases flagged by each model at its operating threshold, the greedy rule set, both or neither."""
    cases_df = _load_validation_cases(spark, data_dir)
    rules = _load_rules(spark, data_dir)
    rule_hits = Hits.of(cases_df, rules)
    selected_rules = {
        rule_id: rules[rule_id]
        for rule_id in hits.greedy_cover(rule_hits, hits.shortlist(rule_hits))
    }
    return agreement_with_models(
        cases_df, selected_rules, tables.read_score_log(spark, data_dir)
    )
