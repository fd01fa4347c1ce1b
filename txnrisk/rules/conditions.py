"""Simplify, format and evaluate rules represented as rows of `rule_id` and `conditions`."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from txnrisk.catalog import FeatureCatalog
from txnrisk.functions.sql import (
    split_for_codegen,
    literal,
    to_aliased_columns,
    with_columns,
    nan_to_null,
)
from txnrisk.runtime import ship_package
from txnrisk.schema import NUMERIC_FEATURES

# Codegen is fastest, but too many rules make compilation slow. Rules beyond this limit are interpreted.
MAX_COMPILED_RULES = 1_000

NO_CONDITIONS = "(no conditions)"

_THRESHOLDS = (
    "filter(conditions, c -> c.feature = test.feature and c.op = test.op).threshold"
)

# One condition per feature and operator, in order of first appearance, with the tightest threshold.
SIMPLIFIED_CONDITIONS = f"""transform(
    array_distinct(transform(conditions, c -> named_struct('feature', c.feature, 'op', c.op))),
    test -> named_struct('feature', test.feature, 'op', test.op,
        'threshold', if(test.op = '>', array_max({_THRESHOLDS}), array_min({_THRESHOLDS}))))"""


def simplify_rules(rules: DataFrame) -> DataFrame:
    """Reduce `conditions` to the tightest bounds, which match the same cases, and add `n_conditions`."""
    return with_columns(rules, {"conditions": SIMPLIFIED_CONDITIONS}).selectExpr(
        "*", "bigint(size(conditions)) as n_conditions"
    )


def with_canonical_rule_id(rules: DataFrame) -> DataFrame:
    """Add `same_as`: the lowest rule_id with the same set of conditions."""
    keyed_rules = rules.selectExpr("*", "sort_array(conditions) as _condition_set")
    canonical_ids = keyed_rules.groupBy("_condition_set").agg(
        *to_aliased_columns(same_as="min(rule_id)")
    )
    return keyed_rules.join(canonical_ids, "_condition_set").drop("_condition_set")


def _format_condition(
    condition: Mapping, catalog: FeatureCatalog, omit_flag_threshold: float
) -> str | None:
    label = catalog.label(condition["feature"])
    op = condition["op"]
    threshold = condition["threshold"]
    if condition["feature"] not in catalog.flags:
        is_small_integer = threshold.is_integer() and abs(threshold) < 1e6
        return f"{label} {op} {int(threshold) if is_small_integer else format(threshold, '.2f')}"
    if op == ">":
        return f"{label} = Yes"
    return f"{label} = No" if threshold < omit_flag_threshold else None


def format_rule_text(
    rules: DataFrame, catalog: FeatureCatalog, legacy: bool = False
) -> Column:
    """Return a column with each rule's conditions formatted as text for analysts.

    The `legacy` format omits conditions that require a flag to be off, so different rules can have the same text.
    """
    ship_package(rules.sparkSession)

    def format_conditions(conditions: Iterable[Mapping]) -> str:
        clauses = (
            _format_condition(condition, catalog, 0.5 if legacy else 1.0)
            for condition in conditions
        )
        return " AND ".join(filter(None, clauses)) or NO_CONDITIONS

    # Format in Python because Spark rounds a number's shortest decimal representation, not its binary value.
    @pandas_udf("string")
    def format_conditions_udf(conditions: pd.Series) -> pd.Series:
        return conditions.map(format_conditions)

    return format_conditions_udf("conditions")


def collect_rules(rules: DataFrame) -> dict[int, list]:
    """Collect each rule's conditions by ascending rule_id. This is safe because rule sets don't grow with the data."""
    return dict(sorted(rules.select("rule_id", "conditions").collect()))


def _compiled_rules_expr(rules: Sequence[tuple[int, list]]) -> str:
    """Build a SQL expression that returns the matching rule ids, using one predicate per rule."""

    def build_predicate(conditions: list) -> str:
        clauses = [
            f"`{feature}` {'>' if op == '>' else '<='} {literal(threshold)}"
            for feature, op, threshold in conditions
        ]
        return " and ".join(clauses) or "true"

    rules_by_id = dict(rules)
    sentinel = literal(
        next(rule_id for rule_id in count() if rule_id not in rules_by_id)
    )
    rule_exprs = split_for_codegen(
        f"if({build_predicate(conditions)}, {literal(rule_id)}, {sentinel})"
        for rule_id, conditions in rules
    )
    return f"array_remove(array({', '.join([sentinel, *rule_exprs])}), {sentinel})"


def _interpreted_rules_expr(
    rules: Sequence[tuple[int, list]], features: Sequence[str]
) -> str:
    """Build a SQL expression that returns the matching rule ids from a JSON literal of any number of rules."""
    rule_specs = [
        {
            "id": rule_id,
            "tests": [
                {"slot": features.index(name), "above": op == ">", "at": threshold}
                for name, op, threshold in conditions
            ],
        }
        for rule_id, conditions in rules
    ]
    rule_type = "struct<id: bigint, tests: array<struct<slot: int, above: boolean, at: double>>>"
    predicate = "rule -> forall(rule.tests, test -> (numbers[test.slot] > test.at) = test.above)"
    rule_ids_expr = f"filter(from_json({literal(json.dumps(rule_specs))}, 'array<{rule_type}>'), {predicate}).id"
    return f"transform(array(array({', '.join(f'`{name}`' for name in features)})), numbers -> {rule_ids_expr})[0]"


def evaluate_rules(
    cases: DataFrame, rules: Mapping[int, list], *keep_cols: str
) -> DataFrame:
    """Evaluate all rules in one scan and return `keep_cols` plus `rule_ids`, the rules each case matches.

    A missing value satisfies no condition. Conditions on anything but the cases' numeric features are ignored.
    """
    features = [name for name in NUMERIC_FEATURES if name in cases.columns]
    pruned_rules = [
        (rule_id, [cond for cond in conditions if cond[0] in features])
        for rule_id, conditions in rules.items()
    ]
    rule_ids_expr = _compiled_rules_expr(pruned_rules[:MAX_COMPILED_RULES])
    if remaining_rules := pruned_rules[MAX_COMPILED_RULES:]:
        rule_ids_expr = f"concat({rule_ids_expr}, {_interpreted_rules_expr(remaining_rules, features)})"
    features_df = cases.selectExpr(
        *keep_cols, *[f"{nan_to_null(f'`{name}`')} as `{name}`" for name in features]
    )
    return features_df.selectExpr(
        *features_df.columns[: len(keep_cols)], f"{rule_ids_expr} as rule_ids"
    )


def generate_alerts(
    cases: DataFrame, rules: Mapping[int, list], *keep_cols: str
) -> DataFrame:
    """Return the `evaluate_rules` rows that match at least one rule, with the match count in `n_rules`."""
    evaluated = evaluate_rules(cases, rules, *keep_cols)
    # Drop unmatched cases with explode: a filter would be pushed below the projection and evaluate every rule twice.
    nonempty_ids_expr = (
        "explode(if(size(rule_ids) > 0, array(rule_ids), null)) as rule_ids"
    )
    return evaluated.selectExpr(*evaluated.columns[:-1], nonempty_ids_expr).selectExpr(
        "*", "size(rule_ids) as n_rules"
    )
