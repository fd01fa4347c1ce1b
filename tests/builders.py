"""Builders for small test tables. All cards, names, ids and amounts are synthetic, and dirty values are intentional."""

from __future__ import annotations

import datetime as dt
import math
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema

START_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)

_COUNTRY_COLUMNS = ("cardcountry", "billing_country", "geoip_country_code")
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CONDITIONS_TYPE = pa.list_(
    pa.struct({"feature": pa.string(), "op": pa.string(), "threshold": pa.float64()})
)
_HOLDOUT_FIELDS = {
    "row_id": pa.int64(),
    **dict.fromkeys(schema.MESSAGE_COLUMNS, pa.string()),
}
_CASE_FIELDS = {
    "case_id": pa.int64(),
    "booked_at": _TIMESTAMP_TYPE,
    "split_name": pa.string(),
    "is_fraud": pa.int32(),
}

SCHEMAS = {
    "txn_train": {
        **_HOLDOUT_FIELDS,
        **dict.fromkeys(
            (schema.LABEL_SOURCE_COLUMN, *schema.CHARGEBACK_COLUMNS), pa.string()
        ),
    },
    "txn_holdout": _HOLDOUT_FIELDS,
    "export_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "line_bytes": pa.binary(),
    },
    "feature_rows": {
        **_CASE_FIELDS,
        **dict.fromkeys(schema.NUMERIC_FEATURES, pa.float64()),
        **dict.fromkeys(schema.CATEGORY_FEATURES, pa.string()),
    },
    "model_scores": {**_CASE_FIELDS, "model_name": pa.string(), "score": pa.float64()},
    "candidate_rules": {
        "rule_id": pa.int64(),
        "rule_source": pa.string(),
        "conditions": _CONDITIONS_TYPE,
    },
    "tree_nodes": {
        "model_name": pa.string(),
        **dict.fromkeys(("tree_no", "node_no", "left_no", "right_no"), pa.int32()),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "gain": pa.float64(),
        "n_samples": pa.int64(),
        "node_value": pa.float64(),
    },
    "feature_catalog": {
        "feature": pa.string(),
        "feature_no": pa.int32(),
        "feature_kind": pa.string(),
        "display_name": pa.string(),
    },
}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def messages(spark: SparkSession, *rows: dict, name: str = "txn_train") -> DataFrame:
    """Build a DataFrame of raw messages. By default, row ids start at 1 and transaction ids are unique."""
    rows_with_ids = [
        {"row_id": row_id, "transactionid": f"t{row_id}", **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(table(name, rows_with_ids))


def format_timestamp(**offset: float) -> str:
    """Format `START_TIME` plus the given offset as a gateway timestamp."""
    return f"{START_TIME + dt.timedelta(**offset):%Y-%m-%d %H:%M:%S}"


def random_messages(n: int, seed: int, days: range) -> list[dict]:
    """Generate skewed messages: one card, one merchant and one timestamp each cover about a third of the rows."""
    rng = random.Random(seed)

    def sample_skewed_key(prefix: str, n_values: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(n_values)}"

    def maybe_corrupt(text: str) -> str | None:
        variants = [
            text,
            text.upper(),
            f"\u3000{text}\t",
            f" {text}\xa0",
            " N/A",
            "",
            None,
        ]
        return rng.choices(variants, [30, 2, 1, 1, 1, 1, 2])[0]

    rows = []
    for i in range(n):
        is_fraud = rng.random() < 0.15
        day, hour = (
            (days[-8], 0)
            if rng.random() < 1 / 3
            else (rng.choice(days), rng.choice([0, 0, 13]))
        )
        timestamp = format_timestamp(days=day, hours=hour)
        edge_case_timestamps = [
            f"{timestamp}.5+02:00",
            "1969-12-31T23:30:00Z",
            "2024-02-30 10:00:00",
        ]
        amount = rng.choice(
            [
                0,
                -5.25,
                9.99,
                9.99,
                round(rng.uniform(1, 200), 2),
                round(rng.uniform(1, 200), 2),
            ]
        )
        values = {
            **{
                name: rng.choice(["a", "a", "a", "b", f"rare{i}"])
                for name in schema.CATEGORY_FEATURES
            },
            **{
                name: rng.choice(["True", "False", "False", "yes"])
                for name in schema.FLAG_COLUMNS
            },
            **{name: rng.choice(["SE", "SE", "NO", "NA"]) for name in _COUNTRY_COLUMNS},
            "transactionid": rng.choice(
                [f"TX{i}", f"TX{i}", f'T"X,{i}', f"TX{rng.randrange(n)}"]
            ),
            "transactiontype": rng.choice(
                ["auth", "capture", "auth_capture", "refund", "void"]
            ),
            "txntimestamp": timestamp,
            "authtimestamp": rng.choice([timestamp] * 12 + edge_case_timestamps),
            "saltedhash": sample_skewed_key("card", n // 12),
            "merchant": sample_skewed_key("Магазин ", 12 + seed),
            "issuingbank": sample_skewed_key("bank, ", 5 + seed),
            "cardholderdomain": sample_skewed_key("mail.example", 4 + seed),
            "euramount": rng.choice(
                [str(amount + 400 * is_fraud)] * 12 + ["17,80", "1.5d", "inf", "2E1"]
            ),
            "responsecode": rng.choice(["Approved", "RahmenГјberzogen"]),
            "eci": "none",
            "cb_fraudflag": rng.choice(["1", "1.0"] if is_fraud else ["0", "0.0"]),
            "chargeback_reason_code": "4837" if is_fraud else "",
        }
        rows.append(
            {
                "row_id": 3 * i + 1,
                **{name: maybe_corrupt(text) for name, text in values.items()},
            }
        )
    rng.shuffle(rows)
    return rows


PREDICTIVE_FEATURES = ("euramount", "card_txn_1d", "cvvused", "merchant_te")


def random_cases(n: int, seed: int = 5) -> list[dict]:
    """Generate cases with ties, nulls, NaN, a constant and an all-null feature. `PREDICTIVE_FEATURES` signal fraud."""
    rng = random.Random(seed)

    def sample_feature(name: str, shift: int) -> float:
        if name in schema.FLAG_FEATURES:
            return float(rng.random() < 0.3 + 0.4 * shift)
        return round(rng.gauss(2 * shift, 1), 1)

    rows = []
    for i in range(n):
        split_name = "train" if i < 0.6 * n else "val" if i < 0.9 * n else "test"
        is_fraud = int(rng.random() < 0.15)
        numeric_values = {
            name: sample_feature(name, is_fraud * (name in PREDICTIVE_FEATURES))
            for name in schema.NUMERIC_FEATURES
        }
        levels = [
            "a",
            "a",
            "Z",
            "é",
            "it's",
            None,
            "new" if split_name != "train" else "a",
        ]
        rows.append(
            {
                "case_id": 7 * i % n + 100,
                "booked_at": (
                    None
                    if rng.random() < 0.05
                    else START_TIME + dt.timedelta(hours=i // 3)
                ),
                "split_name": split_name,
                "is_fraud": (
                    None if split_name == "test" or rng.random() < 0.04 else is_fraud
                ),
                **{
                    name: rng.choices([value, None, math.nan], [30, 1, 1])[0]
                    for name, value in numeric_values.items()
                },
                "hour_sin": 0.1,
                "hour_cos": None,
                **{name: rng.choice(levels) for name in schema.CATEGORY_FEATURES},
            }
        )
    return rows


def random_scores(cases: list[dict], seed: int = 6) -> list[dict]:
    """Generate scores for an accurate, a coarse, a constant and two single-class models, with invalid and duplicate rows."""
    rng = random.Random(seed)
    rows = []
    for case in cases:
        amount = (
            case["euramount"]
            if case["euramount"] is not None and not math.isnan(case["euramount"])
            else 0
        )
        challenger_score = 1 / (1 + math.exp(3 - 2 * amount - rng.gauss(0, 0.3)))
        scores = {
            "challenger": challenger_score,
            "coarse": round(min(challenger_score + rng.random() / 2, 1), 1),
            "flat": 0.5,
        }
        scores["only_frauds" if case["is_fraud"] else "only_legit"] = round(
            rng.random(), 2
        )
        for name, value in scores.items():
            score = rng.choices([value, None, math.nan, -1.0], [60, 1, 1, 1])[0]
            n_copies = rng.choice([1] * 9 + [0, 3])
            rows += [
                {
                    **{key: case[key] for key in _CASE_FIELDS},
                    "model_name": name,
                    "score": score,
                }
            ] * n_copies
    rng.shuffle(rows)
    return rows


def make_rule(rule_id: int, *conditions: tuple[str, str, float]) -> dict:
    """Build a candidate rule row."""
    return {
        "rule_id": rule_id,
        "rule_source": "desk" if rule_id % 3 else None,
        "conditions": list(conditions),
    }


def random_rules(seed: int = 7) -> list[dict]:
    """Generate random rules plus edge cases: empty, contradictory, redundant, duplicate and unknown-feature rules."""
    rng = random.Random(seed)
    edge_case_rules = [
        make_rule(1),
        make_rule(2, ("euramount", ">", 1.0)),
        make_rule(
            3,
            ("euramount", ">", 0.5),
            ("no such feature", ">", 9.0),
            ("euramount", ">", 1.0),
        ),
        make_rule(4, ("euramount", ">", 1.0)),
        make_rule(5, ("euramount", ">", 1.0), ("euramount", "<=", 0.0)),
        make_rule(6, ("hour_cos", "<=", 5.0)),
        make_rule(7, ("EURAMOUNT", ">", 1e9), ("cvvused", "<=", 0.5)),
    ]

    def sample_condition() -> tuple[str, str, float]:
        return (
            rng.choice((*PREDICTIVE_FEATURES, "amount_ratio")),
            rng.choice([">", ">", "<="]),
            rng.randrange(25) / 10,
        )

    return edge_case_rules + [
        make_rule(rule_id, *[sample_condition() for _ in range(rule_id % 3 + 1)])
        for rule_id in range(10, 50)
    ]


def random_trees(seed: int = 8) -> list[dict]:
    """Generate trees covering non-contiguous node ids, repeated split features on a path, and a root-only tree."""
    rng = random.Random(seed)
    rows = []

    def build_subtree(tree: dict, node_no: int, depth: int) -> int:
        node = {
            **tree,
            "node_no": node_no,
            "left_no": -1,
            "right_no": -1,
            "feature": "",
            "threshold": 0.0,
        }
        node.update(
            missing_left=False,
            gain=0.0,
            n_samples=rng.randint(1, 50),
            node_value=rng.random(),
        )
        if depth and (node_no == 0 or rng.random() < 0.8):
            node.update(
                left_no=3 * node_no + 2,
                right_no=3 * node_no + 1,
                feature=rng.choice(PREDICTIVE_FEATURES),
            )
            node.update(
                threshold=rng.randrange(15) / 10,
                missing_left=rng.random() < 0.5,
                gain=rng.random(),
            )
            node["n_samples"] = build_subtree(
                tree, node["left_no"], depth - 1
            ) + build_subtree(tree, node["right_no"], depth - 1)
        node["node_value"] -= 0.5 * (tree["model_name"] == "boosted")
        rows.append(node)
        return node["n_samples"]

    for model_name in ("boosted", "forest", "surrogate"):
        for tree_no, depth in enumerate((5, 0, 3, 1)):
            build_subtree({"model_name": model_name, "tree_no": tree_no}, 0, depth)
    return rows


def make_catalog_rows() -> list[dict]:
    """Build catalog rows for all features. Only `euramount` has a display name."""
    kinds = {
        **dict.fromkeys(schema.FLAG_FEATURES, "flag"),
        **dict.fromkeys(schema.CATEGORY_FEATURES, "category"),
    }
    return [
        {
            "feature": name,
            "feature_no": feature_no,
            "feature_kind": kinds.get(name, "number"),
            "display_name": "Amount (€)" if name == "euramount" else None,
        }
        for feature_no, name in enumerate(
            (*schema.NUMERIC_FEATURES, *schema.CATEGORY_FEATURES)
        )
    ]


def export_lines(**files: list[bytes | None]) -> list[dict]:
    """Build one row per export file line, numbered from 1. None marks a missing line."""
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_bytes": line}
        for line_id, (name, line_no, line) in enumerate(lines, start=1)
        if line is not None
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case rows for every input table, keyed by table name."""
    cases = random_cases(400)
    full_header = ",".join(schema.MESSAGE_COLUMNS).encode()
    malformed_header = b"\xef\xbb\xbfMerchant,tip,tip,cb_fraudflag"
    return {
        "txn_train": random_messages(600, seed=1, days=range(45)),
        "txn_holdout": random_messages(150, seed=2, days=range(35, 60)),
        "export_lines": export_lines(
            full=[full_header], other=[malformed_header], lost=[None, b"x"]
        ),
        "feature_rows": cases,
        "model_scores": random_scores(cases),
        "candidate_rules": random_rules(),
        "tree_nodes": random_trees(),
        "feature_catalog": make_catalog_rows(),
    }
