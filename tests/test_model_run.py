"""Tests for the end-to-end pipeline (CSV files to predictions) and the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.csv
import pytest
from tests.support import read_csv_rows, collect_records, values
from txnrisk import cli
from txnrisk.schema import CHARGEBACK_COLUMNS, MESSAGE_COLUMNS


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_passes_business_settings_to_jobs(spark, command, awkward_data, tmp_path):
    command(
        "job",
        "recall_thresholds",
        "--data",
        awkward_data,
        "--out",
        tmp_path,
        "--recall-targets",
        0.8,
        0.9,
    )
    assert set(
        values(read_csv_rows(tmp_path / "reports" / "recall_summary"), "target_recall")
    ) == {"0.8", "0.9"}
    command(
        "job",
        "mine_fraud_rules",
        "--data",
        awkward_data,
        "--out",
        tmp_path,
        "--rule-depths",
        1,
    )
    assert set(
        values(
            collect_records(spark.read.parquet(str(tmp_path / "result"))),
            "n_conditions",
        )
    ) == {1}


def test_cli_parses_flags_into_run_options(command, monkeypatch):
    calls = []
    monkeypatch.setattr(
        cli.model_run, "run_model", lambda *args: calls.append(args[-1])
    )
    flags = (
        "--single-line-csv",
        "--calibration",
        "sigmoid",
        "--missed-fraud-cost",
        7,
        "--min-leaf-rows",
        9,
    )
    command("run", "--train", "a", "--holdout", "b", "--out", "c", *flags)
    (options,) = calls
    assert (options.multi_line, options.calibration) == (False, "sigmoid")
    assert (options.policy.missed_fraud_cost, options.rules.min_leaf_rows) == (7, 9)


def test_every_job_has_docstring():
    assert [name for name, job in cli.discover_jobs().items() if not job.__doc__] == []
