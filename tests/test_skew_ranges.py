"""Tests that the Kolmogorov-Smirnov distance stays exact when only a small subset of values is sorted."""

import numpy as np
import pytest

from tests.support import column
from txnrisk.features import skew
from txnrisk.runtime import create_small_df


def test_ks_distance_sorts_only_candidate_ranges(spark, monkeypatch):
    rng = np.random.default_rng(3)
    samples = [
        np.round(rng.normal(mean, 20, 3_000) * rng.choice([-1, 1], 3_000), 5)
        for mean in (1_000, 1_003, 1_020)
    ]
    train_df, *serving_dfs = (
        create_small_df(spark, zip(sample.tolist()), "euramount double")
        for sample in samples
    )
    original_running = skew.running
    sorted_row_counts = []

    def running_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(skew, "running", running_spy)
    actual = column(
        skew.feature_skew(train_df, dict(zip("ab", serving_dfs)), ["euramount"]),
        "distance",
        "split_name",
    )
    train_cdf, *serving_cdfs = (
        np.sort(sample).searchsorted(np.concatenate(samples), "right") / 3_000
        for sample in samples
    )
    assert actual == pytest.approx(
        [np.abs(train_cdf - serving_cdf).max() for serving_cdf in serving_cdfs],
        abs=1e-12,
    )
    assert sorted_row_counts[0] < 4_500


def test_fast_round_matches_builtin_round(spark):
    edge_cases_expr = "array(id / 1e7, id / 7D, id * 1e9 / 7, double('nan'), double('-inf'), 1e308, null)"
    df = spark.range(-3_000, 3_000).selectExpr(f"explode({edge_cases_expr}) as value")
    assert (
        df.filter(f"not ({skew._fast_round('value')} <=> round(value, 6))").count() == 0
    )
