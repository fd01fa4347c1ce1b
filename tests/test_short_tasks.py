"""Tests for Python worker behaviour between the many short tasks of gradient boosting."""

import gc
from dataclasses import replace
from txnrisk.runtime import freeze_worker_gc


def test_freeze_worker_gc_is_noop_on_driver():
    n_frozen = gc.get_freeze_count()
    freeze_worker_gc()
    assert gc.get_freeze_count() == n_frozen
