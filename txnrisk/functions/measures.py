"""Mergeable aggregates that support partial aggregation, built as Spark SQL expressions.

Merging partial results allows a group too large for one task to be processed in slices, and a stored summary to
be updated incrementally. `over` is a window clause, or empty for use in `groupBy().agg()`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol


class Aggregate(Protocol):
    """An aggregate whose partial results can be merged."""

    def of_rows(self, over: str = "") -> str:
        """Return SQL that aggregates the input rows."""

    def of_parts(self, partial: str, over: str = "") -> str:
        """Return SQL that aggregates a column of partial results."""

    def merge(self, left: str, right: str) -> str:
        """Return SQL that merges two partial results, either of which may be null."""


@dataclass(frozen=True)
class Sum:
    """Sum of an expression, or 0 if there are no non-null values."""

    value: str

    def of_rows(self, over: str = "") -> str:
        return self.of_parts(self.value, over)

    def of_parts(self, partial: str, over: str = "") -> str:
        return f"coalesce(sum({partial}) {over}, 0)"

    def merge(self, left: str, right: str) -> str:
        return f"coalesce({left}, 0) + coalesce({right}, 0)"


ROW_COUNT = Sum("1")


@dataclass(frozen=True)
class Max:
    """Maximum of an expression, or null if there are no non-null values."""

    value: str

    def of_rows(self, over: str = "") -> str:
        return self.of_parts(self.value, over)

    def of_parts(self, partial: str, over: str = "") -> str:
        return f"max({partial}) {over}"

    def merge(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"


@dataclass(frozen=True)
class SummaryStats:
    """Count, sum, sum of squared deviations from the mean (M2), minimum and maximum of an expression, as a struct.

    M2 is stored instead of a raw sum of squares, which would lose precision when large values differ only slightly.
    """

    value: str

    TYPE = "struct<n: bigint, total: double, m2: double, lo: double, hi: double>"

    def of_rows(self, over: str = "") -> str:
        n, total, variance, lo, hi = (
            f"{function}({self.value}) {over}"
            for function in ("count", "sum", "var_pop", "min", "max")
        )
        return self._struct(n, total, f"{variance} * {n}", lo, hi)

    def of_parts(self, partial: str, over: str = "") -> str:
        n = f"sum({partial}.n) {over}"
        total = f"sum({partial}.total) {over}"
        mean = self.mean(partial)
        # Compute the count-weighted between-group sum of squares with Spark's numerically stable covariance.
        between_m2 = (
            f"count({mean}) {over} * (covar_pop({partial}.total, {mean}) {over}"
            f" - try_divide({total}, {n}) * covar_pop({partial}.n, {mean}) {over})"
        )
        m2 = f"sum({partial}.m2) {over} + greatest({between_m2}, 0D)"
        return self._struct(
            n, total, m2, f"min({partial}.lo) {over}", f"max({partial}.hi) {over}"
        )

    def merge(self, left: str, right: str) -> str:
        n, total, within_m2 = (
            f"coalesce({left}.{name}, 0) + coalesce({right}.{name}, 0)"
            for name in ("n", "total", "m2")
        )
        mean_diff = f"{self.mean(left)} - {self.mean(right)}"
        between_m2 = f"try_divide(pow({mean_diff}, 2) * {left}.n * {right}.n, {n})"
        lo = f"least({left}.lo, {right}.lo)"
        hi = f"greatest({left}.hi, {right}.hi)"
        return self._struct(
            n, total, f"{within_m2} + coalesce({between_m2}, 0D)", lo, hi
        )

    @staticmethod
    def mean(stats: str) -> str:
        """Return SQL for the mean, which is null if there are no values."""
        return f"try_divide({stats}.total, {stats}.n)"

    @staticmethod
    def std(stats: str) -> str:
        """Return SQL for the sample standard deviation, which is 0 with fewer than two distinct values."""
        return f"if({stats}.lo < {stats}.hi, sqrt(try_divide({stats}.m2, {stats}.n - 1)), 0D)"

    @staticmethod
    def ratio(stats: str) -> str:
        """Return SQL for the max/min ratio, which is 1 if there are no values or the minimum is 0."""
        return f"coalesce(try_divide({stats}.hi, {stats}.lo), 1D)"

    @staticmethod
    def _struct(n: str, total: str, m2: str, lo: str, hi: str) -> str:
        return (
            f"named_struct('n', coalesce({n}, 0L), 'total', coalesce({total}, 0D), "
            f"'m2', coalesce({m2}, 0D), 'lo', {lo}, 'hi', {hi})"
        )


@dataclass(frozen=True)
class MergedAggregate:
    """Adapter that applies an aggregate to rows whose `column` already holds its partial results."""

    measure: Aggregate
    column: str

    def of_rows(self, over: str = "") -> str:
        return self.of_parts(self.column, over)

    def of_parts(self, partial: str, over: str = "") -> str:
        return self.measure.of_parts(partial, over)

    def merge(self, left: str, right: str) -> str:
        return self.measure.merge(left, right)
