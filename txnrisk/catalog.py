"""Catalog of model input features and their display names."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from txnrisk.runtime import collect_bounded
from txnrisk.schema import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    VELOCITY_DAYS,
)

MAX_FEATURES = 10_000

# Display names for features whose column names are hard to read in a rule.
DEFAULT_DISPLAY_NAMES = {
    "euramount": "Amount in Euros",
    "euramount_capped": "Amount in Euros, Capped",
    "log_euramount": "Logarithm of Amount",
    **{f"card_txn_{days}d": f"Card's {days}-Day Payments" for days in VELOCITY_DAYS},
    "dayofweek": "Weekday from Monday",
    "cvvused": "Card Code Entered",
    "initialrecurring": "First of a Series",
    "threedsused": "Holder Authenticated",
    "cardholder_disposabledomain_boolean": "Temporary E-Mail Address",
    "card_merchant_first": "Card New to Merchant",
    "merchant_te": "Merchant's Fraud Rate",
    "issuingbank_te": "Bank's Fraud Rate",
}


@dataclass(frozen=True)
class FeatureCatalog:
    """Model features in input order. `flags` is the binary (0/1) subset of `numbers`."""

    numbers: tuple[str, ...] = NUMERIC_FEATURES
    categories: tuple[str, ...] = CATEGORY_FEATURES
    flags: tuple[str, ...] = FLAG_FEATURES
    display_names: Mapping[str, str] = field(default_factory=DEFAULT_DISPLAY_NAMES.copy)

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureCatalog:
        """Build a catalog from a DataFrame with columns feature, feature_no, feature_kind and display_name."""
        rows = sorted(
            collect_bounded(df, MAX_FEATURES, "features"),
            key=lambda row: row.feature_no,
        )
        return cls(
            numbers=tuple(
                row.feature for row in rows if row.feature_kind != "category"
            ),
            categories=tuple(
                row.feature for row in rows if row.feature_kind == "category"
            ),
            flags=tuple(row.feature for row in rows if row.feature_kind == "flag"),
            display_names={
                row.feature: row.display_name
                for row in rows
                if row.display_name is not None
            },
        )

    def limited_to(self, columns: Collection[str]) -> FeatureCatalog:
        """Return a copy with the numeric and categorical features restricted to `columns`."""
        return replace(
            self,
            numbers=tuple(name for name in self.numbers if name in columns),
            categories=tuple(name for name in self.categories if name in columns),
        )

    def label(self, feature: str) -> str:
        """Return the feature's display name, falling back to its title-cased column name."""
        return self.display_names.get(feature, feature.replace("_", " ").title())
