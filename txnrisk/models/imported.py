"""Externally trained tree models that use raw numeric features, without imputation or scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.functions.vectors import assemble_vector
from txnrisk.models.saved import with_prediction
from txnrisk.models.scoring import score
from txnrisk.models.trees import TreeEnsemble
from txnrisk.schema import NUMERIC_FEATURES

BOOSTED = "boosted"
FOREST = "forest"


@dataclass(frozen=True)
class ImportedModel:
    """A tree ensemble and its input feature columns, in vector order."""

    trees: TreeEnsemble
    features: Sequence[str]

    @classmethod
    def load(
        cls,
        nodes: DataFrame,
        model_name: str,
        available_features: Sequence[str] = NUMERIC_FEATURES,
    ) -> ImportedModel:
        """Load the named model from a node table. Raise ValueError if it requires an unavailable feature."""
        features = [name for name in NUMERIC_FEATURES if name in available_features]
        model_nodes = nodes.filter(col("model_name") == model_name)
        return cls(
            TreeEnsemble.from_table(
                model_nodes, features, averaged=model_name != BOOSTED
            ),
            features,
        )

    def vectors(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols` and the assembled input vector, `features`."""
        return cases.select(
            *keep_cols, assemble_vector(self.features).alias("features")
        )

    def predict(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols`, fraud_probability, and fraud_prediction at a threshold of 0.5."""
        scores = score(self.vectors(cases, *keep_cols), {"model": self.trees})
        return with_prediction(
            scores.selectExpr(*keep_cols, "score as fraud_probability")
        )
