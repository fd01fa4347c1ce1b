"""The end-to-end fraud scoring model and its serialisation."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnrisk.functions.sql import literal
from txnrisk.functions.vectors import map_vectors
from txnrisk.models.logistic import LinearModel
from txnrisk.models.scoring import Classifier
from txnrisk.models.stacking import Stack
from txnrisk.models.trees import TreeEnsemble, build_node_table
from txnrisk.operators.calibration import TOLERANCE, CalibrationMap, restore_map
from txnrisk.operators.metrics import ALERT_SCORE
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.schema import TREE_NODES_SCHEMA
from txnrisk.sources.output import OutputFolder


def with_prediction(scored: DataFrame, threshold: float = ALERT_SCORE) -> DataFrame:
    """Add `fraud_prediction`: 1 where fraud_probability is at or above the threshold."""
    return scored.selectExpr(
        "*", f"int(fraud_probability >= {literal(threshold)}) as fraud_prediction"
    )


def load_tree_nodes(folder: OutputFolder) -> DataFrame:
    """Read a saved model's node table, which is empty for linear models."""
    return folder.read_table("trees", TREE_NODES_SCHEMA)


@dataclass(frozen=True)
class FraudModel:
    """A preprocessor, classifier, optional calibration and decision threshold. `notes` holds provenance metadata."""

    preprocessor: Preprocessor
    classifier: Classifier
    calibration: CalibrationMap | None = None
    threshold: float = ALERT_SCORE
    notes: dict = field(default_factory=dict)

    def decide(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Score feature rows, returning `keep_cols`, raw score, fraud_probability, fraud_prediction and threshold."""
        vectors = self.preprocessor.transform(cases, *keep_cols)
        score_pair = map_vectors(
            cases.sparkSession, FraudModel._raw_and_calibrated, col("features"), self
        )
        scored = vectors.withColumn("both", score_pair).selectExpr(
            *keep_cols, "both[0] as score", "both[1] as fraud_probability"
        )
        # Rounding in calibration interpolation can leave a probability just below a threshold it should equal.
        predictions = with_prediction(
            scored, self.threshold - (TOLERANCE if self.calibration else 0)
        )
        return predictions.withColumn("threshold", lit(self.threshold))

    def score(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols` and fraud_probability, applying the model's calibration if it has one."""
        return self.decide(cases, *keep_cols).select(*keep_cols, "fraud_probability")

    def predict(self, cases: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the output of `score` plus fraud_prediction at the model's threshold."""
        return self.decide(cases, *keep_cols).select(
            *keep_cols, "fraud_probability", "fraud_prediction"
        )

    def _raw_and_calibrated(self, vectors: np.ndarray) -> np.ndarray:
        raw_scores = self.classifier.probabilities(vectors)
        return np.column_stack(
            [
                raw_scores,
                self.calibration(raw_scores) if self.calibration else raw_scores,
            ]
        )

    def save(self, folder: OutputFolder) -> None:
        """Write `model.json` and the `trees` node table, without using pickle."""
        trees: dict[str, TreeEnsemble] = {}

        def serialise_classifier(name: str, classifier: Classifier) -> dict:
            if isinstance(classifier, TreeEnsemble):
                trees[name] = classifier
                return {
                    "kind": "trees",
                    "model_name": name,
                    "averaged": classifier.averaged,
                }
            if isinstance(classifier, Stack):
                bases = {
                    base_name: serialise_classifier(base_name, model)
                    for base_name, model in classifier.bases.items()
                }
                return {
                    "kind": "stack",
                    "bases": bases,
                    "meta": asdict(classifier.meta),
                }
            return {"kind": "linear", "model": asdict(classifier)}

        document = {
            "notes": self.notes,
            "threshold": self.threshold,
            "calibration": self.calibration and asdict(self.calibration),
            "preprocessor": self.preprocessor.to_json(),
            "classifier": serialise_classifier(
                self.notes.get("model", "model"), self.classifier
            ),
        }
        with folder.replacing():
            folder.write_table(
                "trees",
                build_node_table(folder.spark, trees, self.preprocessor.slot_names),
            )
            folder.write_json("model.json", document)

    @classmethod
    def load(cls, folder: OutputFolder) -> FraudModel:
        """Load a saved model. It reproduces the original model's scores exactly."""
        folder.require_complete()
        document = folder.read_json("model.json")
        preprocessor = Preprocessor.from_json(document["preprocessor"])

        def deserialise_classifier(spec: dict) -> Classifier:
            if spec["kind"] == "trees":
                nodes = load_tree_nodes(folder).filter(
                    col("model_name") == spec["model_name"]
                )
                return TreeEnsemble.from_table(
                    nodes, preprocessor.slot_names, spec["averaged"]
                )
            if spec["kind"] == "stack":
                bases = {
                    name: deserialise_classifier(base_spec)
                    for name, base_spec in spec["bases"].items()
                }
                return Stack(bases, LinearModel(**spec["meta"]))
            return LinearModel(**spec["model"])

        calibration = document["calibration"] and restore_map(document["calibration"])
        return cls(
            preprocessor,
            deserialise_classifier(document["classifier"]),
            calibration,
            document["threshold"],
            document["notes"],
        )
