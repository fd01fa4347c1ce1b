"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for edges (doc_id, other_id), where `component_id` is the smallest reachable id.

    The root (smallest id) of each component is omitted from the output. Edges point to the smaller id. Each
    iteration connects a node's other parents to its smallest parent and then applies pointer jumping, until every
    component is a star. No component is ever collected on a single machine.
    """
    edges_df = pairs_df.selectExpr(
        "greatest(doc_id, other_id) as child", "least(doc_id, other_id) as parent"
    )
    edges_df = materialize(edges_df.filter("child != parent"))
    changed = not edges_df.isEmpty()
    while changed:
        # Materialize so that adaptive query execution can split skewed joins on high-degree nodes.
        min_parent_df = materialize(
            edges_df.groupBy("child").agg(F.min("parent").alias("lowest"))
        )
        reparented_df = edges_df.join(min_parent_df, "child").selectExpr(
            "if(parent = lowest, child, parent) as child",
            "lowest as parent",
            "parent != lowest as moved",
        )
        shortcut_df = reparented_df.join(
            min_parent_df.toDF("parent", "grandparent"), "parent", "left"
        ).selectExpr(
            "child",
            "coalesce(grandparent, parent) as parent",
            "moved or grandparent is not null as moved",
        )
        edges_df = materialize(
            shortcut_df.groupBy("child", "parent").agg(F.max("moved").alias("moved"))
        )
        changed = edges_df.filter("moved").count() > 0
    return edges_df.selectExpr("child as doc_id", "parent as component_id")
