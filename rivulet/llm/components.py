"""Connected components of an edge table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each end of ``edges`` (two columns of longs).

    The component is the smallest node that can be reached. Each step takes the smallest label
    among a node's neighbours and then jumps to that label's own label, so long chains settle
    in a few steps. Labels are written to the shared folder after each step.
    """
    a, b = edges.columns
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = written(both.union(both.select("other", "node")).distinct(), "edges")
    labels = written(
        both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "labels",
    )
    while True:
        heard = both.join(labels.select(F.col("node").alias("other"), "component"), "other")
        lower = (
            heard.select("node", "component").union(labels).groupBy("node").agg(F.min("component").alias("component"))
        )
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        new = written(
            lower.join(jumps, "component").select("node", F.least("component", "root").alias("component")), "labels"
        )
        changed = new.join(labels, ["node", "component"], "left_anti").limit(1).count()
        labels = new
        if not changed:
            return labels
