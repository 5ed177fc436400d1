"""Connected components of documents linked through shared attribute values.

Documents and attribute values form a bipartite graph: an edge joins a
document to each key it carries.  Labels start as the document id and the
smallest label is propagated document -> key -> document until nothing
changes, so no pairs of documents are ever formed, however many documents
share one key.  Each round is checkpointed to the session's checkpoint folder
to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_dir


def connected_components(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """``(node, component)`` for every node with an edge; component is the smallest node id in it."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.select(F.col(node).alias("node"), F.col(link).alias("link")).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.min("node").alias("label")).checkpoint()
    while True:
        link_labels = edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("label"))
        proposed = edges.join(link_labels, "link").groupBy("node").agg(F.min("label").alias("label"))
        updated = (
            labels.alias("cur")
            .join(proposed.alias("new"), "node")
            .select("node", F.least(F.col("cur.label"), F.col("new.label")).alias("label"), (F.col("new.label") < F.col("cur.label")).alias("moved"))
            .checkpoint()
        )
        moved = updated.where("moved").limit(1).count()
        labels = updated.select("node", "label")
        if moved == 0:
            break
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
