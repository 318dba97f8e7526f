"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroledger.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    Every node moves to its smallest neighbour if that is smaller than itself;
    links between moved nodes are followed until none is left.  With node ids
    that are hashes, each step leaves a fraction of the nodes, so the number of
    steps grows with the logarithm of the longest chain.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        moves.append(stored(step, "component-step"))
        to = moves[-1]
        edges = stored(
            edges.join(to.withColumnsRenamed({"node": "a", "to": "a2"}), "a")
            .join(to.withColumnsRenamed({"node": "b", "to": "b2"}), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "links",
        )
    if not moves:
        return edges.selectExpr("a as node", "b as component")
    later = None
    for step in reversed(moves):
        if later is not None:
            ends = later.withColumnsRenamed({"node": "to", "component": "end"})
            step = step.join(ends, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        later = stored(step.withColumnRenamed("to", "component"), "component-labels")
    return later
