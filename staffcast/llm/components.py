"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.streams import stored


def _nearest(pairs: DataFrame, many: int) -> DataFrame:
    """Each pair (node, other) with the node's smallest neighbour, itself included.

    Nodes with over ``many`` neighbours are sent to all tasks with their
    smallest one, so their pairs stay where they are.
    """
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"), F.count("*").alias("size"))
    hubs = F.broadcast(least.where(F.col("size") > many).select("node", F.col("least").alias("hub_least")))
    marked = pairs.join(hubs, "node", "left")
    others = marked.where("hub_least IS NULL").select("node", "other").join(least.where(F.col("size") <= many).select("node", "least"), "node")
    return marked.where("hub_least IS NOT NULL").select("node", "other", F.col("hub_least").alias("least")).unionByName(others)


def components(edges: DataFrame, source: str = "a", target: str = "b", hubs: int = 10_000) -> DataFrame:
    """Label every node of an undirected edge list with its component.

    Alternates two contractions until nothing changes: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Rounds
    grow with the logarithm of the component's size, the edge list never grows
    beyond its first length, and each round is kept in shared storage. No task
    gathers the neighbours of a node that has many: of such nodes there can't be
    more than twice ``hubs``, and they are sent to all tasks.

    Returns ``node`` and ``component``, the smallest node reachable; nodes
    without edges, self-loops and null ends are left out. Repeated edges count
    once.
    """
    a, b = F.col(source), F.col(target)
    current = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "edges"
    )
    many = max(current.count() // hubs, 100)
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _nearest(both, many).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        large = large.where("node != other").distinct()
        small = _nearest(large, many).where("other != least").select(
            F.greatest("other", "least").alias("node"), F.least("other", "least").alias("other")
        )
        tops = large.groupBy("node").agg(F.min("other").alias("other"))
        current = stored(small.unionByName(tops).distinct(), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(roots)
