"""Connected components of a graph of any size by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.rows import settle


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``); a component shares one root.

    Each step moves every node to its neighbour with the smallest salted hash and contracts the
    edges, so the number of steps grows with the logarithm of the longest path.
    """
    moves: list[DataFrame] = []
    rest = edges.where("a != b")
    while True:
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), c).alias("h"), F.col(c).alias("to"))
        move = settle(both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a"))).to.alias("b")))
        if move.isEmpty():
            break
        moves.append(move)
        left, right = move.toDF("a", "x"), move.toDF("b", "y")
        rest = settle(rest.join(left, "a").join(right, "b").where("x != y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if rest.isEmpty():
            break
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    out = moves[0].toDF("node", "root")
    for move in moves[1:]:
        step = move.toDF("root", "next")
        out = out.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return settle(out)
