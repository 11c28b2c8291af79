"""A Merkle manifest of a table: one hash for all rows, and for each row the proof that it belongs to it.

The rows of each group (such as a language) form a tree of their own, and the groups' roots form
one more tree. Up to ``FAN`` neighbours at a time are hashed into their parent. Rows are dealt to
aligned blocks; a block keeps each of its levels as one string of hex digests, so that parents are
hashes of fixed-width pieces of it, and the siblings of a node are the pieces beside its own. The
roots of the blocks are the leaves of the next, much smaller round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.rows import column, sent, settle

#: nodes that are hashed together, and levels that a block spans
FAN, LEVELS = 2, 8
BLOCK = FAN ** LEVELS
#: characters of a hex digest
DIGEST = 64


def record_hash(*fields: Column) -> Column:
    """Hash of a record: each field as its length in UTF-8 bytes, a colon and its value, or ``-`` for a null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_hash(siblings: Column) -> Column:
    """One hash for all siblings, from the leaf's own level upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, counted from 0, and the ``size`` of the tree.

    Range partitions are sorted one by one, and their totals say where each of them starts.
    """
    keys = ["tree", *order, "copy"]
    nodes = settle(nodes.withColumn("copy", F.monotonically_increasing_id()))
    ranges = settle(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
                    .withColumn("spot", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = settle(ranges.groupBy("tree", "part").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
                    .select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")))
    return ranges.join(sent(starts), ["tree", "part"]).withColumn("place", F.col("spot") + F.col("shift"))


def _parents(level: Column) -> Column:
    width = FAN * DIGEST
    last = F.floor((F.length(level) - 1) / width).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(level.substr(i * width + 1, F.lit(width)), 256)), "")


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of their roots and so on, until every tree is one block."""
    rounds, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while not rounds or largest > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "node", "record")))
        height = sum((F.col("size") > FAN ** n).cast("int") for n in range(LEVELS))
        up = F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height), F.array(F.array_join("members.node", "")),
                         lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
        blocks = settle(nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
                        .withColumn("levels", up))
        rounds.append(blocks)
        nodes = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                              F.element_at("levels", -1).alias("node"), F.struct("tree").alias("record"))
        largest = -(-largest // BLOCK)
    return rounds


def _beside(levels: Column, place: Column) -> Column:
    """For each level below the last, the digests to the left and right of the node's way up that share its parent."""
    def level_siblings(level: Column, height: Column) -> Column:
        at = F.floor(place % BLOCK / F.pow(F.lit(FAN), height)).cast("int")
        first = at - at % FAN
        return F.struct(level.substr(first * DIGEST + 1, (at - first) * DIGEST).alias("left"),
                        level.substr((at + 1) * DIGEST + 1, (first + FAN - 1 - at) * DIGEST).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), level_siblings)


def _unfolded(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its siblings up to the root; ``tops`` has what lies above each ``tree``."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        below = (blocks.join(above, ["tree", "block"])
                 .select("tree", "levels", "siblings", "subroot", "root", F.explode("members").alias("member")))
        above = below.select("tree", F.col("member.place").alias("block"), F.col("member.node").alias("node"), "member.record",
                             F.concat(_beside(F.col("levels"), F.col("member.place")), "siblings").alias("siblings"), "subroot", "root")
        if blocks is not rounds[0]:
            above = above.drop("node", "record")
    return above


def manifest(records: DataFrame, fields: Sequence[str], id: str = "doc_id", group: str = "lang", carried: Sequence[str] = ()) -> DataFrame:
    """Each record's ``leaf``, ``siblings``, the ``subroot`` of its group and the ``root`` of all records.

    The leaf is the hash of ``fields``. Leaves are ordered by ``id`` within ``group``, and groups by
    the bytes of their name; nulls come first in both. Records of one id are ordered by their leaves,
    so repeated rows each have a place and the root doesn't depend on how rows are stored.
    ``siblings`` has a ``left`` and a ``right`` string for each level up to the root; ``folded`` leads
    from there to the root. The result also has ``id`` and the columns ``carried`` (of types that can
    be sorted) in the struct ``record``; other columns take no part. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), column(records, group).cast("string")), F.lit(""))
    record = F.struct(*[column(records, c).alias(c) for c in [id, *carried]])
    leaves = _placed(records.select(tree.alias("tree"), column(records, id).alias("id"), record.alias("record"),
                                    record_hash(*[column(records, f) for f in fields]).alias("node")), ["id", "node"])
    trees = _rounds(leaves)
    subroot = F.element_at("levels", -1)
    crown = _rounds(_placed(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), subroot.alias("node"),
                                             F.struct("tree").alias("record")), ["id"]))
    none = F.array().cast("array<struct<left: string, right: string>>")
    top = crown[-1].select("tree", none.alias("siblings"), F.lit(None).cast("string").alias("subroot"), subroot.alias("root"))
    tops = _unfolded(crown, top).select("record.tree", "siblings", F.col("node").alias("subroot"), "root")
    return _unfolded(trees, settle(tops)).select("record", F.col("node").alias("leaf"), "siblings", "subroot", "root")
