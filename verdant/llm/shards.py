"""Put records into shards of equal size through a fixed number of virtual slots.

A record's slot is a hash of its key and never changes. A small table says which shard each slot
belongs to. It is stored under growing version numbers; balancing edits it, moving as few slots as
it can, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.rows import column, settle

SLOTS = 4096
SHARDS = 8


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record with these keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def balance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The map ``(virtual_slot, shard)`` that evens out ``sizes`` (``virtual_slot``, ``bytes``).

    Slots stay in their shard of the ``current`` map while it holds no more than its share. The
    others, largest first, each go to the shard that is smallest at that point.
    """
    slots = sizes.select("virtual_slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    if current is None:
        slots = slots.withColumn("old", F.lit(None).cast("int"))
    else:
        slots = slots.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
    share = (slots.agg(F.sum("bytes")).first()[0] or 0) / shards
    filled = F.sum("bytes").over(Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot"))
    stays = F.col("old").isNotNull() & (F.col("old") < shards) & (F.col("filled") <= share)
    slots = slots.withColumn("filled", filled).withColumn("stays", F.coalesce(stays, F.lit(False)))
    # the table has as many rows as there are slots, however large the data; one array holds it
    order = F.struct((~F.col("stays")).alias("later"), (-F.col("bytes")).alias("less"), "virtual_slot", "old")
    deal = F.aggregate(
        F.sort_array(F.collect_list(order)),
        F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("load"), F.array().cast("array<int>").alias("shard")),
        _placed,
        lambda done: done["shard"])
    dealt = slots.agg(F.sort_array(F.collect_list(order)).alias("slots"), deal.alias("shards"))
    return dealt.select(F.explode(F.arrays_zip("slots", "shards")).alias("s")).select(
        F.col("s.slots.virtual_slot").alias("virtual_slot"), F.col("s.shards").alias("shard"))


def _placed(done: Column, slot: Column) -> Column:
    """Add a slot to its old shard if it stays, else to the one with the smallest load."""
    least = (F.array_position(done["load"], F.array_min(done["load"])) - 1).cast("int")
    to = F.when(slot["later"], least).otherwise(slot["old"])
    return F.struct(F.transform(done["load"], lambda size, i: F.when(i == to, size - slot["less"]).otherwise(size)).alias("load"),
                    F.concat(done["shard"], F.array(to)).alias("shard"))


def save_map(shard_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store a map under a new version number; fails if that version exists."""
    shard_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return load_map(shard_map.sparkSession, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored version of a map."""
    return spark.read.parquet(f"{path}/version={version}")


def place(records: DataFrame, shard_map: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``slot``, the record's place in its shard, counted from 0.

    Columns of these names are replaced. Null keys have a slot as any other key. Records are
    numbered within their virtual slot, after the records of the shard's earlier slots, so that no
    task handles a whole shard.
    """
    records = records.withColumn("virtual_slot", slot_of(*[column(records, k) for k in keys], slots=slots))
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("_n")).join(shard_map, "virtual_slot")
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("_n")
    starts = counts.select("virtual_slot", "shard", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*keys)) - 1
    return (records.drop("shard", "slot").withColumn("_within", within).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("_before") + F.col("_within")).cast("long")).drop("_before", "_within"))


def shard_report(spark, folder: str) -> DataFrame:
    """Each document's size, checksum, shard and place in its shard, with shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    records = settle(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                      F.crc32(text).alias("text_crc32")))
    sizes = records.groupBy(slot_of(F.col("doc_id")).alias("virtual_slot")).agg(F.sum("size").alias("bytes"))
    out = place(records, settle(balance(sizes, SHARDS)), ["doc_id"])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
