"""Find texts of a test set inside the documents of a corpus.

Texts are compared as sets of five-word shingles. What counts is containment: the share of a test
item's shingles that a document holds, however long the document is. Every item is represented by
its smallest shingle hashes, a MinHash sample of that set alone. Items are partitioned by size, and
the partition decides how large the sample is and how much of it a document must hold to become a
candidate. The candidates are then checked on all shingles of the items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.rows import column, fresh, numbered, sent, settle

SHINGLE = 5
CONTAINMENT = 0.75
#: items of up to twice this many shingles have a sample of this size, each next size class one more half
SAMPLE = 32


def _words(texts: DataFrame) -> DataFrame:
    """``(row, words)``: the lower-case words of each text; an empty text has one empty word."""
    return texts.select("row", F.split(F.btrim(F.lower("text"), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+").alias("words"))


def _shingles(texts: DataFrame, length: int = SHINGLE) -> DataFrame:
    """``(row, shingle)``: a hash for each ``length`` consecutive lower-case words; shorter texts give null."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    at = _words(texts).select("row", "words", F.explode_outer(starts).alias("at"))
    return at.select("row", F.when(F.col("at").isNotNull(), F.xxhash64(
        *[F.get("words", F.col("at") + k) for k in range(length)])).alias("shingle"))


def _phrases(items: DataFrame, shortest: int) -> DataFrame:
    """``(row, shingle, length)``: one hash of all words for each item of ``shortest`` up to four words."""
    brief = _words(items).withColumn("length", F.size("words")).where(
        F.col("length").between(shortest, SHINGLE - 1) & (F.get("words", F.lit(0)) != ""))
    # words that are missing at the end are null and leave the hash as it is
    return brief.select("row", F.xxhash64(*[F.get("words", F.lit(k)) for k in range(SHINGLE)]).alias("shingle"), "length")


def find_leaks(documents: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text",
               containment: float = CONTAINMENT, shortest: int = SHINGLE) -> DataFrame:
    """Pairs ``(document, item, containment)`` of rows in which the document holds the test item.

    ``document`` and ``item`` are structs of the other columns of both tables. Case and white space
    do not matter. Items with fewer than five words cannot be told from ordinary phrases; those of
    ``shortest`` words or more are reported where a document holds all their words in a row. Null
    and empty texts are never reported. Repeated rows are reported one by one.
    """
    docs, tests = fresh(documents, "row"), fresh(items, "row")
    left, right = numbered(documents, docs), numbered(items, tests)
    texts = left.select(column(left, docs).alias("row"), column(left, text).alias("text"))
    asked = right.select(column(right, tests).alias("row"), column(right, item_text).alias("text"))
    wanted, lengths = _shingles(asked).where("shingle IS NOT NULL").distinct(), [SHINGLE]
    if shortest < SHINGLE:
        phrases = settle(_phrases(asked, shortest))
        wanted = wanted.unionByName(phrases.drop("length"))
        lengths += sorted(r[0] for r in phrases.select("length").distinct().collect())
    wanted = settle(wanted.withColumnRenamed("row", "item"))

    def cut(rows: DataFrame) -> DataFrame:
        """Shingles of documents, in all lengths that items have."""
        return reduce(DataFrame.unionByName, [_shingles(rows, length) for length in lengths])

    sizes = wanted.groupBy("item").agg(F.count("*").alias("n"))
    # size classes double; a larger item needs a larger sample for the same certainty
    sample = F.lit(SAMPLE) + SAMPLE / 2 * F.greatest(F.lit(0), F.floor(F.log2(F.col("n") / F.lit(SAMPLE))))
    ranked = wanted.join(sizes, "item").withColumn("size", F.least(F.col("n").cast("double"), sample)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy("shingle")))
    spread: Column = F.when(F.col("size") < F.col("n"), 3 * F.sqrt(F.col("size") * containment * (1 - containment)))
    sketch = settle(ranked.where(F.col("rank") <= F.col("size")).select(
        "item", "shingle", (F.col("size") * containment - F.coalesce(spread, F.lit(0))).alias("need")))
    candidates = settle(cut(texts).join(sent(sketch), "shingle").groupBy("row", "item", "need")
                        .agg(F.countDistinct("shingle").alias("hits")).where("hits >= need").select("row", "item"))
    held = texts.join(sent(candidates.select("row").distinct()), "row", "left_semi")
    found = (cut(held).join(sent(wanted), "shingle").groupBy("row", "item").agg(F.countDistinct("shingle").alias("hits"))
             .join(sizes, "item").where(F.col("hits") >= containment * F.col("n"))
             .join(candidates, ["row", "item"], "left_semi"))
    found = settle(found.select("row", "item", (F.col("hits") / F.col("n")).alias("containment")))
    pack = lambda df, drop: F.struct(*[column(df, c) for c in df.columns if c not in drop])
    return (found.join(sent(found.select("row").distinct()).join(
        left.select(column(left, docs).alias("row"), pack(left, {docs, text}).alias("document")), "row"), "row")
        .join(right.select(column(right, tests).alias("item"), pack(right, {tests, item_text}).alias("test")), "item")
        .select("document", F.col("test").alias("item"), "containment"))


def leak_report(spark, folder: str) -> DataFrame:
    """Documents that hold a text of ``benchmark``, however short, with the item and the share of it that they hold."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                       spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"), shortest=1)
    return found.select("document.doc_id", "item.item_id", "containment")
