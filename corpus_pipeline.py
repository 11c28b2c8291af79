"""Prepare the documents of a corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables it needs besides the
documents, and returns a DataFrame. ``run`` writes every stage's result to the shared checkpoint
folder, and the next stage reads it from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import bpe, leaks, near_copies, repeats, toxicity
from verdant.llm.rows import column, fresh, numbered
from verdant.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, taught by the table ``labels``, does not reject."""
    model = toxicity.fit(docs, toxicity.for_learning(spark.read.parquet(f"{folder}/labels.parquet")))
    score = fresh(docs, "score")
    return toxicity.score(docs, model, into=score).where(~model.rejects(F.col(score))).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    grouped = near_copies.near_copies(docs)
    return grouped.where("kept").select(*[column(grouped, c) for c in docs.columns])


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long passages that occur more than once; other texts stay as they are."""
    out = repeats.remove_repeats(docs)
    out = out.withColumn("text", F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("repeats.n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.select(*[column(out, c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no text of the table ``benchmark``; texts under five words are ordinary phrases and don't count."""
    row = fresh(docs, "row")
    rows = numbered(docs, row)
    found = leaks.find_leaks(rows.select(row, "text"), spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
    return rows.join(found.select(F.col(f"document.{row}").alias(row)).distinct(), row, "left_anti").drop(row)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
