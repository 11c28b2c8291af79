"""Remove long word sequences that occur more than once in a corpus.

The corpus is read as a sparse de Bruijn graph. Of every window of words, the k-mer with the
smallest hash becomes a node, so equal windows always share their node. Windows in a row that
share a node form one edge: the whole run of words around that node. Spark counts nodes and
edges; an edge that occurs twice settles all windows of its run at once. Only where a repeated
node has differing edges (where copies begin, end or were edited) are the windows themselves
hashed, from the source coordinates of one example of each edge, and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm import words as W
from verdant.llm.rows import column, fresh, numbered, sent, settle

WINDOW = 35
NODE = 8
_PLACE = np.uint64((1 << 28) - 1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x = np.minimum(x[:-step], x[step:])
        span += step
    return x


def _edges(batch: pa.RecordBatch, window: int, node: int) -> Iterator[pa.RecordBatch]:
    rows = batch.column(0).to_numpy()
    for w in W.chunks(batch.column(1)):
        n = len(w.hashes)
        if n < window:
            continue
        prefix = w.prefix()
        at = np.arange(n - node + 1)
        kmers = W.runs(prefix, at, at + node)
        # ties go to the leftmost k-mer of a window, so equal windows agree on the node
        least = _sliding_min((kmers & ~_PLACE) | at.astype(np.uint64), window - node + 1) & _PLACE
        text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
        inside = np.flatnonzero(text[:n - window + 1] == text[window - 1:])
        if not len(inside):
            continue
        place = least[inside].astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=-1))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        place, text = place[new], text[first]
        run = W.runs(prefix, first, last + window)
        run = W.mix(run ^ W.mix(((place - first) << 32 | (last - first) + 1).astype(np.uint64)))
        begin = w.bounds[text]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kmers[place].view(np.int64)), pa.array(run.view(np.int64)), pa.array(rows[w.first + text]),
             pa.array((first - begin).astype(np.int32)), pa.array((last - begin).astype(np.int32))],
            names=["node", "edge", "row", "first", "last"])


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Hash the windows that the examples of a text cover."""
    rows, examples = batch.column(0).to_numpy(), batch.column(2)
    offsets = examples.offsets.to_numpy()
    flat = examples.values
    first, last = (flat.field(k).to_numpy() for k in ("first", "last"))
    single = flat.field("single").to_numpy(zero_copy_only=False)
    for w in W.chunks(batch.column(1)):
        prefix, texts = w.prefix(), len(w.bounds) - 1
        mine = slice(offsets[w.first], offsets[w.first + texts])
        text = np.repeat(np.arange(texts), np.diff(offsets[w.first:w.first + texts + 1]))
        size = (last[mine] - first[mine] + 1).astype(np.int64)
        start = np.repeat(first[mine], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        text = np.repeat(text, size)
        at = w.bounds[text] + start
        yield pa.RecordBatch.from_arrays(
            [pa.array(W.runs(prefix, at, at + window).view(np.int64)), pa.array(rows[w.first + text]),
             pa.array(start.astype(np.int32)), pa.array(np.repeat(single[mine], size))],
            names=["words", "row", "first", "single"])


def repeated_spans(texts: DataFrame, window: int = WINDOW, node: int = NODE) -> DataFrame:
    """Spans ``(row, first, end)`` of words that some repeated window covers.

    ``texts`` has columns ``row`` (unique) and ``text``. Spans may overlap.
    """
    edges = texts.mapInArrow(lambda it: (out for b in it for out in _edges(b, window, node)),
                             "node long, edge long, row long, first int, last int")
    again = (edges.groupBy("node").agg(F.count("*").alias("n"), F.min("edge").alias("lo"), F.max("edge").alias("hi"))
             .where("n > 1").select("node", (F.col("lo") != F.col("hi")).alias("branching")))
    edges = settle(edges.join(again, "node"))
    # a node with a single edge is the inside of a path: all its windows repeat
    whole = edges.where("NOT branching")
    forks = edges.where("branching")
    kinds = settle(forks.groupBy("node", "edge").agg(F.count("*").alias("copies"),
                                                     F.min(F.struct("row", "first", "last")).alias("example")))
    whole = whole.select("row", "first", "last").unionByName(
        forks.join(kinds.where("copies > 1").select("node", "edge"), ["node", "edge"], "left_semi").select("row", "first", "last"))
    unsure = kinds.groupBy("node").agg(F.min("copies").alias("least")).where("least = 1").select("node")
    examples = settle(kinds.join(unsure, "node", "left_semi").select("example.*", (F.col("copies") == 1).alias("single"))
                      .groupBy("row").agg(F.collect_list(F.struct("first", "last", "single")).alias("examples")))
    texts = texts.join(sent(examples.select("row")), "row", "left_semi")
    windows = settle(texts.join(examples, "row").select("row", "text", "examples").mapInArrow(
        lambda it: (out for b in it for out in _windows(b, window)), "words long, row long, first int, single boolean"))
    twice = windows.groupBy("words").agg(F.count("*").alias("n")).where("n > 1").select("words")
    parts = windows.where("single").join(twice, "words", "left_semi").select("row", "first", F.col("first").alias("last"))
    return whole.unionByName(parts).select(
        "row", "first", (F.col("last") + window).alias("end"))


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Per text its number of words, how many the spans cover, and the other words."""
    data, _ = W.byte_view(texts)
    offsets, flat = spans.offsets.to_numpy(), spans.values
    first, end = (flat.field(k).to_numpy() for k in ("first", "end"))
    lengths, removed, kept = [], [], []
    for w in W.chunks(texts):
        for t in range(len(w.bounds) - 1):
            a, b = w.bounds[t], w.bounds[t + 1]
            mine = slice(offsets[w.first + t], offsets[w.first + t + 1])
            depth = np.zeros(b - a + 1, dtype=np.int64)
            np.add.at(depth, first[mine], 1)
            np.add.at(depth, end[mine], -1)
            stay = np.cumsum(depth[:-1]) == 0
            lengths.append(b - a)
            removed.append(b - a - int(stay.sum()))
            raw = data[w.starts[a]:w.ends[b - 1]].tobytes().split() if b > a else []
            kept.append(b" ".join(raw if removed[-1] == 0 else [raw[i] for i in np.flatnonzero(stay)]))
    return pa.StructArray.from_arrays(
        [pa.array(lengths, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        names=["n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``repeats``: a struct of ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if a window of ``window`` words that covers it also starts at any other place in
    the corpus, be it in another row, a repeated row or the same text. Windows are judged on the
    input. A null or empty text has no words and keeps an empty text; texts shorter than a window
    keep all words. All columns of ``documents`` are returned unchanged.
    """
    row, found = fresh(documents, "row"), fresh(documents, "spans")
    rows = numbered(documents, row)
    spans = repeated_spans(rows.select(column(rows, row).alias("row"), column(rows, text).alias("text")), window)
    spans = spans.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("first", "end")).alias(found))
    kept = F.arrow_udf(_kept, "n_words long, n_removed long, kept string")
    joined = rows.join(spans, row, "left")
    none = F.array().cast("array<struct<first:int,end:int>>")
    return joined.withColumn("repeats", kept(column(joined, text), F.coalesce(column(joined, found), none))).drop(row, found)


def repeats_report(spark, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, how many repeat elsewhere, and a digest of the rest."""
    out = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))
