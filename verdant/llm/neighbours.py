"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

A table hashes a vector by random projections, each cut into slots of equal width; the slots
together name a bucket. For a query, the chance that a close vector lies in a bucket follows from
the normal distribution around the query's own projections. The query visits the buckets in that
order until the chances add up to a target. Candidates of all tables are scored exactly.

A few pilot queries are first compared with all vectors. Their true neighbours show how near a
neighbour usually is and which target finds at least 97 in 100 of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.rows import column, settle
from verdant.llm.words import mix

TABLES, PROJECTIONS, WIDTH = 2, 5, 2.5
SLOTS = 5
PILOTS = 64
RECALL = 0.97
#: rows for each part of a bucket, with room for buckets that hold a tenth of all vectors
PART_ROWS = 200_000
#: queries that meet a part of a bucket at once; most queries may visit the same bucket
QUERY_ROWS = 50_000

def normal_below(z: np.ndarray) -> np.ndarray:
    """Normal distribution function by the rational approximation 26.2.17 of Abramowitz and Stegun."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    tail = np.exp(-z * z / 2) / math.sqrt(2 * math.pi) * t * (
        0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return np.where(z > 0, 1 - tail, tail)


def _dealt(ids: np.ndarray, shares: int) -> np.ndarray:
    """Share of each id, about equally many in each even if all ids are multiples of a number."""
    return (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(shares)).astype(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


@dataclass
class Hashing:
    """Random projections, the largest norm of all vectors, and how queries probe."""

    planes: np.ndarray
    shift: np.ndarray
    norm: float
    near: float = 0.5
    target: float = 1.0

    @classmethod
    def drawn(cls, size: int, norm: float, seed: int = 7) -> Hashing:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(TABLES, size + 1, PROJECTIONS)), rng.uniform(0, WIDTH, (TABLES, PROJECTIONS)), norm)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Bucket of each vector. One more component brings all to the same length, so near means a large product."""
        scaled = vectors / self.norm
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        places = np.column_stack([scaled, rest]) @ self.planes[table] + self.shift[table]
        slots = np.clip(np.floor(places / WIDTH) + SLOTS // 2, 0, SLOTS - 1).astype(np.int64)
        return slots @ SLOTS ** np.arange(PROJECTIONS)

    def chances(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Chance of each bucket to hold a vector near the query, for all queries and buckets."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centre = self.near * (unit @ self.planes[table][:-1])
        edges = (np.arange(1, SLOTS) - SLOTS // 2) * WIDTH - self.shift[table][:, None]
        below = normal_below((edges[None] - centre[:, :, None]) / math.sqrt(1 - self.near ** 2))
        slot = np.diff(below, axis=2, prepend=0, append=1)
        out = np.ones((len(queries), 1))
        for p in range(PROJECTIONS):
            out = (slot[:, p, :, None] * out[:, None, :]).reshape(len(queries), -1)
        return out

    def met(self, queries: np.ndarray, table: int) -> np.ndarray:
        """For each query and bucket, the chance summed over the buckets that are visited before it."""
        chances = self.chances(queries, table)
        order = np.argsort(-chances, axis=1, kind="stable")
        sums = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
        out = np.empty_like(sums)
        np.put_along_axis(out, order, np.column_stack([np.zeros(len(sums)), sums[:, :-1]]), axis=1)
        return out


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best vectors: positions and exact scores, ties to the smaller id."""
    for start in range(0, len(queries), 512):
        scores = queries[start:start + 512] @ vectors.T
        least = np.partition(scores, -k, axis=1)[:, -k] - 1e-9 * (1 + np.abs(scores).max()) if len(ids) > k else None
        for q, row in enumerate(scores):
            at = np.arange(len(ids)) if least is None else np.flatnonzero(row >= least[q])
            # summed in the same order for every pair, so equal vectors get equal scores
            exact = (vectors[at] * queries[start + q]).sum(axis=1)
            best = np.lexsort((ids[at], -exact))[:k]
            yield start + q, at[best], exact[best]


def _fitted(vectors: DataFrame, hashing: Hashing, pilots: np.ndarray, k: int) -> Hashing:
    """Set nearness and target from the true neighbours of the pilot queries."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
            found = [(q, i, s, rows[a]) for q, at, scores in _nearest(pilots, rows, ids, k)
                     for a, i, s in zip(at, ids[at], scores, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], t) for n, t in enumerate(
                (pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.float64())))], names=["q", "id", "score", "vector"])

    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    found = (vectors.mapInArrow(best, "q int, id long, score double, vector array<double>")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect())
    q, near = np.array([r["q"] for r in found]), np.array([r["vector"] for r in found])
    likeness = (near * pilots[q]).sum(axis=1) / np.linalg.norm(pilots[q], axis=1) / hashing.norm
    hashing.near = float(np.clip(np.quantile(likeness, 0.25), 0, 0.95))
    needed = np.min([hashing.met(pilots, t)[q, hashing.buckets(near, t)] for t in range(TABLES)], axis=0)
    hashing.target = float(np.quantile(needed, RECALL)) + 1e-9
    return hashing


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, without the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``id`` under its own name and ``score``, the inner product in
    double precision. Ties go to the smaller id. Null, zero and non-finite vectors take no part,
    nor do null ids and vectors with fewer components than the longest. Repeated ids count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(column(df, id).cast("long").alias("id"), column(df, vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        return df.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total, size, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    empty = f"query_id long, rank int, `{id}` long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    rows, asked = (df.where(F.size("vector") == size) for df in (rows, asked))
    # of equal vectors only the first k + 1 can be among anyone's nearest
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = settle(rows.withColumn("copy", first).where(F.col("copy") <= k + 1).select("id", "vector"))
    same = asked.groupBy("vector").agg(F.min("id").alias("q"))
    same = settle(same)
    pilots = same.orderBy(F.xxhash64("q")).limit(PILOTS).select("vector").collect()
    if not pilots:
        return vectors.sparkSession.createDataFrame([], empty)
    hashing = Hashing.drawn(size, longest * (1 + 1e-12))
    if total > k + 1:
        hashing = _fitted(rows, hashing, np.array([r[0] for r in pilots], dtype=np.float64), k)
    parts, blocks = math.ceil(total / PART_ROWS), math.ceil(same.count() / QUERY_ROWS)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = batch.column(0), _matrix(batch.column(1))
            for t in range(TABLES if len(ids) else 0):
                bucket = hashing.buckets(matrix, t) + t * SLOTS ** PROJECTIONS
                part = bucket * parts + _dealt(ids.to_numpy(), parts)
                for block in range(blocks):
                    yield pa.RecordBatch.from_arrays([pa.array(part * blocks + block), ids, batch.column(1)],
                                                     names=["bucket", "id", "vector"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                matrix, block = _matrix(batch.column(1)), _dealt(batch.column(0).to_numpy(), blocks)
                for t in range(TABLES):
                    q, bucket = np.nonzero(hashing.met(matrix, t) < hashing.target)
                    q, bucket = np.repeat(q, parts), np.repeat(bucket + t * SLOTS ** PROJECTIONS, parts) * parts
                    bucket = (bucket + np.arange(len(bucket)) % parts) * blocks + block[q]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), batch.column(0).take(pa.array(q)),
                                                      batch.column(1).take(pa.array(q))], names=["bucket", "q", "vector"])

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        asks, ids = left["q"].to_numpy(), right["id"].to_numpy()
        out = ([], [], [])
        if len(asks) and len(ids):
            a, b = (_matrix(x["vector"].combine_chunks()) for x in (left, right))
            for q, at, scores in _nearest(a, b, ids, k + 1):
                out[0].append(np.full(len(at), asks[q]))
                out[1].append(ids[at])
                out[2].append(scores)
        return pa.table({n: np.concatenate(c) if c else np.zeros(0, t) for n, c, t in zip(
            ("q", "id", "score"), out, (np.int64, np.int64, np.float64), strict=True)})

    index = rows.mapInArrow(placed, "bucket long, id long, vector array<double>")
    probes = same.select("q", "vector").mapInArrow(probed, "bucket long, q long, vector array<double>")
    found = (probes.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(scored, "q long, id long, score double")
             .groupBy("q", "id").agg(F.max("score").alias("score")))
    order = [F.desc("score"), F.col("id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy(*order))).where(F.col("n") <= k + 1)
    every = asked.select(F.col("id").alias("query_id"), "vector").join(same, "vector").select("query_id", "q").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (every.join(best.drop("n"), "q").where("query_id != id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))


def neighbour_report(spark, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for each row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
