"""Mine hard negatives: rows of another label that are nearly, but not quite, as close to an anchor as its positives.

The search is exact. A multiway tree splits the space: each node has a few split points, and a row
belongs to the nearest of them. For every split point and every branch beside it, the node keeps the
range of distances from the point to the branch's rows. Rows whose score lies in a window lie in a
ring around the anchor; a branch is left out if some range can't meet the ring. Rows and anchors of
the leaves that remain are compared in blocks of bounded size.

With one more component, all rows get the same length, so that a large inner product means a small
distance. An anchor first meets its home leaf, and what it finds there narrows the rings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.rows import column, settle

FAN = 8
#: rows of a leaf, on average; and how many rows and anchors are compared at once at most, on average
LEAF_ROWS, PART_ROWS, ANCHOR_ROWS = 20_000, 50_000, 20_000
#: rows for each leaf of which split points are chosen
SAMPLE = 16
_ASK = "q long, id long, label string, vector array<double>, low array<double>, high array<double>"


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _apart(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each row to each of its own points."""
    return np.sqrt(((rows[:, None, :] - points) ** 2).sum(axis=2))


class Tree:
    """Split points by level, and between which distances the rows of each branch lie from each point."""

    def __init__(self, sample: np.ndarray, norm: float, levels: int):
        self.norm, self.levels, self.points, self.least, self.most = norm, levels, [], [], []
        sample = self.lifted(sample)
        node = np.zeros(len(sample), np.int64)
        for level in range(levels):
            points = np.zeros((FAN ** level, FAN, sample.shape[1]))
            for n in np.unique(node):
                points[n] = self._spread(sample[node == n][:4 * FAN])
            self.points.append(points)
            node = node * FAN + _apart(sample, points[node]).argmin(axis=1)

    @staticmethod
    def _spread(rows: np.ndarray) -> np.ndarray:
        """Points far from each other; one is repeated where there are too few, and its copies get no rows."""
        chosen, apart = [0], np.full(len(rows), np.inf)
        while len(chosen) < FAN:
            apart = np.minimum(apart, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
            chosen.append(int(apart.argmax()))
        return rows[chosen]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that gives all of them the same length."""
        return np.column_stack([rows, np.sqrt(np.maximum(0, self.norm ** 2 - (rows ** 2).sum(axis=1)))])

    def way(self, lifted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level the rows' nodes, distances to the split points, and branches."""
        node = np.zeros(len(lifted), np.int64)
        for points in self.points:
            apart = _apart(lifted, points[node])
            branch = apart.argmin(axis=1)
            yield node, apart, branch
            node = node * FAN + branch

    def leaf(self, lifted: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        node, _, branch = list(self.way(lifted))[-1]
        return node * FAN + branch

    def visited(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors and leaves that may hold a row with a score in one of the anchor's windows."""
        square = (anchors ** 2).sum(axis=1)[:, None] + self.norm ** 2
        slack = 1e-6 * np.sqrt(square)
        near, far = np.sqrt(np.maximum(0, square - 2 * high)) - slack, np.sqrt(np.maximum(0, square - 2 * low)) + slack
        flat, q, node = np.column_stack([anchors, np.zeros(len(anchors))]), np.arange(len(anchors)), np.zeros(len(anchors), np.int64)
        for points, least, most in zip(self.points, self.least, self.most, strict=True):
            apart = _apart(flat[q], points[node])[:, :, None]
            closest = np.maximum(apart - most[node], least[node] - apart).max(axis=1)[:, :, None]
            furthest = (apart + most[node]).min(axis=1)[:, :, None]
            ring = (closest <= far[q][:, None, :]) & (furthest >= near[q][:, None, :]) & (low <= high)[q][:, None, :]
            pair, branch = np.nonzero(ring.any(axis=2))
            q, node = q[pair], node[pair] * FAN + branch
        return q, node


def _best(asks: pa.Table, rows: pa.Table, same: bool, k: int) -> pa.Table:
    """The ``k`` highest scores of each anchor and window, ties by smaller id."""
    out = {"q": [np.zeros(0, np.int64)], "w": [np.zeros(0, np.int64)], "id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
    if len(asks) and len(rows):
        a, b = asks.combine_chunks(), rows.combine_chunks()
        get = lambda table, name: table[name].combine_chunks() if isinstance(table[name], pa.ChunkedArray) else table[name]
        labels = pa.chunked_array([*a["label"].chunks, *b["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        mine, theirs = labels[:len(a)], labels[len(a):]
        anchors, vectors = _matrix(get(a, "vector"), len(a)), _matrix(get(b, "vector"), len(b))
        low, high = _matrix(get(a, "low"), len(a)), _matrix(get(a, "high"), len(a))
        q, own, ids = (get(t, c).to_numpy() for t, c in ((a, "q"), (a, "id"), (b, "id")))
        for start in range(0, len(a), 128):
            part = slice(start, start + 128)
            scores = anchors[part] @ vectors.T
            fits = ((mine[part, None] == theirs) == same) & (own[part, None] != ids)
            for w in range(low.shape[1]):
                found = np.where(fits & (scores >= low[part, w, None]) & (scores <= high[part, w, None]), scores, -np.inf)
                least = np.partition(found, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
                at, row = np.nonzero((found >= least) & (found > -np.inf))
                order = np.lexsort((ids[row], -found[at, row], at))
                at, row = at[order], row[order]
                first = np.arange(len(at)) - np.searchsorted(at, at) < k
                at, row = at[first], row[first]
                for name, values in zip(out, (q[start + at], np.full(len(at), w), ids[row], found[at, row]), strict=True):
                    out[name].append(values)
    return pa.table({name: np.concatenate(parts) for name, parts in out.items()})


class Index:
    """All rows by leaf."""

    def __init__(self, rows: DataFrame, total: int, norm: float):
        levels = max(1, math.ceil(math.log(max(1, total / LEAF_ROWS), FAN)))
        size = SAMPLE * FAN ** levels
        lot = F.pmod(F.xxhash64(F.lit(5), "vector"), F.lit(1 << 30)) / (1 << 30)
        drawn = rows.where(lot < 2 * size / total).select("vector").distinct().limit(size).collect() or rows.select("vector").limit(1).collect()
        self.tree = tree = Tree(np.array([r[0] for r in drawn], dtype=np.float64), norm, levels)

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = tree.leaf(tree.lifted(_matrix(batch.column(2), batch.num_rows)))
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", "id", "label", "vector"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            least = [np.full((FAN ** n, FAN, FAN), np.inf) for n in range(levels)]
            most = [-x for x in least]
            for batch in batches:
                if batch.num_rows:
                    for n, (node, apart, branch) in enumerate(tree.way(tree.lifted(_matrix(batch.column(0), batch.num_rows)))):
                        at = (node[:, None], np.arange(FAN), branch[:, None])
                        np.minimum.at(least[n], at, apart)
                        np.maximum.at(most[n], at, apart)
            least, most = (np.concatenate([x.ravel() for x in side]) for side in (least, most))
            met = np.flatnonzero(most >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(least[met]), pa.array(most[met])], names=["place", "least", "most"])

        self.rows = settle(rows.select("id", "label", "vector").mapInArrow(dealt, "leaf long, id long, label string, vector array<double>"))
        self.leaves = settle(self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")))
        # one range for each split point and branch, a small share of the rows
        met = (self.rows.select("vector").mapInArrow(ranges, "place long, least double, most double")
               .groupBy("place").agg(F.min("least").alias("least"), F.max("most").alias("most")).toArrow())
        cuts = np.cumsum([FAN ** (n + 2) for n in range(levels)])
        for side, name, none in ((tree.least, "least", np.inf), (tree.most, "most", -np.inf)):
            whole = np.full(cuts[-1], none)
            whole[met["place"].to_numpy()] = met[name].to_numpy()
            side.extend(part.reshape(-1, FAN, FAN) for part in np.split(whole, cuts[:-1]))

    def _compared(self, asks: DataFrame, home: bool, same: bool, k: int) -> DataFrame:
        """Best rows of the anchors' home leaves, or of all other leaves that their windows reach."""
        tree, blocks = self.tree, math.ceil(asks.count() / ANCHOR_ROWS)

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 512):
                    batch = whole.slice(start, 512)
                    anchors, low, high = (_matrix(batch.column(c), batch.num_rows) for c in (3, 4, 5))
                    own = tree.leaf(np.column_stack([anchors, np.zeros(len(anchors))]))
                    q, leaf = (np.arange(len(own)), own) if home else tree.visited(anchors, low, high)
                    if not home:
                        q, leaf = q[leaf != own[q]], leaf[leaf != own[q]]
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), *[c.take(pa.array(q)) for c in batch.columns]], names=["leaf", *batch.schema.names])

        def parted(df: DataFrame, part: str, block: str) -> DataFrame:
            return df.join(self.leaves, "leaf").withColumn("part", F.expr(part)).withColumn("block", F.expr(block)).drop("parts")

        asked = parted(asks.mapInArrow(visits, f"leaf long, {_ASK}"), "explode(sequence(0L, parts - 1))", f"pmod(xxhash64(q), {max(1, blocks)})")
        rows = parted(self.rows, "pmod(xxhash64(id), parts)", f"explode(sequence(0L, {max(1, blocks)}L - 1))")
        key = ["leaf", "part", "block"]
        return asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(
            lambda a, b: _best(a, b, same, k), "q long, w long, id long, score double")

    def best(self, asks: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows of the same or of another label for each anchor ``q`` and each window ``w`` of scores."""
        home = settle(self._compared(asks, True, same, k))
        known = home.groupBy("q").agg(F.collect_list(F.struct("w", "score")).alias("known"))

        def narrowed(low, w):
            scores = F.transform(F.filter("known", lambda x: x["w"] == w), lambda x: x["score"])
            return F.greatest(low, F.coalesce(F.get(F.sort_array(scores, False), F.lit(k - 1)), low))

        narrow = settle(asks.join(known, "q", "left").withColumn("low", F.transform("low", narrowed)).select(asks.columns))
        rank = F.row_number().over(Window.partitionBy("q", "w").orderBy(F.desc("score"), "id"))
        return home.union(self._compared(narrow, False, same, k)).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 3, least: float = 50, most: float = 95) -> DataFrame:
    """For each anchor and each of its ``positives``, the best ``negatives`` within a window of scores.

    A score is the inner product with the anchor; ties go to the smaller id. Positives are the best
    other rows of the anchor's label. Negatives have another label and between ``least`` and ``most``
    percent of the positive's score. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, with a null or non-finite component or fewer components than
    the longest take no part. A row repeated in full counts once, and rows of one id are never partners. Scores are
    exact for whole numbers up to 2^53 and else rounded as doubles are. Anchors must be rows of ``rows``.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(column(df, id).cast("long").alias("id"), column(df, label).cast("string").alias("label"),
                       column(df, vector).cast("array<double>").alias("vector"))
        return df.dropna().where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))).distinct()

    # of equal vectors with one label, only the first few can be among anyone's best
    copy = F.row_number().over(Window.partitionBy("vector", "label").orderBy("id"))
    kept = settle(usable(rows).withColumn("copy", copy).where(F.col("copy") <= max(positives + 1, negatives + 1)))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, size, longest = kept.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    if not size:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    full = F.size("vector") == size
    index = Index(kept.where(full), total, longest * (1 + 1e-12))
    free = [F.array(F.lit(x)).alias(name) for x, name in ((-math.inf, "low"), (math.inf, "high"))]
    asks = settle(usable(anchors).where(full).select(F.monotonically_increasing_id().alias("q"), "id", "label", "vector", *free))
    close = settle(index.best(asks, True, positives))
    order = F.array_sort(F.collect_list(F.struct("rank", "id", "score")))

    def windows(percent: float, none: float):
        scores = F.transform("close", lambda x: x["score"] * percent / 100)
        return F.slice(F.concat(scores, F.array_repeat(F.lit(none), positives)), 1, positives)

    pairs = settle(asks.drop("low", "high").join(close.groupBy("q").agg(order.alias("close")), "q")
                   .withColumns({"low": windows(least, math.inf), "high": windows(most, -math.inf)}))
    found = index.best(pairs.select(asks.columns), False, negatives)
    positive = F.get("close", F.col("w").cast("int"))
    return (found.withColumnRenamed("id", "negative").join(pairs.select("q", "id", "close"), "q")
            .select(F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
                    positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
