"""Group near-duplicate documents by HyperMinHash registers and exact comparison.

Each text becomes its set of five-word shingles. For each of 200 buckets the smallest hash of the
set is kept as a register of 16 bits: the number of leading zeros and the ten bits after them.
Every bucket hashes the whole set anew, because short texts would leave the buckets of a single
hash empty. Texts that agree on a band of five registers are compared: first by the share of equal
registers, corrected for those equal by chance, then on their full sets.

Equal sets are merged before any comparison. Within a band, all texts are first compared with a few
pivots, which joins the copies of one text at little cost. Where the texts of a band still belong to
different groups, their registers are compared block by block to see which groups are near each other.
The full sets of near groups are then compared block by block as well, and only links that join two
groups come out. That finds every link between groups without listing all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm import words as W
from verdant.llm.components import components
from verdant.llm.rows import column, fresh, numbered, sent, settle

SHINGLE = 5
SIMILARITY = 0.75
BANDS, BAND = 40, 5
REGISTERS = BANDS * BAND
PIVOTS = 3
#: texts that are compared at a time, and bytes of their sets
BLOCK, BLOCK_BYTES = 256, 1 << 24
#: estimates from here on are checked exactly: four standard deviations below the similarity
LIKELY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
_FACTORS = W.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_MANTISSA = 10
#: chance that two registers of unrelated sets agree: same leading zeros (1/3) and same mantissa
_BY_CHANCE = 2.0 ** -_MANTISSA / 3


def shingle_sets(w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts of a chunk, sorted by text, and the bounds between texts.

    A text with fewer than five words has its whole word sequence as its only shingle.
    """
    n = np.diff(w.bounds)
    count = np.where(n >= SHINGLE, n - SHINGLE + 1, (n > 0).astype(n.dtype))
    text = np.repeat(np.arange(len(n)), count)
    start = w.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    hashes = W.runs(w.prefix(), start, start + np.minimum(n[text], SHINGLE))
    # a chunk has at most 1,023 texts, so the text fits the upper ten bits
    keys = np.sort(text.astype(np.uint64) << np.uint64(54) | hashes >> np.uint64(10))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(54))
    return keys & np.uint64((1 << 54) - 1), bounds


def compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros (six bits) and the bits after the first one (ten bits) of 64-bit minima."""
    least = np.maximum(least, np.uint64(1))
    exponent = np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    zeros = np.uint64(64) - np.minimum(exponent, np.uint64(64))
    mantissa = least << zeros << np.uint64(1) >> np.uint64(64 - _MANTISSA)
    return (zeros << np.uint64(_MANTISSA) | mantissa).astype(">u2")


def _sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = batch.column(0)
    for w in W.chunks(batch.column(1), fold_case=True):
        values, bounds = shingle_sets(w)
        size = np.diff(bounds)
        full = np.flatnonzero(size)
        sums = [np.zeros(len(size), dtype=np.uint64) for _ in range(2)]
        registers = np.zeros((len(full), REGISTERS), dtype=">u2")
        if len(full):
            at = bounds[:-1][full]
            for k, total in enumerate(sums):
                total[full] = np.add.reduceat(W.mix(values + np.uint64(k + 1)), at)
            for k, factor in enumerate(_FACTORS):
                registers[:, k] = compress(np.minimum.reduceat(values * factor, at))
        packed: list[bytes | None] = [None] * len(size)
        for t, r in zip(full, registers, strict=True):
            packed[t] = r.tobytes()
        yield pa.RecordBatch.from_arrays(
            [rows.slice(w.first, len(size)), pa.array(size, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
             pa.array(packed, pa.binary())], names=["row", "n", "x", "y", "registers"])


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for w in W.chunks(batch.column(1), fold_case=True):
        values, bounds = shingle_sets(w)
        sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first, len(sets)), pa.array(sets, pa.binary())],
                                         names=["row", "shingles"])


def _corrected(equal: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the number of equal registers, corrected for collisions."""
    return np.maximum(0, (equal / REGISTERS - _BY_CHANCE) / (1 - _BY_CHANCE))


def _registers(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), ">u2").reshape(len(packed), REGISTERS)


def _estimate(a: pa.Array, b: pa.Array) -> pa.Array:
    """Similarity of two columns of registers, row by row."""
    return pa.array(_corrected((_registers(a) == _registers(b)).sum(axis=1)))


def _joining(node: np.ndarray, root: np.ndarray, registers: np.ndarray, block: np.ndarray,
             sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that join the groups among which some texts are likely copies, or true ones where ``sets`` are given.

    Texts of one group are not compared, nor are groups that a link has already joined. If the texts
    come from two blocks, only those of different blocks are compared.
    """
    label, links, across = root.copy(), [], len(block) > 0 and block.min() != block.max()
    for i in range(len(node)):
        other = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        if across:
            other = other[block[other] != block[i]]
        near = other[_corrected((registers[other] == registers[i]).sum(axis=1)) >= LIKELY]
        if sets is not None and len(near):
            size = np.array([len(sets[j]) for j in near])
            values = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
            both = np.add.reduceat((sets[i][at] == values).astype(np.int64), np.cumsum(size) - size)
            near = near[both >= SIMILARITY * (size + len(sets[i]) - both)]
        for j in near[np.unique(label[near], return_index=True)[1]]:
            links.append((int(node[i]), int(node[j])))
            label[label == label[j]] = label[i]
    return links


def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    """Links between groups with likely copies, for pairs of blocks of texts."""
    out = []
    for x, y in zip(left, right, strict=True):
        parts = [x.values] if x.values.equals(y.values) else [x.values, y.values]
        node, root = (np.concatenate([v.field(f).to_numpy() for v in parts]) for f in ("node", "root"))
        registers = np.concatenate([_registers(v.field("registers")) for v in parts])
        block = np.repeat(np.arange(len(parts)), [len(v) for v in parts])
        name = dict(zip(node.tolist(), root.tolist(), strict=True))
        out.append([{"a": name[a], "b": name[b]} for a, b in _joining(node, root, registers, block)])
    return pa.array(out, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))


def _copies(texts: pa.Table) -> pa.Table:
    """Links between groups with true copies, for the texts of one or two blocks."""
    node, root, block = (texts[c].to_numpy() for c in ("node", "root", "block"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in texts["shingles"]]
    links = _joining(node, root, _registers(texts["registers"]), block, sets)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of common members of two columns of packed sorted sets."""
    out = []
    for x, y in zip(a, b, strict=True):
        both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
        both.sort()
        out.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(out, pa.int64())


def _links(texts: DataFrame, classes: DataFrame) -> DataFrame | None:
    """``(node, root)`` of all classes linked with another one, or None without any link."""
    bands = classes.select("node", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND)))))
    bands = bands.select(F.xxhash64("pos", "col").alias("band"), "node", "n", F.xxhash64("node").alias("lot"))
    shared = bands.groupBy("band").agg(F.count("*").alias("m")).where("m > 1")
    members = settle(bands.join(shared, "band"))
    if members.isEmpty():
        return None
    # the text whose bands are the fullest is closest to what the copies of a band come from
    crowd = members.groupBy("node").agg(F.sum("m").alias("crowd"))
    centre = members.join(crowd, "node").groupBy("band").agg(F.max(F.struct("crowd", "node")).node.alias("centre"))
    chosen = (F.col("node") == F.col("centre")) | ((F.col("lot") / 2.0**64 + 0.5) * F.col("m") <= PIVOTS)
    members = settle(members.join(centre, "band").select("band", "m", "node", "n", chosen.alias("pivot")))
    nodes = settle(members.select("node").distinct())
    sets = settle(texts.join(sent(nodes), texts["row"] == nodes["node"], "left_semi").select("row", "text").mapInArrow(
        lambda it: (out for b in it for out in _sets(b)), "row long, shingles binary"))
    registers = settle(classes.join(nodes, "node", "left_semi").select("node", "registers"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
        both = both.select("a", "b", F.arrow_udf(_common, "long")("sa", "sb").alias("i"),
                           ((F.length("sa") + F.length("sb")) / 8).cast("long").alias("both"))
        return settle(both.where(F.col("i") >= SIMILARITY * (F.col("both") - F.col("i"))).select("a", "b"))

    pivots = members.where("pivot").select("band", F.col("node").alias("p"), F.col("n").alias("pn"))
    pairs = (members.join(pivots, "band").where("node != p")
             .where(F.least("n", "pn") >= SIMILARITY * F.greatest("n", "pn"))
             .select(F.least("node", "p").alias("a"), F.greatest("node", "p").alias("b")).distinct())
    likeness = F.arrow_udf(_estimate, "double")("ra", "rb")
    pairs = (pairs.join(registers.toDF("a", "ra"), "a").join(registers.toDF("b", "rb"), "b")
             .where(likeness >= LIKELY).select("a", "b"))
    links = confirmed(pairs)
    groups = components(links)

    placed_once = settle(nodes.join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root")))
    placed = members.join(placed_once, "node")
    split = placed.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi AND hi IS NOT NULL")
    placed = placed.where("m > 2").join(split.select("band"), "band", "left_semi").join(registers, "node")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("m") / BLOCK)).alias("block")
    blocks = settle(placed.groupBy("band", block).agg(F.collect_list(F.struct("node", "root", "registers")).alias("texts")))
    met = blocks.toDF("band", "i", "left").join(blocks.toDF("band", "j", "right"), "band").where("i <= j")
    alike = F.arrow_udf(_alike, "array<struct<a:long,b:long>>")("left", "right")
    near = components(settle(met.select(F.explode(alike).alias("pair")).select("pair.*").distinct())).toDF("root", "place")
    more = _between_groups(placed_once.join(near, "root").join(registers, "node").join(sets.toDF("node", "shingles"), "node"))
    return groups if more.isEmpty() else components(links.unionByName(more))


def _between_groups(texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all groups of a place between which true copies exist.

    The largest group of a place has blocks of its own, which are compared with all other blocks
    but not with each other.
    """
    texts = settle(texts)
    groups = texts.groupBy("place", "root").agg(F.count("*").alias("n"), F.sum(F.length("shingles")).alias("bytes"))
    sizes = groups.groupBy("place").agg(F.max(F.struct("n", "root", "bytes")).alias("main"),
                                        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES))
    sizes = settle(sizes.select("place", F.col("main.root").alias("main"), blocks(F.col("main.n"), F.col("main.bytes")).alias("own"),
                                blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("others")))
    main, lot = F.col("root") == F.col("main"), F.xxhash64("node")
    dealt = texts.join(sent(sizes), "place").withColumn(
        "block", F.when(main, F.pmod(lot, "own")).otherwise(F.col("own") + F.pmod(lot, "others")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.when(main, F.col("own")).otherwise(0), F.col("own") + F.col("others") - 1)))
    met = met.select("place", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "node", "root", "registers", "shingles")
    return settle(met.groupBy("place", "i", "j").applyInArrow(_copies, "a long, b long"))


def near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to ``documents``.

    Words are lower-cased (A to Z) runs without white space. Two texts are linked if their sets of
    five-word shingles have a Jaccard similarity of at least 0.75. ``component_id`` is the smallest
    id among all texts linked directly or through others, nulls left out; ``kept`` marks exactly
    one row of each group, the one with that id. A null, empty or blank text has no shingles, links
    with nothing and is kept. Rows that repeat an id count as documents of their own.
    """
    row, group = fresh(documents, "row"), fresh(documents, "group")
    rows = numbered(documents, row)
    texts = rows.select(column(rows, row).alias("row"), column(rows, text).alias("text"), column(rows, id).alias("id"))
    sketches = settle(texts.select("row", "text").mapInArrow(
        lambda it: (out for b in it for out in _sketch(b)), "row long, n long, x long, y long, registers binary"))
    full = sketches.where("n > 0")
    classes = settle(full.groupBy("x", "y").agg(F.min("row").alias("node"), F.first("n").alias("n"),
                                                F.first("registers").alias("registers")))
    placed = full.select("row", "x", "y").join(classes.select("x", "y", "node"), ["x", "y"]).select("row", "node")
    linked = _links(texts, classes)
    if linked is not None:
        placed = placed.join(linked, "node", "left").select("row", F.coalesce("root", "node").alias("node"))
    placed = settle(placed)
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    heads = placed.join(texts.select("row", "id"), "row").groupBy("node").agg(first)
    grouped = (sketches.select("row", "n").join(placed, "row", "left").join(heads, "node", "left")
               .select(F.col("row").alias(row), F.struct("n", "first").alias(group)))
    out = rows.join(grouped, row)
    own = column(out, group)["first"]
    return out.withColumns({
        "n_shingles": column(out, group)["n"],
        "component_id": F.when(own.isNull(), column(out, id)).otherwise(own["id"]),
        "kept": own.isNull() | (own["row"] == column(out, row)),
    }).drop(row, group)


def near_copies_report(spark, folder: str) -> DataFrame:
    """Per document of ``documents``: the size of its shingle set, its group of near copies and whether it stays."""
    out = near_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_shingles", "component_id", "kept")
