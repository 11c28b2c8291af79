"""Judge text quality by the perplexity of a Kneser-Ney language model trained on trusted texts.

The model predicts each byte from the four before it. Spark counts the sequences of five bytes in all
trusted texts; interpolated modified Kneser-Ney smoothing, built by joins of each length with the next
shorter one, turns the counts into a table as large as the trusted texts ask for. Its commonest sequences
are sent to every task. The rest lie in shards, where they are joined with what texts hold besides the common ones.
A text is kept if its perplexity is within the range usual for trusted texts of its language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.batches import balanced
from verdant.llm.rows import column, fresh, numbered, sent, settle
from verdant.llm.words import byte_view

ORDER = 5
BYTES = 256
QUANTILE = 0.995
#: sequences sent to every task, those of a shard, and fewest shards
COMMON, SHARD_ROWS, LEAST_SHARDS = 1_000_000, 2_000_000, 32
#: the top byte of a key tells the length of its sequence; this bit is set if the sequence comes before another byte
CONTEXT = 8


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and the last ``ORDER`` bytes, as one number, at every position of all texts; texts start after line breaks."""
    data, offsets = byte_view(texts)
    at = offsets - offsets[0]
    part, text = data[offsets[0]:offsets[-1]].astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(at))
    index, place = part.copy(), np.arange(len(part)) - at[text]
    for back in range(1, ORDER):
        before = np.full(len(part), ord("\n"))
        before[back:] = part[:-back] if back < len(part) else before[back:]
        before[place < back] = ord("\n")
        index += before << 8 * back
    return text, index


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in balanced(batch.column(0)):
            found, n = np.unique(sequences(batch.column(0).slice(part.start, part.stop - part.start))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["sequence", "n"])


def discounts(n: list[int]) -> list[float]:
    """What counts of 0, 1, 2 and more lose to unseen sequences; ``n`` tells how many sequences were counted 1 to 4 times."""
    ratio = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [0.0] + [float(np.clip(k - (k + 1) * ratio * n[k] / n[k - 1], 0.1, k)) if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)]


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Natural logarithm of each byte's probability after those before it.

    ``counts`` has one axis for each position; the last is the predicted byte. Shorter
    contexts count the different bytes before them instead of occurrences.
    """
    levels = [counts]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0))
    chance = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for level in reversed(levels):
        discount = np.array(discounts([int((level == k).sum()) for k in range(1, 5)]))[np.minimum(level, 3)]
        total = level.sum(axis=-1, keepdims=True)
        own = (level - discount) / np.maximum(total, 1)
        rest = np.where(total > 0, discount.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
        chance = own + rest * chance
    return np.log(chance)


def _discount(level: DataFrame) -> Column:
    """The discount of each row's ``n``, from how often the counts 1 to 4 occur."""
    found = {r["n"]: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
    less = discounts([found.get(k, 0) for k in range(1, 5)])
    return F.when(F.col("n") == 1, less[1]).when(F.col("n") == 2, less[2]).otherwise(less[3])


def train(trusted: DataFrame, text: str = "text") -> tuple[np.ndarray, DataFrame]:
    """Log probabilities of all pairs of bytes, and the table of longer sequences: ``key``, ``n``, ``score``, ``gain``.

    ``score`` is the log probability of a sequence's last byte after the others, ``gain`` by how much it exceeds that of
    a sequence never seen. For a context, both are the log share that it leaves to bytes never seen after it.
    """
    levels = {ORDER: settle(trusted.select(column(trusted, text)).mapInArrow(_counts, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n")))}
    for size in range(ORDER - 1, 1, -1):
        # shorter sequences count the different bytes before them
        suffix = F.col("sequence").bitwiseAND(F.lit((1 << 8 * size) - 1))
        levels[size] = settle(levels[size + 1].groupBy(suffix.alias("sequence")).agg(F.count("*").alias("n")))
    pairs, counts = levels[2].toArrow(), np.zeros(BYTES ** 2, dtype=np.int64)
    counts[pairs["sequence"].to_numpy()] = pairs["n"].to_numpy()
    letters = smoothed(counts.reshape(BYTES, BYTES)).ravel()
    spark = trusted.sparkSession
    shorter, table = spark.createDataFrame(pa.table({"suffix": np.arange(BYTES ** 2), "base": letters})), None
    for size in range(3, ORDER + 1):
        level = levels[size].withColumns({"context": F.shiftright("sequence", 8), "suffix": F.col("sequence").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))})
        less = _discount(level)
        contexts = settle(level.groupBy("context").agg(F.sum("n").alias("total"), F.sum(less).alias("held")))
        rest = F.ln(F.col("held") / F.col("total"))
        score = F.ln((F.col("n") - less) / F.col("total") + F.exp(rest + F.col("base")))
        known = settle(level.join(sent(contexts), "context").join(sent(shorter), "suffix")
                       .select("sequence", "n", score.alias("score"), (score - rest - F.col("base")).alias("gain")))
        shorter = known.select(F.col("sequence").alias("suffix"), F.col("score").alias("base"))
        rows = known.select((F.col("sequence") + F.lit(size << 56)).alias("key"), "n", "score", "gain").unionByName(
            contexts.select((F.col("context") + F.lit((size | CONTEXT) << 56)).alias("key"), F.col("total").alias("n"), rest.alias("score"), rest.alias("gain")))
        table = rows if table is None else table.unionByName(rows)
    return letters, table


def _common(table: DataFrame) -> tuple[int, pa.Table]:
    """The count above which at most ``COMMON`` keys lie, and these keys in order."""
    least, rows = 0, 0
    for n, keys in sorted(map(tuple, table.groupBy("n").count().collect()), reverse=True):
        rows += keys
        if rows > COMMON:
            least = n
            break
    return least, table.where(F.col("n") > least).select("key", "score").toArrow().sort_by("key")


def _find(known: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is known, and its value or 0."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[at] == keys
    return hit, np.where(hit, values[at], 0)


def _scored(index: np.ndarray, letters: np.ndarray, known: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of each different sequence as far as common keys tell, and the keys left to look up with their places."""
    total, left, keys, places = np.zeros(len(index)), np.arange(len(index)), [], []
    for size in range(ORDER, 2, -1):
        part = index[left] & (1 << 8 * size) - 1
        key = part + (size << 56)
        hit, score = _find(known, scores, key)
        total[left] += score
        left, part = left[~hit], part[~hit]
        context = (part >> 8) + ((size | CONTEXT) << 56)
        seen, rest = _find(known, scores, context)
        total[left] += rest
        keys += [key[~hit], context[~seen]]
        places += [left, left[~seen]]
    total[left] += letters[index[left] & 0xFFFF]
    return total, np.concatenate(keys), np.concatenate(places)


#: keys of a block of texts that fall into one shard; the first shard also gets what the block knows already
BLOCKS = {"shard": pa.int32(), "block": pa.int64(), **dict.fromkeys(["sizes", "keys", "rows", "lengths", "sums"], pa.binary())}
BLOCK_BYTES = 1 << 20


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the gains of one shard for the texts of each block; the shard's table comes first, in order."""
    parts, known = [(np.zeros(0, np.int64), np.zeros(0))], None
    for batch in batches:
        n = len(batch) - batch["key"].null_count
        if n:
            parts.append((batch["key"].slice(0, n).to_numpy(), batch["gain"].slice(0, n).to_numpy()))
        for row in batch.slice(n).to_pylist():
            known = known or tuple(map(np.concatenate, zip(*parts, strict=True)))
            sizes = np.frombuffer(row["sizes"], np.uint32)
            gain = _find(*known, np.frombuffer(row["keys"], np.int64))[1]
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), gain, len(sizes))
            if row["sums"] is not None:
                sums = sums + np.frombuffer(row["sums"])
            out = {"block": row["block"], "rows": row["rows"], "lengths": row["lengths"], "sums": sums.astype(np.float32).tobytes()}
            yield pa.RecordBatch.from_pylist([out], pa.schema({c: BLOCKS[c] for c in out}))


def _perplexities(block: pa.Table) -> pa.Table:
    """Add up what all shards found for the texts of a block."""
    sums = sum(np.frombuffer(s, np.float32).astype(np.float64) for s in block["sums"].to_pylist())
    rows, lengths = (np.frombuffer(block[c].drop_null()[0].as_py(), np.int64) for c in ("rows", "lengths"))
    return pa.table({"row": rows, "perplexity": pa.array(np.exp(-sums / np.maximum(lengths, 1)), mask=lengths == 0)})


def perplexity(texts: DataFrame, letters: np.ndarray, table: DataFrame) -> DataFrame:
    """The perplexity by byte of each ``text`` under the model of ``train``: ``row``, ``perplexity``; null for a null or empty text.

    ``row`` is a number of its own for each text.
    """
    least, common = _common(table)
    rest = table.where(F.col("n") <= least)
    n_rest = rest.count()
    shards = max(LEAST_SHARDS, math.ceil(n_rest / SHARD_ROWS))
    shared = texts.sparkSession.sparkContext.broadcast((letters, common["key"].to_numpy(), common["score"].to_numpy()))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in balanced(batch.column(0), BLOCK_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                n, (text, index) = len(rows), sequences(rows.column(0))
                different, which = np.unique(index, return_inverse=True)
                score, keys, places = _scored(different, *shared.value)
                sums, lengths = np.bincount(text, score[which], n), np.bincount(text, minlength=n)
                out = []
                if n_rest:
                    # a key belongs to each position whose sequence asks for it
                    order = np.argsort(places, kind="stable")
                    asked = np.bincount(places, minlength=len(different))
                    open_at = np.flatnonzero(asked[which])
                    many, starts = asked[which[open_at]], (np.cumsum(asked) - asked)[which[open_at]]
                    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    keys, owner = keys[order][np.repeat(starts, many) + step], np.repeat(text[open_at], many)
                    group = keys % shards * n + owner
                    order = np.argsort(group)
                    keys, sizes = keys[order], np.bincount(group, minlength=shards * n).astype(np.uint32).reshape(shards, n)
                    ends = np.cumsum(sizes.sum(axis=1, dtype=np.int64))
                    out = [{"shard": s, "sizes": sizes[s].tobytes(), "keys": keys[ends[s - 1] if s else 0:ends[s]].tobytes()}
                           for s in range(shards) if s == 0 or ends[s] > ends[s - 1]]
                out = out or [{"shard": 0, "sizes": np.zeros(n, np.uint32).tobytes(), "keys": b""}]
                numbers = rows.column(1).to_numpy()
                out[0] |= {"rows": numbers.tobytes(), "lengths": lengths.astype(np.int64).tobytes(), "sums": sums.tobytes()}
                yield pa.RecordBatch.from_pylist([{**row, "block": int(numbers[0])} for row in out], pa.schema(BLOCKS))

    blocks = texts.select("text", "row").mapInArrow(keys_of, "shard int, block long, sizes binary, keys binary, rows binary, lengths binary, sums binary")
    found = (rest.select((F.col("key") % shards).cast("int").alias("shard"), "key", "gain").unionByName(blocks, allowMissingColumns=True)
             .repartitionById(shards, "shard").sortWithinPartitions(F.asc_nulls_last("key"))
             .mapInArrow(_looked_up, "block long, rows binary, lengths binary, sums binary"))
    return found.groupBy("block").applyInArrow(_perplexities, "row long, perplexity double")


def judge(documents: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
          quantile: float = QUANTILE) -> DataFrame:
    """Add ``perplexity``, ``limit`` and ``kept`` to ``documents``; columns of these names are replaced.

    ``trusted`` names the ids of trusted texts. The limit of a language is the ``quantile`` of the
    perplexity of its trusted texts; null is a language of its own. Texts in a language without
    trusted texts are kept, for nothing speaks against them; null and empty texts are not.
    """
    row, mark = fresh(documents, "row"), fresh(documents, "trusted")
    known = settle(trusted.select(column(trusted, id).alias("id")).dropna().distinct())
    numbers = numbered(documents, row)
    texts = numbers.select(column(numbers, id).alias("id"), column(numbers, text).alias("text"), column(numbers, lang).alias("lang"), F.col(row).alias("row"))
    trusted_texts = texts.join(sent(known), "id", "left_semi")
    found = settle(perplexity(texts, *train(trusted_texts)))
    ranges = settle(trusted_texts.select("row", "lang").join(sent(found), "row").groupBy(F.col("lang").alias(mark))
                    .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit")))
    scored = numbers.drop("perplexity", "limit", "kept").join(sent(found.withColumnRenamed("row", row)), row, "left").drop(row)
    out = scored.join(sent(ranges), column(scored, lang).eqNullSafe(ranges[mark]), "left").drop(mark)
    fine = F.col("perplexity").isNotNull() & (F.col("limit").isNull() | (F.col("perplexity") <= F.col("limit")))
    return out.withColumn("kept", fine)


def quality_report(spark, folder: str) -> DataFrame:
    """Each document's perplexity, the limit of its language and whether it stays; texts labelled good are trusted."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(documents, labels.where("quality = 1")).select("doc_id", "lang", "perplexity", "limit", "kept")
