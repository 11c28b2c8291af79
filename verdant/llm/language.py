"""Tell the language of texts by a sparse multinomial logistic regression on character n-grams.

N-grams of one to four characters are hashed into buckets and weighted by TF-IDF: their share of the
text's n-grams times their rarity, counted by Spark over all texts with a known language. A bounded
sample of those texts trains the weights by follow-the-regularised-leader with an elastic-net
penalty, which leaves most weights at zero. A temperature, fitted on texts kept out of training,
turns the scores into honest probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.batches import balanced, with_columns
from verdant.llm.rows import column, settle, sent

LONGEST = 4
BUCKETS = 1 << 17
#: about how many texts of each language train the weights; counts cover all texts
SAMPLE = 500
#: bytes of text that are cut into n-grams at once
BATCH_BYTES = 1 << 20
UNKNOWN = "und"
_SPACE = 32


@cache
def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """For each code point whether it is a letter, and whether it belongs to a word (letters and marks)."""
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    return kinds == "L", (kinds == "L") | (kinds == "M")


@dataclass
class Grams:
    """N-grams of some texts: ``size`` of each text, and for each length the text and bucket of every n-gram."""

    letters: np.ndarray
    size: np.ndarray
    found: list[tuple[np.ndarray, np.ndarray]]


def grams(texts: pa.Array) -> Grams:
    """Hash all n-grams of lower-case words; whatever stands between words counts as one space."""
    letter, word = _kinds()
    lower = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer(" ".join(["", *lower, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    text = np.repeat(np.arange(len(lower)), [len(t) + 1 for t in lower])
    codes, inside = codes[:len(text)], word[codes[:len(text)]]
    letters = np.bincount(text[letter[codes]], minlength=len(lower)) > 0
    # each text starts with a space; of several characters between words one stays
    kept = inside | np.append(True, inside[:-1]) | np.append(True, text[1:] != text[:-1])[:len(text)]
    codes, text = np.where(inside, codes, _SPACE)[kept].astype(np.uint64), text[kept]
    found, size, code = [], np.zeros(len(lower), np.int64), np.zeros(len(codes), np.uint64)
    for n in range(min(LONGEST, len(codes))):
        code = code[:len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(1)
        whole = text[n:] == text[:len(text) - n]
        at, bucket = text[:len(text) - n][whole], ((code[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)
        found.append((at, bucket))
        size += np.bincount(at, minlength=len(lower))
    return Grams(letters, size, found)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket the number of texts that hold one of its n-grams."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in balanced(batch.column(0), BATCH_BYTES):
            for start in range(part.start, part.stop, 64):
                texts = batch.column(0).slice(start, min(64, part.stop - start))
                held = np.zeros((len(texts), BUCKETS), dtype=bool)
                for text, bucket in grams(texts).found:
                    held[text, bucket] = True
                total += held.sum(axis=0)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each training text as the buckets of its n-grams and their shares."""
    for batch in batches:
        for part in balanced(batch.column(0), BATCH_BYTES):
            rows = batch.slice(part.start, part.stop - part.start)
            found = grams(rows.column(0))
            keys = np.concatenate([text * BUCKETS + bucket for text, bucket in found.found] or [np.zeros(0, np.int64)])
            keys, n = np.unique(keys, return_counts=True)
            text, bucket = np.divmod(keys, BUCKETS)
            cuts = pa.array(np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32))
            share = (n / np.maximum(found.size[text], 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(1), rows.column(2), pa.ListArray.from_arrays(cuts, pa.array(bucket.astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(share))], names=["lang", "lot", "buckets", "shares"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Leader:
    """Follow-the-regularised-leader for softmax regression, with a step size for each weight."""

    def __init__(self, classes: int, rate: float = 2.0, start: float = 0.01, l1: float = 0.005, l2: float = 0.01):
        self.rate, self.start, self.l1, self.l2 = rate, start, l1, l2
        self.z, self.n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Current weights; those whose gradients stay within the L1 penalty are zero."""
        z, n = self.z[buckets], self.n[buckets]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.start + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """Take one text into account."""
        weights = self.weights(buckets)
        error = _softmax(values @ weights)
        error[label] -= 1
        slope = values[:, None] * error
        n = self.n[buckets]
        self.z[buckets] += slope - (np.sqrt(n + slope ** 2) - np.sqrt(n)) / self.rate * weights
        self.n[buckets] += slope ** 2


@dataclass
class Model:
    """Languages, and the weights of the buckets that matter; row 0 of ``weights`` is for all others."""

    langs: list[str]
    place: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Most likely language and its probability; texts without a letter are unknown, with probability 0."""
        found = grams(texts)
        scores = np.zeros((len(texts), len(self.langs)))
        for text, bucket in found.found if self.langs else []:
            place = self.place[bucket]
            hit = place > 0
            text, place = text[hit], place[hit]
            for k in range(len(self.langs)):
                scores[:, k] += np.bincount(text, self.weights[place, k], len(texts))
        if not self.langs:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        chance = _softmax(scores / np.maximum(found.size, 1)[:, None])
        best = np.append(np.array(self.langs, dtype=object), UNKNOWN)[np.where(found.letters, chance.argmax(axis=1), len(self.langs))]
        return [pa.array(best, pa.string()), pa.array(np.where(found.letters, chance.max(axis=1), 0.0))]


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are most probable."""
    choices = np.geomspace(0.02, 50, 200)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE, rounds: int = 2) -> Model:
    """Learn from the texts whose language is known.

    Rarity is counted over all of them; up to about ``sample`` texts a language, drawn by a hash of
    the id and the text, train the weights, and a fifth of these sets the temperature instead. Null and empty
    texts and texts without a language take no part; repeated rows count as often as they occur.
    """
    known = documents.select(column(documents, text).alias("text"), column(documents, lang).cast("string").alias("lang"),
                             F.xxhash64(column(documents, id), column(documents, text)).alias("lot")).where("text != '' AND lang IS NOT NULL")
    counts = settle(known.groupBy("lang").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    if not total:
        return Model([], np.zeros(BUCKETS, np.int64), np.zeros((1, 0)))
    holders = known.select("text").mapInArrow(_holders, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(BUCKETS)
    rarity[holders["bucket"].to_numpy()] = np.log((1 + total) / (1 + holders["n"].to_numpy())) + 1

    chance = F.pmod(F.xxhash64("lot"), F.lit(1 << 20)) / (1 << 20)
    drawn = known.join(sent(counts), "lang").where(chance < sample / F.col("count")).select("text", "lang", "lot")
    order = Window.partitionBy("lang").orderBy("lot", "text")
    # many copies of one row share a lot; the rank keeps the bound
    drawn = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * sample).select("text", "lang", "lot")
    rows = drawn.mapInArrow(_shares, "lang string, lot long, buckets array<int>, shares array<float>").toArrow()
    order = np.argsort(rows["lot"].to_numpy(), kind="stable")
    langs = sorted(set(rows["lang"].to_pylist()))
    label = np.array([langs.index(x) for x in rows["lang"].to_pylist()], dtype=np.int64)
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(rows["buckets"], rows["shares"], strict=True)]
    texts = [(b, s * rarity[b]) for b, s in texts]

    leader, aside = Leader(len(langs)), order[::5] if len(order) >= 50 else order
    for _ in range(rounds):
        for t in order if len(order) < 50 else np.delete(order, np.s_[::5]):
            leader.learn(*texts[t], label[t])
    weights = leader.weights()
    heat = _temperature(np.array([v @ weights[b] for b, v in texts])[aside], label[aside])
    used = np.flatnonzero(weights.any(axis=1))
    place = np.zeros(BUCKETS, np.int64)
    place[used] = np.arange(1, len(used) + 1)
    return Model(langs, place, np.vstack([np.zeros(len(langs)), weights[used] * rarity[used, None] / heat]))


def predict(documents: DataFrame, model: Model, text: str = "text", into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language of each whole text and its probability; columns of these names are replaced.

    Null texts and texts without a letter get ``und`` and 0, and so do all texts if the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_columns(documents, text, f"`{into[0]}` string, `{into[1]}` double", lambda: shared.value.predict)


def held_out(id: Column) -> Column:
    """Whether a document is kept out of learning, to measure accuracy; null ids are not."""
    return F.coalesce(F.crc32(id.cast("string")) % 4 == 2, F.lit(False))


def language_report(spark, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of all ids is kept out of learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return predict(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
