"""Score texts for toxicity with weak supervision.

Voters look for words and patterns that occur at least once, twice or four times. The words are stems:
whole short words and the first four to seven bytes of longer ones. The patterns are ways to shout, to
stress and to mask a word. Labelled texts say which voters lean to which class. A generative label model then treats every stem as a
noisy voter: it estimates how often each votes in toxic and in clean texts, and how much voters
repeat each other, and gives each text a probability. A linear classifier learns these
probabilities and scores the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.batches import balanced, with_columns
from verdant.llm.rows import column, settle
from verdant.llm.words import byte_view

SAMPLE = 20_000
VOTERS = 512
LEAST_LEAN = 2.0
#: correlation within a class from which on voters count as repeating each other
REPEATING = 0.3
THRESHOLD = 0.3
#: most that a text without any vote scores: labels are often gathered where insults are frequent, so their share of toxic texts says little about other texts
PRIOR = 0.15
SHORTEST, LONGEST = 4, 7
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WHOLE, _PATTERN = np.uint64(1 << 63), np.uint64(1 << 62)
#: occurrences from which on a voter votes; their place is in bits 56 and 57 of a voter's code
LEVELS = (1, 2, 4)
_LEVEL = np.uint64(56)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def patterns(data: np.ndarray) -> Iterator[np.ndarray]:
    """Where each pattern starts: three capitals in a row, repeated exclamation marks, a letter three times, a masked letter."""
    first, second, third = data[:-2], data[1:-1], data[2:]
    capital, letter = (data >= 65) & (data <= 90), _LETTER[first] & (first < 128)
    yield np.flatnonzero(capital[:-2] & capital[1:-1] & capital[2:])
    yield np.flatnonzero((first == 33) & (second == 33))
    yield np.flatnonzero(letter & (first == second) & (second == third))
    yield np.flatnonzero(letter & ((second == 42) | (second == 64) | (second == 36)))


def repeated(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and voter, each pair once, for every level that the occurrences of a code in a text reach."""
    order = np.lexsort((text, code))
    text, code = text[order], code[order]
    first = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (text[1:] != text[:-1]))[:len(code)])
    times = np.diff(np.append(first, len(code)))
    reached = [first[times >= least] for least in LEVELS]
    return (np.concatenate([text[at] for at in reached]),
            np.concatenate([code[at] | np.uint64(n) << _LEVEL for n, at in enumerate(reached)]))


def stems(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and codes of all occurrences, in pairs of arrays: for each pattern, each stem length and whole words.

    The code of a stem holds its bytes in lower case; the top bit marks a whole word.
    """
    data, offsets = byte_view(texts)
    raw, at = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    for number, place in enumerate(patterns(raw)):
        yield np.searchsorted(at, place, side="right") - 1, np.full(len(place), _PATTERN | np.uint64(number))
    part = _FOLD[raw]
    # Latin letters with accents are two bytes, the second of which holds the case
    accent = np.flatnonzero(part[:-1] == 0xC3) + 1
    part[accent] |= np.where(part[accent] <= 0x9E, 0x20, 0).astype(np.uint8)
    letter = _LETTER[part]
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    full = at[:-1] < at[1:]
    opens[at[:-1][full]] = letter[at[:-1][full]]
    closes[at[1:][full] - 1] = letter[at[1:][full] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size, text = ends - starts, np.searchsorted(at, starts, side="right") - 1
    part = np.append(part, np.zeros(LONGEST, np.uint8))
    code = np.zeros(len(starts), np.uint64)
    for k in range(LONGEST):
        longer = size > k
        starts, size, text, code = starts[longer], size[longer], text[longer], code[longer]
        code |= part[starts + k].astype(np.uint64) << np.uint64(8 * k)
        if k + 1 >= SHORTEST:
            yield text, code.copy()
        ended = size == k + 1
        yield text[ended], code[ended] | _WHOLE


def _leanings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and stem the number of clean and of toxic texts that hold it."""
    for batch in batches:
        for part in balanced(batch.column(0)):
            piece = batch.slice(part.start, part.stop - part.start)
            toxic = piece.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for text, code in stems(piece.column(0)):
                text, code = repeated(text, code)
                # codes of one level are in order already
                order = np.argsort(code, kind="stable")
                text, (kinds, at) = text[order], np.unique(code[order], return_index=True)
                if len(kinds):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kinds.view(np.int64)), pa.array(np.add.reduceat((~toxic[text]).astype(np.int64), at)),
                         pa.array(np.add.reduceat(toxic[text].astype(np.int64), at))], names=["stem", "clean", "toxic"])


@dataclass
class Voters:
    """A sorted list of voters' codes to look for in texts."""

    codes: np.ndarray

    def __post_init__(self):
        self.table = np.zeros(1 << 18, dtype=bool)
        self.table[self._slot(self.codes & ~(np.uint64(3) << _LEVEL))] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * _SPREAD) >> np.uint64(46)

    def votes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text number and voter, each once."""
        found = [np.zeros(0, np.int64)]
        for text, code in stems(texts):
            near = np.flatnonzero(self.table[self._slot(code)])
            text, code = repeated(text[near], code[near])
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            hit = self.codes[at] == code if len(code) else np.zeros(0, bool)
            found.append(text[hit] * len(self.codes) + at[hit])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.codes)))


def _odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def label_model(votes: np.ndarray, rates: np.ndarray, share: float, prior: float, rounds: int = 5) -> np.ndarray:
    """Probability of each text to be toxic, from the votes (texts by voters); ``prior`` for a text without votes.

    ``rates`` (2 by voters) starts the estimate of how often each voter votes in clean and in toxic
    texts; where a voter is silent, it says nothing. The start keeps the weight of four times as many texts, for without that hold the classes drift
    towards texts with many and with few votes. A voter whose votes go with those of others,
    beyond what the class explains, counts for less.
    """
    start, held, toxic, weight = rates, 4 * len(votes) * np.array([[1 - share], [share]]), np.full(len(votes), share), np.ones(votes.shape[1])
    for _ in range(rounds):
        odds = _odds(prior) + votes @ (np.log(rates[1] / rates[0]) * weight)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        both = np.stack([1 - toxic, toxic])
        rates = np.clip((both @ votes + held * start) / (both.sum(axis=1, keepdims=True) + held), 1e-5, 1 - 1e-5)
        rest = votes - np.outer(1 - toxic, rates[0]) - np.outer(toxic, rates[1])
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        alike = rest.T @ rest / np.outer(spread, spread)
        weight = 1 / np.maximum(1, np.where(alike > REPEATING, alike, 0).sum(axis=0))
    return toxic


def linear_model(votes: np.ndarray, target: np.ndarray, prior: float, rounds: int = 12, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on the votes, fitted to probabilities, and the constant (last) that ``prior`` sets."""
    weights, constant = np.zeros(votes.shape[1]), _odds(prior)

    def loss(weights: np.ndarray) -> float:
        odds = votes @ weights + constant
        return float(np.logaddexp(0, odds).sum() - target @ odds + penalty / 2 * weights @ weights)

    now = loss(weights)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(votes @ weights + constant, -30, 30)))
        slope = (votes * (p * (1 - p))[:, None]).T @ votes + penalty * np.eye(len(weights))
        step = np.linalg.solve(slope, votes.T @ (target - p) - penalty * weights)
        # a full step may overshoot where voters agree
        better = next(((x, y) for x in (weights + step / 2 ** n for n in range(10)) if (y := loss(x)) < now), None)
        if better is None:
            break
        weights, now = better
    return np.append(weights, constant)


@dataclass
class Model:
    """Voters with a weight each, and the constant; ``informed`` if texts of both classes taught it."""

    voters: Voters
    weights: np.ndarray
    informed: bool = True

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1."""
        text, voter = self.voters.votes(texts) if len(self.voters.codes) else (np.zeros(0, np.int64),) * 2
        odds = np.bincount(text, self.weights[voter], len(texts)) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def rejects(self, score: Column) -> Column:
        """Whether a text of that score counts as toxic; a model that is not informed rejects nothing."""
        return F.lit(self.informed) & (score >= THRESHOLD)


def fit(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        sample: int = SAMPLE) -> Model:
    """Learn from the labelled documents, or from about ``sample`` of them, drawn by a hash of the id.

    Rows without a label take no part; an id that occurs several times, among the labels or the
    documents, counts each time. With no labels or only one class, every text gets the same low score
    and the model rejects none.
    """
    marked = labels.select(column(labels, id).alias("id"), (column(labels, label) > 0).alias("toxic")).dropna()
    size = marked.count()
    lot = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1 << 20)) / (1 << 20)
    # no more rows than the sample size allows, so they may go to every executor
    drawn = F.broadcast(marked.where(lot < sample / max(size, 1)))
    texts = settle(documents.select(column(documents, id).alias("id"), column(documents, text).alias("text"))
                   .join(drawn, "id").select("text", "toxic"))
    count = dict(texts.groupBy("toxic").count().collect())
    clean, toxic = count.get(False, 0), count.get(True, 0)
    share = (toxic + 0.5) / (clean + toxic + 1)
    prior = min(share, PRIOR)
    if not clean or not toxic:
        return Model(Voters(np.zeros(0, np.uint64)), np.array([_odds(prior)]), informed=False)
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    # how far the odds lean at least, two standard errors from the estimate
    lean = F.abs(F.log(a / b * (clean + 1) / (toxic + 1))) - 2 * F.sqrt(1 / a + 1 / b)
    stem = (texts.mapInArrow(_leanings, "stem long, clean long, toxic long").groupBy("stem")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("lean", lean).where(F.col("lean") >= LEAST_LEAN).orderBy(F.desc("lean"), "stem").limit(VOTERS).collect())
    codes = np.array([r["stem"] for r in stem], dtype=np.int64).view(np.uint64)
    order = np.argsort(codes)
    voters = Voters(codes[order])
    rates = np.array([[(r["clean"] + 0.5) / (clean + 1), (r["toxic"] + 0.5) / (toxic + 1)] for r in stem]).reshape(-1, 2)[order].T

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in balanced(batch.column(0)):
                at, voter = voters.votes(batch.column(0).slice(part.start, part.stop - part.start))
                votes = np.zeros((part.stop - part.start, len(voters.codes)), dtype=bool)
                votes[at, voter] = True
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in np.packbits(votes, axis=1)], pa.binary())], names=["votes"])

    packed = [r[0] for r in texts.mapInArrow(cast, "votes binary").collect()]
    votes = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1)[:, :len(codes)].astype(np.float32)
    return Model(voters, linear_model(votes, label_model(votes, rates, share, prior), prior))


def for_learning(labels: DataFrame, id: str = "doc_id") -> DataFrame:
    """Three quarters of all labels; the others are kept out of learning to measure accuracy."""
    return labels.where(~held_out(column(labels, id)))


def held_out(id: Column) -> Column:
    """Whether a document's label is kept out of learning."""
    return F.crc32(id.cast("string")) % 4 == 2


def score(documents: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add a score from 0 to 1; a null or empty text gets the score of a text without any vote.

    A column of that name is replaced.
    """
    return with_columns(documents, text, f"`{into}` double", lambda: lambda texts: [pa.array(model.score(texts))])


def toxicity_report(spark, folder: str) -> DataFrame:
    """Each document's toxicity score and class; a quarter of all ids is kept out of learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(documents, for_learning(labels))
    scored = score(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", model.rejects(F.col("score")).cast("int").alias("predicted"))
