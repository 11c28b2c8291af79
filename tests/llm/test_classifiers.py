import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import drop_toxic
from verdant.llm import quality, toxicity


def test_stems_of_odd_texts():
    texts = pa.array(["Éclair abc", None, "", "a-Bcdefghi 12", "x"])
    found = {(int(t), int(c)) for text, code in toxicity.stems(texts) for t, c in zip(text, code, strict=True)}
    code = lambda word, whole: int.from_bytes(word.encode(), "little") | whole << 63
    assert {(0, code("écl", 0)), (0, code("abc", 1)), (3, code("a", 1)), (3, code("bcde", 0)), (3, code("bcdefgh", 0)), (4, code("x", 1))} <= found
    assert {t for t, _ in found} == {0, 3, 4}


def test_held_out_toxicity(spark):
    # texts made up for this test; the marked words stand in for insults
    rng = random.Random(9)
    bad = ["grumbleworth", "snarkle", "blotto"]
    rows, labels = [], []
    for i in range(1500):
        toxic = rng.random() < 0.2
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(400)}word" for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = rng.choice(bad) + rng.choice(["", "s", "ing"])
        rows.append((i, " ".join(words), 1))
        labels.append((i, int(toxic)))
    rows += [(2000, None, 1), (2001, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(df, truth.where("doc_id % 4 != 2"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score(df, model).collect()}
    held = [(got[i] >= toxicity.THRESHOLD, bool(t)) for i, t in labels if i % 4 == 2]
    assert np.mean([a == b for a, b in held]) > 0.97 and got[2000] == got[2001] < 0.3
    assert toxicity.score(df.limit(0), model).collect() == []
    same = toxicity.fit(df, truth.limit(0))
    assert {r["score"] for r in toxicity.score(df, same).select(F.round("score", 6).alias("score")).collect()} == {toxicity.PRIOR}


def test_label_share_rejects_no_clean_texts(spark, tmp_path):
    # texts made up for this test; the marked word stands in for an insult
    rng = random.Random(4)
    rows = [(i, " ".join([f"{rng.choice('abcdefgh')}{rng.randrange(400)}word" for _ in range(30)] + ["snarkle"] * (i % 2))) for i in range(800)]
    rows += [(i, "nothing known here") for i in range(800, 840)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    insults = {i for i in range(800) if i % 2}
    every = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    for name, labels, dropped in [("half", every, insults), ("most", every.where("toxic = 1 or doc_id % 8 = 0"), insults),
                                  ("none", every.limit(0), set()), ("toxic", every.where("toxic = 1"), set()), ("clean", every.where("toxic = 0"), set())]:
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        kept = {r["doc_id"] for r in drop_toxic(spark, df, f"{tmp_path}/{name}").collect()}
        assert {i for i, _ in rows} - kept == dropped, name


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    counts = rng.poisson(0.7, (6, 6, 6)) * rng.integers(0, 5, (6, 6, 6))
    assert np.allclose(np.exp(quality.smoothed(counts)).sum(axis=-1), 1)
    assert np.allclose(np.exp(quality.smoothed(np.zeros((4, 4, 4), dtype=int))), 1 / 4)


def test_quality_keeps_ordinary_texts(spark):
    # texts made up for this test: words of common syllables against random letters
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["the", "an", "in", "er", "on", "re"]) for _ in range(rng.randint(1, 3)))
    noise = lambda: "".join(rng.choice("qxzjkvwpbg%#") for _ in range(6))
    rows = [(i, " ".join((word if i % 5 else noise)() for _ in range(80)), "en" if i % 2 else None, 0) for i in range(400)]
    rows += [(900, None, "en", 0), (901, "", "en", 0), (902, "the", "xx", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, limit int")
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 5], "doc_id long")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(df, trusted).collect()}
    assert len(kept) == len(rows) and not kept[900] and not kept[901] and kept[902]
    assert np.mean([kept[i] == bool(i % 5) for i in range(400)]) > 0.97
    assert quality.judge(df.limit(0), trusted).collect() == []


def test_sequences_do_not_cross_texts():
    alone = quality.sequences(pa.array(["abcd"]))[1]
    text, index = quality.sequences(pa.array(["xyz", "", None, "abcd"]))
    assert (index[text == 3] == alone).all() and len(index) == 7


def plain_chances(texts, trusted):
    """Log probability of each text, by dictionaries and recursion."""
    cut = lambda text, size: [(b"\n" * 4 + text.encode())[i + 5 - size:i + 5] for i in range(len(text.encode()))]
    levels = {5: Counter(s for text in trusted for s in cut(text, 5))}
    for size in (4, 3, 2, 1):
        levels[size] = Counter(s[1:] for s in levels[size + 1])
    less = {size: quality.discounts([sum(n == k for n in level.values()) for k in range(1, 5)]) for size, level in levels.items()}

    def chance(s):
        if not s:
            return 1 / 256
        level, d = levels[len(s)], less[len(s)]
        after = {x: n for x, n in level.items() if x[:-1] == s[:-1]}
        if not after:
            return chance(s[1:])
        held = sum(d[min(n, 3)] for n in after.values())
        return (level[s] - d[min(level[s], 3)] + held * chance(s[1:])) / sum(after.values())

    return [sum(np.log(chance(s)) for s in cut(text, 5)) for text in texts]


def test_perplexity_matches_plain_counts(spark, monkeypatch):
    # texts made up for this test
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["μία", "ада", "an", "the", "then", "x"]) for _ in range(rng.randint(1, 9))) for _ in range(30)] + ["qqq µ", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    letters, table = quality.train(df.where("row < 12"))
    want = [np.exp(-c / len(t.encode())) for c, t in zip(plain_chances(texts[:-2], texts[:12]), texts[:-2], strict=True)] + [None, None]
    # all sequences sent to every task, some of them, and none
    for common in (1_000_000, 40, 0):
        monkeypatch.setattr(quality, "COMMON", common)
        got = {r["row"]: r["perplexity"] for r in quality.perplexity(df, letters, table).collect()}
        assert [got[i] is None for i in range(len(texts))] == [w is None for w in want]
        assert np.allclose([got[i] for i in range(31)], want[:31], rtol=1e-5)


def test_quality_knows_words_of_other_scripts(spark):
    # texts made up for this test: Greek words, and the same letters in random order
    rng = random.Random(6)
    words = ["θάλασσα", "ουρανός", "βιβλίο", "δρόμος", "άνθρωπος", "καλημέρα"]
    jumbled = lambda: "".join(rng.sample(w := rng.choice(words), len(w)))
    rows = [(i, " ".join(jumbled() if i % 4 == 0 else rng.choice(words) for _ in range(40)), "el") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(120) if i % 4], "doc_id long")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(df, trusted).collect()}
    assert not any(kept[i] for i in range(0, 200, 4)) and np.mean([kept[i] for i in range(200) if i % 4]) > 0.9


def test_voters_tell_rare_from_frequent_words(spark):
    # texts made up for this test: one syllable is usual once, and repeated only in toxic texts
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "ta"], k=4))
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        marked = [f"vequ{word()}" for _ in range(5 if toxic else i % 2)]
        rows.append((i, " ".join(rng.sample(marked + [word() for _ in range(60)], len(marked) + 60))))
        labels.append((i, int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(df, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 4 != 2"))
    got = {r["doc_id"]: r["score"] >= toxicity.THRESHOLD for r in toxicity.score(df, model).collect()}
    held = [(got[i], bool(t)) for i, t in labels if i % 4 == 2]
    assert np.mean([a == b for a, b in held]) > 0.98


def test_patterns_in_bytes():
    places = [p.tolist() for p in toxicity.patterns(np.frombuffer("ok ABC!!! sooo b*d".encode(), np.uint8))]
    assert places == [[3], [6, 7], [11], [15]]
    assert [p.tolist() for p in toxicity.patterns(np.zeros(1, np.uint8))] == [[]] * 4
