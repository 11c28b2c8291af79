import collections
import random
import re

import pytest

from verdant.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    seen = collections.Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def run(spark, texts, window):
    rows = [(i if i % 5 else None, t, f"extra{i}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, row string").repartition(3, "row")
    got = {r["row"]: tuple(r["repeats"]) for r in remove_repeats(df, window=window).collect()}
    return [got[f"extra{i}"] for i in range(len(texts))]


def random_texts(seed, words):
    rng = random.Random(seed)
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 60))] for _ in range(6)]
    texts = []
    for _ in range(60):
        out = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages)) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 30))]
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edited"
            out += part
        texts.append(rng.choice([" ", "\n", "\t "]).join(out))
    return texts + texts[:5]


@pytest.mark.parametrize("window", [10, 35])
def test_equals_brute_force(spark, window):
    for seed, words in [(1, [f"w{i}" for i in range(500)]), (2, ["a", "b", "é"])]:
        texts = random_texts(seed, words)
        assert run(spark, texts, window) == brute_force(texts, window)


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(30_000))
    texts = [None, "", " \n\t ", "one", "same " * 400, "\x0b\x0cx y z", long, "before " + long[:3000] + " after", None]
    assert run(spark, texts, 35) == brute_force(texts, 35)


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string, doc_id long")
    assert remove_repeats(df).collect() == []
