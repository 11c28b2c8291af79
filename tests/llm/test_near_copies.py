import random
import re

import numpy as np

from verdant.llm.components import components
from verdant.llm.near_copies import compress, near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def brute_force(texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(FOLD))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def run(spark, texts):
    df = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    rows = near_copies(df.repartition(3, "node")).collect()
    return [(r["n_shingles"], r["component_id"], r["kept"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_equals_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for size in (6, 12, 60, 300):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    copy[rng.randrange(size)] = f"e{rng.randrange(5000)}"
                texts.append(" ".join(copy[:rng.randint(size * 7 // 8, size)]))
    rng.shuffle(texts)
    texts += ["A b", "a B", "a b c", None, "", " \n", "É b", "é b", "same " * 50, "same " * 9]
    assert run(spark, texts) == brute_force(texts)


def test_large_group_of_edited_copies(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(250):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(200)] = f"e{rng.random()}"
        texts.append(" ".join(copy))
    assert run(spark, texts) == brute_force(texts)


def test_null_and_repeated_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "x"), (3, None)],
                               "doc_id long, text string")
    got = sorted((str(r["component_id"]), r["kept"]) for r in near_copies(df).collect())
    assert got == [("3", True), ("7", False), ("7", False), ("7", True), ("None", True)]
    assert near_copies(df.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(edges).collect()}
    assert len(found) == 303 and len({found[i] for i in range(301)}) == 1 and found[1000] == found[1001] != found[0]


def test_registers_hold_leading_zeros_and_mantissa():
    value = np.array([1 << 63, 1, 0b1011 << 40, 0], dtype=np.uint64)
    assert [int(x) for x in compress(value)] == [0, 63 << 10, 20 << 10 | 0b0110000000, 63 << 10]
