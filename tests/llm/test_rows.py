import random

import pytest

from verdant.llm.leaks import find_leaks
from verdant.llm.near_copies import near_copies
from verdant.llm.repeats import remove_repeats

PARALLEL = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture
def several_files(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(45))
    rows = [(i, " ".join([*(word() for _ in range(200)), *([passage] if i % 3 == 0 else [])])) for i in range(120)]
    rows += [(200 + i, text) for i, text in rows[:30]]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for part in range(12):
        df.where(df.doc_id % 12 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    small = {"spark.sql.files.openCostInBytes": "1k", PARALLEL: "2"}
    for key, value in small.items():
        spark.conf.set(key, value)
    spark.conf.unset("spark.sql.files.minPartitionNum")
    yield spark.read.parquet(f"{tmp_path}/docs"), spark.createDataFrame([(1, passage)], "item_id long, text string")
    for key in small:
        spark.conf.unset(key)


def test_results_outlast_a_change_of_cores(spark, several_files):
    docs, items = several_files
    results = {
        "copies": lambda: near_copies(docs).select("doc_id", "kept"),
        "repeats": lambda: remove_repeats(docs).select("doc_id", "repeats.n_removed"),
        "leaks": lambda: find_leaks(docs, items).select("document.doc_id"),
    }
    for name, make in results.items():
        spark.conf.set(PARALLEL, "2")
        want = sorted(map(tuple, make().collect()))
        lazy = make()
        spark.conf.set(PARALLEL, "11")
        assert sorted(map(tuple, lazy.collect())) == want, name
        assert want
