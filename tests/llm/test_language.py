import random

import pyarrow as pa
import pytest

from verdant.llm import language

SYLLABLES = {"xa": ["ka", "mo", "ri", "tu", "zen"], "xb": ["schl", "eu", "ung", "der", "ach"], "xc": ["жи", "во", "ши", "ра"]}


@pytest.fixture(scope="module")
def documents(spark):
    # made-up languages: words are syllables in random order
    rng = random.Random(3)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(2, 5)))
    langs = [rng.choice(["xa", "xa", "xa", "xb", "xc"]) for _ in range(600)]
    rows = [(i, lang, " ".join(word(lang) for _ in range(rng.randrange(1, 80))).capitalize(), 1.0) for i, lang in enumerate(langs)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, bucket double")


def test_held_out_texts(spark, documents):
    model = language.fit(documents.where("doc_id % 4 != 2"))
    rows = language.predict(documents, model).where("doc_id % 4 = 2").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    sure = sum(r["score"] for r in rows) / len(rows)
    assert 0.9 < sure <= 1 and all(0 <= r["score"] <= 1 for r in rows)
    assert 0 < len(model.weights) < language.BUCKETS / 4
    odd = [(1, None, None), (2, "xa", ""), (3, "xa", "12 -- 3!\n"), (4, "xb", "ung " * 200_000), (None, "xa", "Karimo zen"), (None, "xa", "Karimo zen")]
    got = language.predict(spark.createDataFrame(odd, "doc_id long, score string, text string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "xb", "xa", "xa"]
    assert [r["score"] for r in got[:3]] == [0, 0, 0] and got[4]["score"] == got[5]["score"]


def test_little_to_learn_from(documents):
    nothing = language.fit(documents.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in language.predict(documents, nothing).collect()} == {("und", 0.0)}
    one = language.fit(documents.where("lang = 'xb'"))
    assert {(r["lang_pred"], r["score"]) for r in language.predict(documents, one).collect()} == {("xb", 1.0)}
    assert language.predict(documents.limit(0), one).collect() == []


def test_ngrams_stay_within_their_text():
    together, alone = language.grams(pa.array(["Ab, c", None, "d"])), language.grams(pa.array(["d"]))
    assert together.size.tolist() == [14, 1, 3] and alone.size.tolist() == [3]
    of = lambda found, text: sorted(int(b) for t, b in zip(*(sum((x[i].tolist() for x in found.found), []) for i in (0, 1)), strict=True) if t == text)
    assert of(together, 2) == of(alone, 0) and together.letters.tolist() == [True, False, True]
    assert of(language.grams(pa.array(["AB...C"])), 0) == of(together, 0)
