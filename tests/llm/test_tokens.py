import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from verdant.llm.bpe import PATTERN, Coder, decode, encode, read_ranks
from verdant.llm.token_counts import Counter, count_tokens

ODD = [None, "", " ", "a", "don't stop", "  two  spaces \n\n x", "<|endoftext|> and <|endoftext|>", "éa " * 300,
       "x" * 5000, " " * 3000 + "y", "a\x1c b\x85 c　 d", "word " * 20_000, "日本語" * 2000, "foo \nbar", "bar foo\n bar"]


@pytest.fixture(scope="module")
def small():
    return Coder(read_ranks(), leaf=8)


def whole(coder, text):
    return coder.encoding.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab' s\n\t　é1.<|>", max_size=120))
def test_tree_equals_encoding_at_once(small, text):
    ids = small.encode(text)
    assert ids.tolist() == whole(small, text)
    assert small.decode(ids) == text.encode()


def test_long_texts(small):
    rng = random.Random(1)
    text = "".join(rng.choice(["the ", "'ll", "  ", "\n", "xyz", "12", "é", "--"]) for _ in range(20_000))
    assert small.encode(text).tolist() == whole(small, text)


def test_encode_and_decode_tables(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "tokens long, text string")
    rows = encode(df.withColumnRenamed("tokens", "id"), read_ranks(), round_trip=True)
    coder = Coder(read_ranks())
    for r in rows.collect():
        assert r["tokens"] == whole(coder, ODD[r["id"]] or "") and r["decoded"] == (ODD[r["id"]] or "").encode()
    back = {r["id"]: r["text"] for r in decode(rows.select("id", "tokens"), read_ranks()).collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)}
    assert encode(df, read_ranks()).columns == ["text", "tokens"]
    assert encode(df.limit(0), read_ranks()).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        expected = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False)) for t in ODD]
    else:
        from sentencepiece import SentencePieceProcessor
        expected = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in ODD]
    df = spark.createDataFrame(list(enumerate(ODD)), "id long, text string")
    got = {r["id"]: r["n_tokens"] for r in count_tokens(df, path).collect()}
    assert [got[i] for i in range(len(ODD))] == expected


def test_counts_of_random_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        counter = Counter(path, file.read())
    rng = random.Random(2)
    texts = ["".join(rng.choice(["the", " ", "  ", "\n", "xyz", "'s", "é", "\t", "\x1c", "\x85"]) for _ in range(60)) for _ in range(400)]
    assert counter.split and counter.counts(texts) == counter.sizes(texts)
