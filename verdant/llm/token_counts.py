"""Count the tokens of texts without keeping the tokens.

Texts reach the tokenizer in Arrow batches of about equal bytes. Where the tokenizer allows it, a
text is split at safe boundaries: before a space that follows a visible character. No token spans
such a place, so the counts of the parts add up, and a part that was seen before is not encoded again.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.batches import with_columns

TOKEN_LIMIT = 512
#: parts whose counts a worker remembers before it starts anew
REMEMBERED = 1_000_000
_SPACED = re.compile(r"\s ")
_BOUNDARY = re.compile(r"(?<=\S)(?= )")


def _splits_at_spaces(model: bytes) -> bool:
    """Whether a tokenizers file describes a byte-level model whose tokens never span a space."""
    rules = json.loads(model)
    pre = rules.get("pre_tokenizer") or {}
    return (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and rules.get("normalizer") is None and rules.get("post_processor") is None
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]))


@lru_cache(maxsize=1)
def _counter(name: str, model: bytes) -> Counter:
    """One counter a worker process, kept from task to task."""
    return Counter(name, model)


class Counter:
    """Counts tokens with the library that the file name's ending stands for."""

    def __init__(self, name: str, model: bytes):
        self.known: dict[str, int] = {}
        self.split = False
        if name.endswith(".json"):
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(model.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.split = _splits_at_spaces(model)
            self.sizes = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=model)
            self.sizes = lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if not self.split:
            return self.sizes(texts)
        split = [_BOUNDARY.split(t) if _SPACED.search(t) else None for t in texts]
        parts = [t.split(" ") if s is None else [s[0], *(p[1:] for p in s[1:])] for t, s in zip(texts, split, strict=True)]
        first = self.sizes([p[0] for p in parts])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # every later part follows a space, which belongs to it
        new = list(set().union(*(p[1:] for p in parts)) - self.known.keys())
        self.known.update(zip(new, self.sizes([" " + p for p in new]), strict=True))
        return [n + sum(map(self.known.__getitem__, p[1:])) for n, p in zip(first, parts, strict=True)]


def count_tokens(documents: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each text by the tokenizer file at ``path``.

    No begin, end or other tokens are added and nothing is cut. A null or empty text counts 0.
    A column of that name is replaced, all others are kept.
    """
    with open(path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    name = os.path.basename(path)

    def make():
        counter = _counter(name, model.value)
        return lambda texts: [pa.array(np.array(counter.counts([t or "" for t in texts.to_pylist()]), dtype=np.int64))]

    return with_columns(documents, text, "n_tokens long", make)


def token_count_report(spark, folder: str, path: str | None = None) -> DataFrame:
    """Per document of ``documents``: its bytes, its tokens and whether it exceeds 512 tokens."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = count_tokens(documents, path)
    return out.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                      (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
