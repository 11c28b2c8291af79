"""Byte-level BPE encoding and decoding of texts of any length.

Encoding is a tree reduction. A long text is halved until the parts are short, the parts are
encoded, and neighbours are joined: a window around the seam is encoded again and grows on both
sides until it ends where tokens outside cannot change. Such a place lies before a space that
follows a visible character, because no match of the split pattern spans it and none looks past
it. Decoding concatenates the bytes of the tokens up the same tree.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.batches import with_columns

#: split pattern that the rank files were made for
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 14
_SETTLED = re.compile(r"(?<=\S)(?= )")


class Coder:
    """Encoder and decoder for the lines of a rank file: token bytes in base64 and rank."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int = LEAF):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.leaf = leaf
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens])

    def _whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens are ordinary text."""
        if len(text) <= self.leaf:
            return self._whole(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, before: np.ndarray, right: str, after: np.ndarray) -> np.ndarray:
        """Token ids of ``left + right`` from those of its parts."""
        size, start, end = 32, None, None
        while start is None or end is None:
            size *= 2
            if start is None:
                low = max(0, len(left) - size)
                cuts = [m.start() for m in _SETTLED.finditer(left, low)]
                start = cuts[-1] if cuts else 0 if low == 0 else None
            if end is None:
                cut = _SETTLED.search(right, 0, size)
                end = cut.start() if cut else len(right) if size >= len(right) else None
        redone = self._whole(left[start:] + right[:end])
        return np.concatenate([before[:len(before) - self._count(before[::-1], left[start:])], redone,
                               after[self._count(after, right[:end]):]])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of token ids."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> Coder:
    """One coder a worker process, kept from task to task."""
    return Coder(ranks)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(documents: DataFrame, ranks: bytes, text: str = "text", round_trip: bool = False) -> DataFrame:
    """Add ``tokens``, the token ids of each text; a null or empty text has none.

    With ``round_trip``, ``decoded`` holds the bytes that the ids decode to. Columns of these names
    are replaced, all others kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def make():
        coder = _coder(shared.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = [coder.encode(t) for t in _texts(texts)]
            return [_lists(ids), *([pa.array([coder.decode(i) for i in ids], pa.binary())] if round_trip else [])]
        return run

    return with_columns(documents, text, "tokens array<int>" + ", decoded binary" * round_trip, make)


def decode(tokenized: DataFrame, ranks: bytes, tokens: str = "tokens") -> DataFrame:
    """Add ``text``, the text of each row's token ids; null ids give a null text, broken UTF-8 is replaced."""
    shared = tokenized.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared.value)
        for ids in batches:
            yield pa.array([None if i is None else coder.decode(np.array(i, dtype=np.int64)).decode("utf-8", "replace")
                            for i in ids.to_pylist()], pa.string())

    return tokenized.withColumn("text", F.arrow_udf(run, "string")(tokenized[tokens]))


def round_trip_report(spark, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Per document of ``documents``: number of tokens, a digest of its token ids and one of the decoded bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = encode(documents, read_ranks(ranks_file), round_trip=True)
    ids = F.concat_ws(" ", F.col("tokens").cast("array<string>"))
    return out.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
