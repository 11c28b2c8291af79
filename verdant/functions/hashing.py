"""Seeded, partition-independent hashing.

``h(salt, key)`` is the first 13 hex digits of ``md5('<seed>:<salt>:<key parts>')``
read as an integer (52 bits). Unlike ``rand`` it depends only on the key, so splits,
folds and noise built on it do not change when the data is repartitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def seeded_hash(salt: str, *parts: Column, seed: int = 42) -> Column:
    """First 13 hex digits of md5('<seed>:<salt>:<parts>') as a bigint."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform(salt: str, *parts: Column, seed: int = 42) -> Column:
    """A value in (0, 1) from the seeded hash."""
    return (seeded_hash(salt, *parts, seed=seed).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def standard_normal(salt1: str, salt2: str, *parts: Column, seed: int = 42) -> Column:
    """Box-Muller draw from two seeded uniforms."""
    u1 = uniform(salt1, *parts, seed=seed)
    u2 = uniform(salt2, *parts, seed=seed)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def row_key(specimen_id: Column, ingested_at: Column) -> list[Column]:
    """Key parts of a specimen delivery: id and ingest time in epoch microseconds."""
    return [specimen_id, F.unix_micros(ingested_at)]
