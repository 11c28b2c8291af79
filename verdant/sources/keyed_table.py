"""A keyed, versioned Parquet table with idempotent latest-wins merges.

Each merge writes a complete new version folder and then a small pointer file under
the next number. The highest pointer counts and none is ever removed, so readers see either the old or the new version, never a partial
one, and re-running a merge with rows already merged yields identical content.
The latest row per key is chosen with ``max_by`` over the ordering columns, which holds
one row per key, however many rows a hot key has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import spread
from verdant.sources import fs

POINTER = "_CURRENT-"


def _pointers(spark: SparkSession, path: str) -> list[str]:
    return [n for n in fs.list_names(spark, path) if n.startswith(POINTER) and not n.endswith(".tmp")]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Name of the current version folder, or None."""
    names = _pointers(spark, path)
    return fs.read_text(spark, f"{path}/{names[-1]}").strip() if names else None


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table, or None when there is none."""
    version = current_version(spark, path)
    if version is None:
        return None
    return spark.read.parquet(f"{path}/{version}")


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (nulls lowest)."""
    cols = df.columns
    rank = F.struct(*[F.struct(F.col(o).isNotNull().alias("p"), F.col(o).alias("v")) for o in order])
    best = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge(spark: SparkSession, path: str, rows: DataFrame, key: list[str], order: list[str],
          n_rows: int | None = None) -> DataFrame:
    """Merge ``rows`` into the table at ``path`` and return the new version.

    With ``n_rows``, the number of ``rows``, the work is dealt to tasks by the size of the table.
    """
    existing = read(spark, path)
    combined = rows if existing is None else existing.select(*rows.columns).unionByName(rows)
    if n_rows is not None:
        combined = spread(combined, *key, n_rows=n_rows + (existing.count() if existing is not None else 0))
    merged = latest_per_key(combined, key, order)
    version = f"v-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(f"{path}/{version}")
    names = _pointers(spark, path)
    pointer = f"{path}/{POINTER}{int(names[-1].removeprefix(POINTER)) + 1 if names else 1:012d}"
    fs.write_text(spark, f"{pointer}.tmp", version)
    fs.rename(spark, f"{pointer}.tmp", pointer)
    return spark.read.parquet(f"{path}/{version}")
