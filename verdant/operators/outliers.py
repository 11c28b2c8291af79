"""Local outlier probability (LoOP) of rows with numbers and categories, from exact nearest neighbours.

Numbers are centred on their median and brought to a logarithmic scale, so that slips of a decimal
point stay far away without stretching everything else. Two rows are as far apart as their largest
difference in any number. Neighbours share all categories and have values in the same columns;
where too few rows do, a row is compared with all others.

Equal rows are merged and counted. The others are dealt to grid cells, and a row first looks for its
neighbours in its own and the adjacent cells. It has found them once enough rows lie within one cell
width, for nothing outside these cells can be nearer. Rows that have not go on with cells twice as wide.

Tables of points look small on disk, where their few different numbers are stored once, and cells grow by
their neighbours. Joins of them are therefore sorted and never sent whole to every executor.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.stats import erf
from verdant.operators.distribution import finite
from verdant.session import settle

#: width of the narrowest cells, in units of the logarithmic scale
FINEST = 0.02


def _features(df: DataFrame, numeric: list[str], categorical: list[str], k: int) -> DataFrame:
    """Add ``kind`` (a number for the row's categories and missing numbers, or empty if rare) and ``x`` (its numbers, 0 where missing)."""
    clean = {c: F.when(finite(F.col(c)), F.col(c).cast("double")) for c in numeric}
    levels = df.agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i, v in enumerate(clean.values())]).first()
    x = []
    for i, v in enumerate(clean.values()):
        low, middle, high = levels[f"q{i}"] or (0.0, 0.0, 0.0)
        apart = (v - F.lit(middle)) / F.lit((high - low) or 1.0)
        x.append(F.coalesce(F.signum(apart) * F.log1p(F.abs(apart)), F.lit(0.0)))
    kind = F.to_json(F.struct(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"c{i}")
                                for i, c in enumerate(categorical)], *[v.isNull().alias(f"m{i}") for i, v in enumerate(clean.values())]))
    rows = settle(df.withColumns({"x": F.array(*x), "kind": kind}))
    common = settle(rows.groupBy("kind").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > k)
                    .select("kind", F.monotonically_increasing_id().cast("string").alias("_number")))
    return rows.join(common, "kind", "left").withColumn("kind", F.coalesce("_number", F.lit(""))).drop("_number")


def _cell(width: float, size: int, name: str) -> dict[str, Column]:
    """The grid cell of ``x``, one column for each number."""
    return {f"{name}{i}": F.floor(F.col("x")[i] / width) for i in range(size)}


def _near(rows: DataFrame, points: DataFrame, width: float, size: int) -> DataFrame:
    """All ``(id, near, apart, n)`` of rows and points at most ``width`` apart; a point doesn't count itself."""
    own, other = _cell(width, size, "own"), _cell(width, size, "other")
    rows, points = rows.withColumns(own), points.withColumns(other)
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"s{i}") for i, s in enumerate(step)]) for step in product((-1, 0, 1), repeat=size)])
    around = (rows.select("kind", *own).distinct().withColumn("step", F.explode(steps))
              .select("kind", *own, *[(F.col(f"own{i}") + F.col(f"step.s{i}")).alias(f"other{i}") for i in range(size)])
              .join(points.select("kind", *other).distinct().hint("merge"), ["kind", *other]))
    gaps = [F.abs(F.col("x")[i] - F.col("y")[i]) for i in range(size)]
    others = points.select("kind", *other, F.col("id").alias("near"), F.col("x").alias("y"), F.col("n").alias("_n"))
    return (rows.select("id", "kind", *own, "x").join(around.hint("merge"), ["kind", *own]).join(others.hint("merge"), ["kind", *other])
            .select("id", "near", (F.greatest(*gaps) if size > 1 else gaps[0]).alias("apart"),
                    (F.col("_n") - (F.col("id") == F.col("near")).cast("int")).alias("n"))
            .where((F.col("apart") <= width) & (F.col("n") > 0)))


def nearest_rows(points: DataFrame, k: int) -> DataFrame:
    """``(id, near, apart, n)``: every point's ``k`` nearest rows and those as near as the last of them.

    ``points`` has ``id``, ``kind``, the array ``x`` and ``n``, the number of equal rows. Points of the empty
    kind take neighbours of any kind. If there are fewer than ``k`` other rows, all of them are near.
    """
    candidates = points.union(points.where("kind != ''").withColumn("kind", F.lit("")).select(points.columns))
    span = points.agg(F.max(F.array_max("x")) - F.min(F.array_min("x"))).first()[0] or 0.0
    size = len((points.select("x").first() or [[]])[0])
    own = lambda width: points.groupBy("kind", *_cell(width, size, "own").values()).agg(F.sum("n").alias("n")).agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
    # a cell width on either side makes a ball of 2 ** size cells, which should hold about k rows
    width = FINEST
    while width < span and own(width) < 1 + 2 * k / 2 ** size:
        width *= 2
    found, left = [], points
    while True:
        last = width > span
        inner = Window.partitionBy("id")
        near = _near(left, candidates, width, size).withColumn("upto", F.sum("n").over(inner.orderBy("apart")))
        reach = F.min(F.when(F.col("upto") >= k, F.col("apart"))).over(inner)
        near = near.withColumn("reach", F.coalesce(reach, F.lit(width)) if last else reach)
        found.append(settle(near.where("apart <= reach").select("id", "near", "apart", "n")))
        left = settle(left.join(found[-1].select("id").distinct().hint("merge"), "id", "left_anti"))
        if last or left.isEmpty():
            return reduce(DataFrame.union, found)
        width *= 2


def loop_scores(df: DataFrame, key: list[str], numeric: list[str], categorical: list[str], k: int = 20, extent: float = 3.0) -> DataFrame:
    """``(key..., score)`` for every row of ``df``; the score is its local outlier probability.

    It tells how much further away a row's ``k`` nearest rows are than those of its neighbours. Null and
    non-finite numbers count as missing. A row with ``k`` equal ones scores 0, and so does a single row.
    """
    rows = settle(_features(df.select(*key, *numeric, *categorical), numeric, categorical, k).select(*key, "kind", "x"))
    points = settle(rows.groupBy("kind", "x").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()))
    if points.isEmpty():
        return rows.select(*key, F.lit(0.0).alias("score"))
    links = nearest_rows(points, k)
    spread = settle(links.groupBy("id").agg(F.sqrt(F.sum(F.col("n") * F.col("apart") ** 2) / F.sum("n")).alias("spread")))
    around = (links.join(spread.select(F.col("id").alias("near"), F.col("spread").alias("_spread")).hint("merge"), "near")
              .groupBy("id").agg((F.sum(F.col("n") * F.col("_spread")) / F.sum("n")).alias("usual")))
    # many equal neighbours would make any distance look large
    factor = F.coalesce(F.col("spread") / F.greatest("usual", F.lit(FINEST)) - 1, F.lit(0.0))
    factors = settle(points.join(spread.hint("merge"), "id", "left").join(around.hint("merge"), "id", "left").withColumn("factor", F.when(F.col("spread") > 0, factor).otherwise(0.0)))
    scale = extent * (factors.agg(F.sqrt(F.sum(F.col("n") * F.col("factor") ** 2) / F.sum("n"))).first()[0] or 1.0)
    score = F.greatest(F.lit(0.0), erf(F.col("factor") / F.lit(scale * math.sqrt(2))))
    return rows.join(factors.select("kind", "x", score.alias("score")).hint("merge"), ["kind", "x"]).select(*key, "score")
