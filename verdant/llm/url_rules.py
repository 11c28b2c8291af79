"""Allow or block URLs by rules for hosts and paths.

Each URL is expanded into every combination of a host suffix and a path prefix that a rule could
name. The expressions meet the rules in an equi-join on a short prefix of their digests; the full
digest confirms the match, and of all rules that fit the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.rows import column, fresh, numbered

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8
DEFAULT = "allow"
#: verdict, host and path of the rules of the report
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``; columns of these names are replaced.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all subdomains if the
    path starts with the rule's. The longest fitting rule wins, then the one with the longer host;
    of equal rules, ``block`` wins. Without a fitting rule, ``rule`` is null and the URL is allowed.
    """
    row, best = fresh(pages, "row"), fresh(pages, "best")
    rules = rules.dropna(subset=["verdict", "host", "path"])
    # how many labels and which path lengths rules have bounds the expressions that can match
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))), F.sort_array(F.collect_set(F.length("path")))).first()
    host, path = host_and_path(column(pages, url))
    urls = numbered(pages.withColumns({"host": host, "path": path}), row)
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -k) for k in range(1, (shape[0] or 0) + 1)]))
    paths = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in shape[1]])
    expanded = urls.select(column(urls, row).alias("row"), F.explode(hosts).alias("suffix"), paths.alias("paths"))
    expanded = expanded.select("row", "suffix", F.explode("paths").alias("start")).where("start IS NOT NULL")
    digest = lambda host, path: F.sha2(F.concat_ws("\n", host, path), 256)
    short = F.substring("digest", 1, PREFIX_DIGITS)
    asked = expanded.select("row", digest("suffix", "start").alias("digest")).withColumn("short", short)
    known = rules.select("verdict", digest("host", "path").alias("full"), F.length(F.concat("host", "path")).alias("length"),
                         F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"))
    known = known.withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
    fits = asked.join(known, "short").where("digest = full").groupBy(F.col("row").alias(row)).agg(
        F.max(F.struct("length", "host_length", "rule", "verdict")).alias(best))
    out = urls.join(fits, row, "left")
    won = column(out, best)
    return out.withColumns({"rule": won["rule"], "verdict": F.coalesce(won["verdict"], F.lit(DEFAULT))}).drop(row, best)


def url_report(spark, folder: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
