"""URL filters: allow and block rules for hosts and path prefixes.

A URL is expanded into the suffixes of its host and the prefixes of its path that are as long as those
of some rule. Expressions meet the rules on the first bytes of their digest; the full digest then
decides, and the longest fitting rule wins. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of a digest that rules and expressions are joined on.
SHORT = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _labels(host: str) -> Column:
    """How many parts the dots of a host make."""
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Every page with ``host``, ``path``, the winning ``rule`` (null if none fits) and its ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the path
    starts with the rule's path; the longest wins, then the one with the longer host, then ``block`` before
    ``allow``. Pages keep their other columns and repeated rows; equal URLs are judged once. A null URL,
    or one without ``://``, has an empty host and path, which only a rule with an empty host fits. The different
    sizes of rules (labels of the host, length of the path) are read first, so that a URL gives one expression for each size that
    fits it, however long it is.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                         _labels("host").alias("labels"), "verdict", _digest(F.col("host"), F.col("path")).alias("full"))
    rules = rules.withColumn("short", F.left("full", F.lit(SHORT)))
    sizes = rules.select("labels", "path_length").distinct().sort("labels", "path_length").collect()
    sizes = F.array(*[F.struct(F.lit(r[0]).alias("labels"), F.lit(r[1]).alias("length")) for r in sizes]).cast("array<struct<labels:int,length:int>>")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    urls = pages.select("host", "path").distinct().withColumn("labels", _labels("host"))
    fitting = F.filter(sizes, lambda size: (size["labels"] <= F.col("labels")) & (size["length"] <= F.length("path")))
    urls = urls.select("host", "path", F.explode(fitting).alias("size"))
    suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("size.labels"))
    urls = urls.withColumn("digest", _digest(suffix, F.substring("path", F.lit(1), F.col("size.length"))))
    met = urls.withColumn("short", F.left("digest", F.lit(SHORT))).join(rules, "short").filter("digest = full")
    order = F.struct(F.length("rule"), "host_length", "verdict", "rule")
    best = met.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(*[pages[c] for c in pages.columns], F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
