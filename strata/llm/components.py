"""Connected components of a link table, with Spark joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import ensure_checkpoint_dir


def _least(links: DataFrame, both: bool) -> DataFrame:
    """Hang the neighbours of each node on its least neighbour (larger ones only, or smaller ones only)."""
    pairs = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if both else links
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    hung = pairs.join(least, "a")
    if both:
        return hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component`` (its least node).

    ``links`` holds two columns of long ids. Links are rehung in turns on the least
    neighbour until every node points at the root of its component; a node with very
    many neighbours is aggregated before it is shuffled, and its rows are joined, never
    gathered. Each turn is checkpointed, so that a lost executor costs no more than
    one turn. An empty table gives an empty result; links to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _least(links, both=True).filter("a > b").distinct()
        links = _least(links, both=False).filter("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
