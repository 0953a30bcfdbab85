"""Mixing sources to target weights by Pareto order sampling.

Every document first gets its certain whole copies. What is left of a source's target is
drawn without repeats: each document has its own chance of one more copy, documents are
ranked by random odds divided by the odds of that chance, and the first ones are taken
until the target is used up. All steps are joins, aggregates and windows over
small groups, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from strata.sources.storage import ensure_checkpoint_dir

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is repeated at most so often.
MOST_COPIES = 3
#: Texts of fewer words have a smaller chance of an additional copy, in proportion.
FULL_WORDS = 64
#: Documents of a source that are ranked together, about.
RANKED = 20_000
#: Sources whose totals are sent to all tasks; more are joined by shuffling.
SENT_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _level(amount: Column, cap: Column, weight: Column, window) -> Column:
    """The level at which ``least(cap, level * weight)`` adds up to ``amount``.

    ``window`` orders the rows by cap / weight. Taking the rows below as full, each row
    gives a level; the right one is the highest.
    """
    before = F.coalesce(F.sum(cap).over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(weight).over(window.rowsBetween(W.currentRow, W.unboundedFollowing))
    return F.try_divide((amount - before).cast("double"), rest.cast("double"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the size of every document.

    The targets share the size of all documents by weight. One stops at ``most`` times its
    source's size and the others share the excess. The windows run over one row per source.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
    total, cap = F.sum("source_size").over(W.partitionBy()), F.col("source_size") * most
    table = table.withColumn("total", total).withColumn("cap", cap)
    level = _level(F.col("total"), F.col("cap"), F.col("weight"), W.orderBy(F.col("cap") / F.col("weight"), "source"))
    table = table.withColumn("level", level)
    target = F.least(F.col("cap").cast("double"), F.max("level").over(W.partitionBy()) * F.col("weight"))
    return table.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _with(rows: DataFrame, facts: DataFrame, few: bool) -> DataFrame:
    """Add the facts of its source to every row; a null source is a source too."""
    facts = facts.withColumnRenamed("source", "of")
    return rows.join(F.broadcast(facts) if few else facts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """One row per document with its copies in the mix.

    Columns: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of the source,
    ``copies`` (0 to ``most``) and ``taken`` (copies times size). Documents are taken whole,
    so a source misses its target by less than its smallest documents, or by half of its
    longest one where it has few. The same rows and seed give the same mix. Null and empty
    texts have size 0 and are never taken; a null source counts as a source.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = rows.select("*", F.least("size", F.lit(FULL_WORDS)).alias("class"), chance.alias("random"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    targets = source_targets(rows, weights, most).checkpoint()
    few = targets.count() <= SENT_SOURCES

    share = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    targets = targets.withColumn("whole", F.least(F.floor(share + 1e-9), F.lit(most)))
    left = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    classes = _with(rows.filter("size > 0").groupBy("source", "class").agg(F.sum("size").alias("words")), targets.withColumn("left", left), few)
    level = _level(F.col("left"), F.col("words"), F.col("words") * F.col("class"), W.partitionBy("source").orderBy(F.desc("class")))
    levels = classes.withColumn("level", level).groupBy("source").agg(F.max("level").alias("level"))
    rows = _with(rows, _with(targets.withColumn("left", left), levels, few), few)
    odds = F.least(F.col("level") * F.col("class"), F.lit(1.0))
    rows = rows.withColumn("odds", F.when(F.col("size") == 0, 0.0).otherwise(F.coalesce(odds, F.lit(0.0))))
    rows = rows.withColumn("certain", F.col("odds") >= 1 - 1e-9)
    ratio = F.col("random") / (1 - F.col("random")) * (1 - F.col("odds")) / F.col("odds")
    rows = rows.withColumn("rank", F.when((F.col("odds") > 0) & ~F.col("certain"), ratio / (1 + ratio)))

    bins = max(16, rows.count() // RANKED)
    rows = rows.withColumn("bin", F.floor(F.col("rank") * bins))
    drawn = rows.filter("rank is not null")
    certain = rows.groupBy("source").agg(F.sum(F.when(F.col("certain"), F.col("size")).otherwise(0)).alias("sure"))
    sums = _with(_with(drawn.groupBy("source", "bin").agg(F.sum("size").alias("words")), targets.withColumn("left", left).select("source", "left"), few), certain, few)
    upto = F.sum("words").over(W.partitionBy("source").orderBy("bin"))
    sums = sums.withColumn("room", F.col("left") - F.col("sure") - upto + F.col("words"))
    cuts = sums.filter("words > room").groupBy("source").agg(F.min("bin").alias("cut"), F.max_by("room", -F.col("bin")).alias("room"))
    rows = _with(rows, cuts, few)
    at_cut = rows.filter("bin = cut").withColumn("upto", F.sum("size").over(
        W.partitionBy("source").orderBy("rank", "doc_id", "row").rowsBetween(W.unboundedPreceding, W.currentRow)))
    rest = rows.filter("bin is null or cut is null or bin != cut").withColumn(
        "drawn", F.coalesce(F.col("certain") | (F.col("rank").isNotNull() & (F.col("cut").isNull() | (F.col("bin") < F.col("cut")))), F.lit(False)))
    rows = rest.unionByName(at_cut.withColumn("drawn", F.col("upto") <= F.col("room")).drop("upto")).checkpoint()

    gap = rows.groupBy("source").agg(F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).alias("had"))
    spare = _with(rows.filter("not drawn and rank is not null"), gap, few)
    miss = F.abs(F.col("left") - F.col("had") - F.col("size"))
    last = spare.filter(miss < F.abs(F.col("left") - F.col("had"))).groupBy("source").agg(
        F.min_by("row", F.struct(miss, F.col("rank"), F.col("row"))).alias("last"))
    rows = _with(rows, last, few)
    extra = (F.col("drawn") | F.coalesce(F.col("row") == F.col("last"), F.lit(False))).cast("long")
    copies = F.when(F.col("size") > 0, F.least(F.col("whole") + extra, F.lit(most))).otherwise(0).cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mix_documents(documents: DataFrame, copy: str | None = None, **options) -> DataFrame:
    """The documents of the mix, each as often as :func:`plan_mix` says.

    Rows that share a ``doc_id`` are repeated alike, and rows without one are left out. ``copy`` names a column to add that numbers
    the copies from 1.
    """
    copies = plan_mix(documents, **options).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    picked = documents.join(copies, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return picked.select(*documents.columns, *([F.col("__copy").alias(copy)] if copy else []))
