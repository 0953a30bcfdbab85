"""The operators applied to a folder of Parquet tables: one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import clusters, digests, divergence, mixing, near_duplicates, pieces, quality, repeats, urls, vectors, windows

#: Hosts and paths that are let in or kept out.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of all sources at their target weights."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    rows = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.coalesce("text", F.lit(b""))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality.fit_quality(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.LEAST_SCORE).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document under seeded merge-dropout."""
    return pieces.encode_documents(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides on each page's URL, and how."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited version and of the next document."""
    return digests.compare_with_next(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each embedding belongs to."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, how far it is from the centroid, and how tight the clusters are."""
    assigned, centroids = clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    known = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.expr("try_sum(inertia) over ()").alias("inertia"),
                             F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the sources of each language apart: other sources by distance, and typical terms."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of words that an earlier one has."""
    rows = windows.remove_repeated_windows(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
