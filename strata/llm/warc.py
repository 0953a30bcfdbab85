"""WARC archives on shared storage, and a Merkle audit of their replicas.

Pages are written as records of plain WARC files, gzip-compressed as a whole, one file per segment. For an audit
the records of each file are hashed where they lie, then ranges of offsets, then segments, up
to one root. Replicas with equal roots are equal; otherwise only the branches that differ are
followed down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.storage import ensure_checkpoint_dir

#: Bytes of text that a segment holds, about.
SEGMENT = 8 << 20
#: Bytes of the shortest offset range, and ranges (or segments) under one node.
RANGE, FANOUT = 64 << 10, 16
LENGTH = re.compile(rb"(?i)\r\nContent-Length: *(\d+)")
IDENTIFIER = re.compile(rb"(?i)\r\nWARC-Record-ID: *<([^>]*)>")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC resource records in a new folder.

    Records lie in order of ``page_id`` in their segment. Null pages become empty records, and a URL's
    control characters and spaces are percent-encoded, as a header can't hold them.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    segments = max(1, (pages.agg(F.sum(size)).first()[0] or 0) // SEGMENT)
    uri = F.coalesce("url", F.lit(""))
    for code in (*range(33), 127):
        uri = F.replace(uri, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
                         F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
                         F.concat(F.lit("WARC-Target-URI: "), uri), F.lit(f"WARC-Date: {date}"),
                         F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), size))
    records = pages.select(F.pmod(F.xxhash64("page_id"), F.lit(segments)).alias("segment"), "page_id",
                           F.concat(header, F.lit("\r\n\r\n"), F.coalesce("html", F.lit(""))).alias("value"))
    records = records.repartition("segment").sortWithinPartitions("segment", "page_id", "value")
    records.select("segment", "value").write.partitionBy("segment").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def records(content: bytes) -> Iterator[tuple[int, int, str, bytes]]:
    """Offset, length, identifier and bytes of the records in a file; damaged framing ends in one last record."""
    at = 0
    while at < len(content):
        head = content.find(b"\r\n\r\n", at)
        length = LENGTH.search(content, at, head + 2) if head >= 0 else None
        end = head + 8 + int(length[1]) if length else len(content)
        end = end if end <= len(content) and content[end - 4 : end] == b"\r\n\r\n" else len(content)
        name = IDENTIFIER.search(content, at, max(head, at) + 2)
        yield at, end - at, name[1].decode(errors="replace") if name else "", content[at:end]
        at = end


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``segment``, ``offset``, ``length``, ``record_id`` and ``digest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["segment", "offset", "length", "record_id", "digest"]
        for batch in batches:
            for segment, content in zip(batch.column("segment").to_pylist(), batch.column("content"), strict=True):
                rows = [(segment, at, n, name, hashlib.sha256(data).digest()) for at, n, name, data in records(gzip.decompress(content.as_py()))]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    segment = F.regexp_extract("path", "/segment=([0-9]+)/", 1).cast("long")
    return files.select(segment.alias("segment"), "content").mapInArrow(
        run, "segment long, offset long, length long, record_id string, digest binary")


def _steps(found: list[DataFrame]) -> list[tuple[str, int]]:
    """How nodes join into larger ones, level by level: by offset within a segment, then by segment."""
    largest = [f.agg(F.coalesce(F.max("offset"), F.lit(0)), F.coalesce(F.max("segment"), F.lit(0))).first() for f in found]
    offset, segment = (max(row[i] for row in largest) for i in (0, 1))
    steps, offset = [("place", RANGE)], offset // RANGE
    while offset:
        steps, offset = [*steps, ("place", FANOUT)], offset // FANOUT
    while segment:
        steps, segment = [*steps, ("segment", FANOUT)], segment // FANOUT
    return steps


def _up(nodes: DataFrame, column: str, width: int) -> DataFrame:
    """Nodes with the place that they had themselves as ``own``, and the place of their parent."""
    return nodes.withColumn("own", F.col(column)).withColumn(column, F.floor(F.col(column) / width))


def hash_tree(found: DataFrame, steps: list[tuple[str, int]]) -> list[DataFrame]:
    """The levels of a Merkle tree over records, leaves first; each has ``segment``, ``place`` and ``digest``.

    A parent's digest covers the places and digests of its children in order. It has no more
    children than records start in its range of offsets, or ``FANOUT``.
    """
    leaf = F.sha2(F.concat_ws("|", "length", "record_id", F.hex("digest")), 256)
    levels = [found.select("segment", F.col("offset").alias("place"), leaf.alias("digest"))]
    for step in steps:
        children = F.to_json(F.sort_array(F.collect_list(F.struct("own", "digest"))))
        levels.append(_up(levels[-1], *step).groupBy("segment", "place").agg(F.sha2(children, 256).alias("digest")).checkpoint())
    return levels


#: What a record that has only moved keeps.
WHOLE = ("segment", "record_id", "digest")


def _numbered(found: DataFrame, *by: str) -> DataFrame:
    """Records with their number (``nth``) among those that are alike in some columns."""
    return found.withColumn("nth", F.row_number().over(Window.partitionBy(*by).orderBy("offset")))


def audit_replicas(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """The records in which a replica differs from the original archive, if any.

    Columns: ``segment``, ``offset``, ``length``, ``record_id`` and ``status`` (``changed``, ``missing`` from the replica,
    or ``unexpected`` in it). Where the roots are equal no branch is looked at. A record whose length changed
    moves the ones behind it. Those are still whole, so they are found again by identifier and digest and not reported. A record
    whose identifier was damaged is missing under the old one and unexpected under the new one.
    """
    ensure_checkpoint_dir(spark)
    found = [read_records(spark, path).checkpoint() for path in (original, replica)]
    steps = _steps(found)
    trees = [hash_tree(f, steps) for f in found]
    wrong = None
    for i in range(len(steps), -1, -1):
        mine, theirs = (tree[i] for tree in trees)
        if wrong is not None:
            mine, theirs = (_up(side, *steps[i]).join(wrong, ["segment", "place"], "left_semi").withColumn(steps[i][0], F.col("own")).drop("own")
                            for side in (mine, theirs))
        both = mine.join(theirs.withColumnRenamed("digest", "other"), ["segment", "place"], "full")
        wrong = both.filter(~F.col("digest").eqNullSafe(F.col("other"))).select("segment", "place").checkpoint()
        if wrong.isEmpty():
            break
    wrong = wrong.withColumnRenamed("place", "offset")
    mine, theirs = (_numbered(f.join(wrong, ["segment", "offset"], "left_semi"), *WHOLE) for f in found)
    mine, theirs = (_numbered(side.join(other, [*WHOLE, "nth"], "left_anti"), "segment", "record_id") for side, other in ((mine, theirs), (theirs, mine)))
    theirs = theirs.select("segment", "record_id", "nth", F.col("offset").alias("other_offset"), F.col("length").alias("other_length"))
    status = F.when(F.col("other_length").isNull(), "missing").when(F.col("length").isNull(), "unexpected").otherwise("changed")
    return mine.join(theirs, ["segment", "record_id", "nth"], "full").select(
        "segment", F.coalesce("offset", "other_offset").alias("offset"), F.coalesce("length", "other_length").alias("length"), "record_id", status.alias("status"))
