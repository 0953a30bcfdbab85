"""Shared storage locations taken from the session.

Checkpoints and staging data must live on storage every executor can reach.
The session names it in ``spark.checkpoint.dir``; when that is unset the
warehouse directory (``spark.sql.warehouse.dir``) is used instead, never a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging data of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keeps a directory that is already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, kind: str, key: str | None = None) -> str:
    """A folder under the checkpoint root for one job: fixed for a ``key``, else new."""
    return _join(checkpoint_root(spark), "strata", kind, key or uuid.uuid4().hex)
