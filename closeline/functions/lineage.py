"""Materialise an intermediate result once when a job reads it more than once.

Uses Spark's reliable checkpoint, written under the checkpoint directory the
cluster names (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``),
so the data survives the loss of an executor and the plan below it is not
recomputed by every later action.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session; an error if none is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (a shared folder on the cluster)"
        )
    return found


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory now and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the session's shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{job}/{uuid.uuid4().hex}"


def default_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` puts its output for the tables at ``source`` if the caller names no place.

    The same on every run, so a rerun replaces what the last one left, and a
    stream goes on where it stopped. It lies in the shared folder that
    ``spark.checkpoint.dir`` names.
    """
    # Spark appends a folder of the session to the one that was set
    shared = posixpath.dirname(checkpoint_dir(spark).rstrip("/"))
    return f"{shared}/outputs/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
