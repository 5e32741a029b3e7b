"""Session-level helpers: where jobs may write shared intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Tables that jobs write (profiles, samples, streaming state) live below this
    folder, so every executor can read them and a lost executor does not lose
    them.  The setting is read from the session; it is an error when unset,
    because a machine-local folder would break on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/{name}/run-{uuid.uuid4().hex}"
