"""Where jobs keep their outputs, checkpoints and streaming progress.

On a cluster this is a shared folder: the one the cluster names in
``spark.checkpoint.dir``.  A job can also be given an explicit folder.
Without either, the session's warehouse folder (``spark.sql.warehouse.dir``,
where the catalog keeps managed tables) is used.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession, root: str | None = None) -> str:
    """The job folder: ``root`` if given, else ``<spark.checkpoint.dir>/tidyspark``."""
    if root:
        return root.rstrip("/")
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not base:
        raise RuntimeError("no workspace: pass a folder or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/tidyspark"


def run_id() -> str:
    """A sortable identifier of one run: milliseconds since the epoch and a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
