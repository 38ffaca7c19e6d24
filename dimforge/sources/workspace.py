"""The shared folder that jobs write intermediate tables, checkpoints and stores into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    ``spark.checkpoint.dir`` names a folder every executor can reach; jobs that
    need to cut lineage or keep state write below it. A folder set with
    ``SparkContext.setCheckpointDir`` is accepted as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            root = checkpoint.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/dimforge/{name}-{uuid.uuid4().hex[:12]}"
