"""Session-level helpers: the shared work folder.

Jobs that store tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors.
The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when none is configured: set ``spark.checkpoint.dir`` (or call
    ``SparkContext.setCheckpointDir``) to a folder all executors can reach.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return found


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/clicklake/{label}-{uuid.uuid4().hex[:12]}"
