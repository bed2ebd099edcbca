"""Where jobs stage their outputs.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor can reach them; a machine-local temporary folder would not
survive the loss of the machine. The setting is read from the session and is
never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/examlake/{label}-{uuid.uuid4().hex[:12]}"
