"""Where jobs keep the tables they write for themselves.

Intermediate tables go to the shared folder that the cluster names in ``spark.checkpoint.dir``
(read from the session).  Only a local session without that setting gets a fresh folder of its
own, as in tests; on a cluster the setting is required, since a machine-local folder would not
be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="facetlake-checkpoint-")
        sc.setCheckpointDir(local)
        spark.conf.set(CHECKPOINT_CONF, local)
        return local.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's own tables."""
    return f"{checkpoint_root(spark)}/facetlake/{label}-{uuid.uuid4().hex[:12]}"


def stash(df, label: str):
    """Writes ``df`` as Parquet under the checkpoint folder and returns a DataFrame reading it.

    Used where a job reads the same intermediate result many times: the plan then scans a
    table instead of recomputing the lineage at every reference, and a lost executor only
    costs a re-read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
