"""Where jobs keep materialised intermediates and the tables they write.

Everything lives under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a shared file system every executor can reach. A session
without one uses a folder in its warehouse, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a cluster session should carry for these jobs; local tests use them too.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint and return the copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
