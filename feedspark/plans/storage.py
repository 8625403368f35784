"""Where jobs write: the lake folder and lineage cuts.

Jobs that write take an explicit ``lake_dir``.  Without one, the folder is
taken from the session: ``spark.feedspark.lakeDir`` if set, else a
``feedspark-lake`` folder under ``spark.checkpoint.dir`` (the shared folder
the cluster names for checkpoints).  Only a local-mode session with neither
setting gets a fresh scratch folder of its own; on a cluster that is an
error, because a machine-local folder is not shared by the executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir (or spark.feedspark.lakeDir) to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="feedspark-local-")
        sc.setCheckpointDir(_LOCAL_SCRATCH[app] + "/checkpoints")
    return _LOCAL_SCRATCH[app] + "/checkpoints"


def lake_root(spark: SparkSession, lake_dir: str | None = None) -> str:
    if lake_dir:
        return lake_dir.rstrip("/")
    configured = spark.conf.get("spark.feedspark.lakeDir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/feedspark-lake"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
