"""Cutting the lineage of iterative jobs through the cluster's shared checkpoint folder.

Iterative algorithms (ranking, component labelling) build a longer plan on
every round. Checkpointing writes the current state to the folder named by
``spark.checkpoint.dir`` -- a shared, fault-tolerant location -- so a lost
executor costs one round's recomputation, not the whole history.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Read from the SparkContext or ``spark.checkpoint.dir``. When neither is
    set and the session runs in local mode, a fresh folder is created and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="refinery-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, object store) before running iterative jobs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short plan."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
