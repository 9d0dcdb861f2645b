"""Where jobs write their side outputs.

Jobs that export files or quarantine records write below the shared folder the
cluster names in ``spark.checkpoint.dir`` unless the caller passes a target.
That folder lives on shared storage on a cluster, so outputs survive the loss
of any executor.  Each call gets a fresh sub-folder, so runs never overwrite
each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``
    (or via ``SparkContext.setCheckpointDir``); without one this raises.  A
    ``local`` session, whose executors share the driver's disk, gets a fresh
    scratch folder instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="textloom-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the side outputs of one run of ``job``."""
    return f"{checkpoint_root(spark)}/textloom-output/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that the session reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote below :func:`new_output_dir` and no longer reads."""
    if f"{checkpoint_root(spark)}/textloom-output/" not in path:
        raise ValueError(f"not a folder of this run: {path}")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
