"""Where jobs put layers, state and stream checkpoints.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so that reruns and
parallel runs never collide. Only a local-mode session without that setting gets a
private temporary folder, which on one machine is shared by all executor threads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises on a cluster without that setting, because a machine-local folder would not be
    visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            sc = spark.sparkContext
        except Exception as exc:  # a remote session cannot pick a folder for the cluster
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share") from exc
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
            root = tempfile.mkdtemp(prefix="strata-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/strata-runs/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store).

    Asks the Hadoop file system of a classic session; a session without a JVM gateway
    (Spark Connect) lists the path instead.
    """
    try:
        sc = spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    except Exception:
        try:
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).schema
            return True
        except AnalysisException:
            return False
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in the folder ``path``, sorted; none where it is missing."""
    if not path_exists(spark, path):
        return []
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return sorted(s.getPath().getName() for s in folder.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(folder))
