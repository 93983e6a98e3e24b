"""Working folders for job outputs.

Jobs that write tables, models or stream checkpoints need a folder every
executor can see. The session's ``spark.checkpoint.dir`` names that shared
folder on a cluster; each run takes a fresh, uniquely named subfolder of it,
so no run ever deletes or overwrites another's output. Only when the session
names no checkpoint folder (a local test session) is a private temporary
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CONF_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="recflow-")
        spark.conf.set(_CONF_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    path = _join(root, "recflow", f"{name}-{uuid.uuid4().hex[:12]}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back.

    For a table that several parts of a job read: it is worked out once, and it
    survives lost executors.
    """
    path = fresh_dir(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
