"""Spark session helpers and the shared work folder.

Jobs that write files (snapshots, the star, rankings, streaming progress) put
them under a folder the whole cluster can see.  That folder is the session's
checkpoint directory (``spark.checkpoint.dir``); each job takes a fresh,
uniquely named sub-folder of it.  Only on a local master, where no shared
folder is configured, a private temporary folder is created instead.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "vitrine", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution is on so that join strategies, partition counts and
    skewed partitions are decided from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset and the master is local, a private temporary folder is created
    and registered; on a cluster an unset directory is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="vitrine-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, named after its purpose."""
    return f"{checkpoint_root(spark)}/vitrine-work/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in a fresh shared folder and read it back.

    This cuts the lineage: later uses read the stored rows instead of
    recomputing them, and a lost executor cannot change values computed with
    non-deterministic functions (such as row positions).  With ``by``, the last column, each of
    its values gets a folder, so that a filter on it reads no other rows.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=by)
    if _SCOPES:
        _SCOPES[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SCOPES: list[list[str]] = []


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on leaving the block, the intermediate folders ``materialize`` wrote inside it.

    Only folders this process created inside the block are removed, so a
    long-running job (a stream's micro-batches) does not accumulate them.
    DataFrames read from those folders must not be used after the block.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield made
    finally:
        _SCOPES.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(conf).delete(jpath, True)
