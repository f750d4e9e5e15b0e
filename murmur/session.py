"""Session helpers: the shared work folder and recommended settings.

Jobs that write intermediate tables, stream checkpoints or saved models put them
under the folder the session names in ``spark.checkpoint.dir`` (a shared file
system on a cluster). The folder is read from the session; only a local session
without one gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a production session should carry; jobs do not force them.
# Shuffle partitions start high and AQE coalesces them to ~128 MB each, so one
# setting serves both a small day and the whole history; RocksDB keeps large
# streaming state (exact window counts, record keys) off the JVM heap, and
# changelog checkpointing uploads only what changed per micro-batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (then ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stores and models, the same one for a whole session.

    This is ``spark.checkpoint.dir``, or else the context's checkpoint folder. A local
    session without either gets one new folder under the system temp dir; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path and not context._jsc.sc().getCheckpointDir().isDefined():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="murmur-work-"))
    if not path:
        path = context._jsc.sc().getCheckpointDir().get()
    elif not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a folder of its own and read it back, so that later steps never compute it again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the new folder is removed at the end of the block, so nothing lazy may read the table after it."""
    context, path = df.sparkSession.sparkContext, new_run_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one named parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
