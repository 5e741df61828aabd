"""Spark session settings and the shared folder that jobs write state and outputs to."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: How much Spark hands to Python at once, in bytes; a longer row goes alone.
BATCH_BYTES = 4 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_scratch_folders: list[str] = []


def build_session(master: str | None = None, app_name: str = "tabscore", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables that the driver and every executor can reach.

    That is ``spark.checkpoint.dir``.  Where the setting is absent, a folder inside the session's
    warehouse, which a cluster shares as well, takes its place and becomes the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tabscore-work"
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tabscore-runs/{job}/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh shared folder for intermediate data; it goes when the application ends."""
    folder = new_run_folder(spark, job)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scratch_folders.append(folder)
    return folder


def scratch_folders() -> list[str]:
    """The scratch folders that this process has made and not deleted, oldest first."""
    return list(_scratch_folders)


def delete_scratch(spark: SparkSession, folders: list[str]) -> None:
    """Deletes those of ``folders`` that ``scratch_folder`` made, once nothing reads them any more."""
    for folder in [f for f in folders if f in _scratch_folders]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _scratch_folders.remove(folder)


def written_table(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written as Parquet to a scratch folder and read back.

    Cuts the lineage, so that a lost executor never repeats the work behind it.
    """
    folder = f"{scratch_folder(spark, job)}/table"
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def small_batches(frame: DataFrame) -> DataFrame:
    """``frame``, to be mapped in Python by batches of ``BATCH_BYTES``, or what its session has set.

    Spark otherwise counts rows alone, and 10,000 long texts don't fit in a worker's memory.
    """
    if frame.sparkSession.conf.get(_BATCH_CONF, None) is None:
        frame.sparkSession.conf.set(_BATCH_CONF, str(BATCH_BYTES))
    return frame


@contextmanager
def bucketed_table(spark: SparkSession, frame: DataFrame, key: str, job: str) -> Iterator[DataFrame]:
    """``frame`` written to a scratch folder in buckets by ``key``, so that joins on ``key`` don't shuffle it.

    Only the catalog knows of buckets, so the table has a name there until the block ends.
    """
    name = f"scratch_{uuid.uuid4().hex}"
    try:
        (frame.write.format("parquet").option("compression", "zstd").option("path", f"{scratch_folder(spark, job)}/table")
         .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name))
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def finished_parts(spark: SparkSession, folder: str) -> list[str]:
    """The names of those folders in ``folder`` whose write has finished."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().getName() for status in found or ()]


def local_path(path: str) -> str | None:
    """The local filesystem path of ``path`` when it is one, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop filesystem."""
    lp = local_path(path)
    if lp is not None:
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
