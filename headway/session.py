"""Session settings and shared storage that every job relies on."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs assume.

    All payload and document times are local wall-clock values held as UTC,
    so the session zone must be UTC for hours, dates and formatting to show
    the written digits. Adaptive execution re-plans joins and splits skewed
    shuffle partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which a cluster points at shared storage. Only a local-mode session, whose
    disk is the whole cluster's, falls back to a fresh folder of its own.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf and spark.sparkContext.master.startswith("local"):
        # In local mode the machine's own disk is the whole cluster's storage.
        import tempfile

        conf = tempfile.mkdtemp(prefix="headway-")
        spark.sparkContext.setCheckpointDir(conf)
        conf = spark.sparkContext.getCheckpointDir() or conf
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster"
        )
    return conf.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """The results of steps that do not need each other, run at the same time.

    Their jobs share the cores, which one of them alone would often leave idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly remote) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on the (possibly remote) file system."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def date_files_in_order(spark: SparkSession, folders: list[str]) -> None:
    """Give the files of each folder a later modification time than those of the folder before.

    File streams take files in this order. The times end now and are a
    millisecond apart, so files dated by a later call come after all of these.
    """
    now = int(time.time() * 1000)
    for i, folder in enumerate(folders):
        fs, p = _fs(spark, folder)
        for status in fs.listStatus(p):
            fs.setTimes(status.getPath(), now - len(folders) + 1 + i, -1)


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
