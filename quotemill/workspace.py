"""Helpers for keeping intermediate results in shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share this machine's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory under `spark.checkpoint.dir`, initializing it if needed.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def new_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for the output of one job run."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action for each item concurrently, and raise the first failure after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
