"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate
size statistics, so that it is broadcast only when it is actually small.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import settings
from orderloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so that they do not accumulate during long runs."""
    with Folder(spark, _get_run_folder(spark)).temporary("scope") as location:
        token = _scope.set(location)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


def materialize_job(
    spark: SparkSession, prefix: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job and keep only its final result as a scratch table.

    Shuffle files are cleaned up after each step is written, and intermediate tables after the result is written.
    """
    path = new_scratch_path(spark, prefix)
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_read_back(job(), path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    with _lock:
        shared_folder = get_shared_folder(spark)
        run_key = (spark.sparkContext.applicationId, shared_folder)
        if run_key not in _run_folders:
            _run_folders[run_key] = Folder(spark, shared_folder).until_exit("orderloom")
        return _run_folders[run_key]
