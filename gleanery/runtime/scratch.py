"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gleanery.runtime.filesystem import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Limits on the GC runs that trigger shuffle cleanup: minimum interval and maximum share of time.
MIN_GC_INTERVAL_SECONDS = 10
MAX_GC_TIME_FRACTION = 0.05

_lock = threading.RLock()
_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)
_shuffle_cleanup_active: ContextVar[bool] = ContextVar(
    "an enclosing block frees shuffles", default=False
)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
        )
        if not folder and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
            )
        folder = folder or TemporaryFolder(spark, tempfile.gettempdir()).path
        if context.getCheckpointDir() is None:
            # Spark's iterative algorithms only truncate lineage if a checkpoint directory is set.
            context.setCheckpointDir(folder)
        return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid4().hex[:12]}"


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        shared_folder = ensure_shared_folder(spark)
        if shared_folder not in _application_folders:
            _application_folders[shared_folder] = TemporaryFolder(spark, shared_folder)
        return _application_folders[shared_folder]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged inside the block on exit. Results must be written out before then."""
    folder = TemporaryFolder(spark, ensure_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def freeing_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger driver GC periodically during the block so that Spark deletes unused shuffle files.

    Spark only deletes them after a GC in the driver JVM, which is nearly idle during a fit.
    ``spark.cleaner.periodicGC.interval`` (30 minutes) can't be changed in a running session.
    """
    if _shuffle_cleanup_active.get():
        yield
        return
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        gc_seconds = 0.0
        while not stop_event.wait(
            max(MIN_GC_INTERVAL_SECONDS, gc_seconds / MAX_GC_TIME_FRACTION)
        ):
            start = time.monotonic()
            spark._jvm.System.gc()
            gc_seconds = time.monotonic() - start

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    token = _shuffle_cleanup_active.set(True)
    try:
        yield
    finally:
        _shuffle_cleanup_active.reset(token)
        stop_event.set()
        gc_thread.join()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch folder and read it back.

    This truncates the lineage, freezes partition-dependent values such as row numbers, and gives
    the optimizer the actual size. Unlike a checkpoint, it supports column pruning.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables that it staged."""
    path = scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write_and_read(compute(), path)


class IterationCheckpointer:
    """Stages each iteration's state, deleting the previous state once the new one is written."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Like ``stage``, but invalidates the DataFrame returned by the previous call."""
        spark = df.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, _get_current_folder(spark).path)
        staged = _write_and_read(df, f"{self._folder.path}/state")
        if previous_folder:
            previous_folder.remove()
        return staged


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
