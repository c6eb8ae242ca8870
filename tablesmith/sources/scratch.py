"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tablesmith.sources.filesystem import Location, ManagedFolder

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Disabling dictionary encoding speeds up writes and makes file size a safer estimate for broadcast decisions.
_SCRATCH_WRITE_OPTIONS = {**NO_SUCCESS_MARKER, "parquet.enable.dictionary": "false"}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    root = get_checkpoint_root(spark)
    with _lock:
        if (app_id, root) not in _application_folders:
            folder = ManagedFolder(spark, root, "tablesmith")
            folder.remove_at_exit()
            _application_folders[app_id, root] = folder.path
    return _application_folders[app_id, root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else at application exit."""
    return f"{_scope.get() or _get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    folder = ManagedFolder(spark, _get_application_dir(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage, lets each consumer prune columns, and gives the planner the actual size.
    """
    return _store(rows, scratch_path(rows.sparkSession, "stage"))


def materialize_sized(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the size on disk in bytes."""
    path = scratch_path(rows.sparkSession, "stage")
    return _store(rows, path), sum(Location(rows.sparkSession, path).sizes().values())


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate files.

    The job's first argument must be a DataFrame. Its scratch tables are deleted when it ends, and each step's shuffle
    files as soon as that step's table is written.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, "result")
        with scratch_scope(spark), _eager_shuffle_cleanup(spark):
            return _store(job(rows, *args, **kwargs), path)

    return wrapper


def frees_scratch(job: Callable[..., None]) -> Callable[..., None]:
    """Decorate a job to delete its scratch tables when it ends. Its first argument must be a DataFrame or a store."""

    @wraps(job)
    def wrapper(df_or_store, /, *args, **kwargs) -> None:
        with scratch_scope(
            df_or_store.sparkSession
            if isinstance(df_or_store, DataFrame)
            else df_or_store.spark
        ):
            job(df_or_store, *args, **kwargs)

    return wrapper


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which otherwise remain until the driver runs garbage collection."""
    with _lock:
        owns_setting = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        )
        _shuffle_cleanup_refcounts[spark] += owns_setting
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            _shuffle_cleanup_refcounts[spark] -= owns_setting
            if owns_setting and not _shuffle_cleanup_refcounts[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")
