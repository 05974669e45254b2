"""Helpers for scratch space on shared storage and for running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starload.sources.files import HadoopFileSystem

S = TypeVar("S")
T = TypeVar("T")

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_paths: ContextVar[list[str] | None] = ContextVar(
    "materialized", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/starload/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: `out_dir`, or a new scratch folder if none is given."""
    return out_dir.rstrip("/") if out_dir else new_scratch_folder(spark, "output")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back, using `spark` if given.

    The result survives executor loss, has no lineage, and has a known size that later joins can
    check before broadcasting it.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    if (tracked_paths := _materialized_paths.get()) is not None:
        tracked_paths.append(folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Spark recomputes any lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the folders that `materialize` writes inside the block and delete them on exit."""
    tracked_paths: list[str] = []
    token = _materialized_paths.set(tracked_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        fs = HadoopFileSystem(spark)
        for folder in tracked_paths:
            fs.remove(folder)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate materializations."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, in the caller's job group and scratch scope.

    Returns the results in input order. Exceptions propagate only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, action: Callable[[S], T], items: Iterable[S]
) -> list[T]:
    """Apply `action` to all items concurrently using `run_in_parallel`."""
    return run_in_parallel(spark, *(partial(action, item) for item in items))
