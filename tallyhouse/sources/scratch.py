"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder shared by all executors. It is deleted when the current scope or the application exits."""
    scope = _scope.get()
    return TemporaryFolder(
        spark,
        scope.path if scope else _get_scratch_root(spark),
        f"tallyhouse-{purpose}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so that long-running jobs do not accumulate temporary files."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and return a DataFrame that reads it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the copy is columnar,
    so it supports column pruning and gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "stage"))


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_fn`` and delete any intermediate data it staged."""
    folder = create_scratch_folder(spark, "stage")
    with scratch_scope(spark):
        return _write_and_read_back(build_fn(), folder)


def _write_and_read_back(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
