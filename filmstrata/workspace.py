"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from filmstrata.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[Folder] | None] = ContextVar(
    "steps_of_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmstrata-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/filmstrata/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partitions and their order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    A checkpoint inherits the planner's size estimate, which grows with every join in a loop. A
    table has a measured size, so Spark broadcasts it only when it is actually small. The table is
    deleted when the enclosing :func:`temporary_steps` block exits, or else at application exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, mode="errorifexists")
    if (temp_dirs := _scoped_checkpoints.get()) is None:
        Folder(spark, path).remove_at_exit()
    else:
        temp_dirs.append(Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, count("*").alias("n_rows")))
    return materialized, observation.get["n_rows"]


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Materialize ``df`` and each step's output in turn, deleting tables as they are superseded."""
    spark, temp_dirs = df.sparkSession, []
    try:
        for step in steps:
            path = new_scratch_path(spark, "step")
            temp_dirs.append(Folder(spark, path))
            df.write.parquet(path, mode="errorifexists")
            if len(temp_dirs) > 1:
                temp_dirs.pop(0).remove()
            df = step(spark.read.schema(df.schema).parquet(path))
        return materialize(df)
    finally:
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the block's materialized tables on exit, so long-running jobs don't leak storage."""
    temp_dirs: list[Folder] = []
    token = _scoped_checkpoints.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def keeps_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_steps():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper
