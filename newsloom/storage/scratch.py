"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsloom.storage import files

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without it."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, kept until its scope or the application ends."""
    folder = f"{shared_folder(spark)}/newsloom-{purpose}-{uuid.uuid4().hex}"
    files.make_session_folder(spark, folder)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so long-running jobs do not accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_session_folder(spark, folder)


def output_folder(spark: SparkSession, path: str | None, purpose: str) -> str:
    """Return the given output path, or a new scratch folder if none is given."""
    return path.rstrip("/") if path else scratch_folder(spark, purpose)


def new_output_folder(spark: SparkSession, path: str | None, purpose: str) -> str:
    """Like ``output_folder``, but require an empty folder so a fresh run cannot duplicate rows."""
    if path and files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return output_folder(spark, path, purpose)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table at a path that does not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics.
    """
    return write_table(df, f"{scratch_folder(df.sparkSession, purpose)}/rows")
