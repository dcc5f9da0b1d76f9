"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.settings import is_local_master
from tallymill.sources import filesystem

_RUN_FOLDER = f"tallymill-{uuid.uuid4().hex}"
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def resolve_checkpoint_dir(configured_dir: str | None, master: str) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory only in local mode."""
    if configured_dir:
        return configured_dir.rstrip("/")
    if is_local_master(master):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path inside this run's own folder under `spark.checkpoint.dir`, which is removed when the run ends."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    run_dir = f"{resolve_checkpoint_dir(configured_dir, sc.master)}/{_RUN_FOLDER}"
    filesystem.make_temporary_folder(spark, run_dir)
    return f"{_SCOPE_FOLDER.get() or run_dir}/{prefix}-{uuid.uuid4().hex}"


class ScratchScope:
    """Groups the scratch tables of a `with` block in a new directory so a long-running job can delete them early."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scope")

    def __enter__(self) -> "ScratchScope":
        self._outer = _SCOPE_FOLDER.set(self._folder)
        return self

    def __exit__(self, *_) -> None:
        _SCOPE_FOLDER.reset(self._outer)

    def release(self) -> None:
        """Delete the scope's directory. DataFrames materialized inside the block can no longer be read."""
        fs, path = filesystem.resolve_path(self._spark, self._folder)
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. Unlike a table write, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()
