"""Checkpoint the stage outputs of a long-running job so that it can resume after an interruption."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import filesystem
from tallymill.sources.scratch import ScratchScope


class CompletedStage(NamedTuple):
    """A completed stage's name, row count and Parquet output path."""

    stage: str
    n_rows: int
    path: str


@dataclass(frozen=True)
class StageLog:
    """An append-only checkpoint directory in which each stage attempt writes to `<stage>/attempt-N`."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, inputs: Sequence[str]
    ) -> "StageLog":
        """Create a log in a new or empty directory, or resume one whose input paths and sizes match."""
        sizes = {
            filesystem.qualify_path(spark, path): filesystem.size_in_bytes(spark, path)
            for path in inputs
        }
        manifest_path = f"{folder}/_inputs.json"
        manifest = json.dumps(sizes, sort_keys=True)
        if not filesystem.list_paths(spark, folder):
            filesystem.write_text(spark, manifest_path, manifest)
        elif (
            not filesystem.exists(spark, manifest_path)
            or filesystem.read_text(spark, manifest_path) != manifest
        ):
            raise FileExistsError(
                f"{folder} was not made from these inputs; choose another path."
            )
        return cls(spark, folder)

    def finish(self, stage: str, compute: Callable[[], DataFrame]) -> CompletedStage:
        """Compute and checkpoint a stage unless already completed. Its scratch tables are released after the write."""

        def get_attempt_path(attempt: int) -> str:
            return f"{self.folder}/{stage}/attempt-{attempt}"

        last_attempt = filesystem.find_last_sequence_number(
            self.spark, get_attempt_path
        )
        if not filesystem.exists(
            self.spark, f"{get_attempt_path(last_attempt)}/_finished"
        ):
            last_attempt += 1
            with ScratchScope(self.spark) as scope:
                compute().write.parquet(get_attempt_path(last_attempt))
            filesystem.touch(self.spark, f"{get_attempt_path(last_attempt)}/_finished")
            scope.release()
        return CompletedStage(
            stage,
            self.spark.read.parquet(get_attempt_path(last_attempt)).count(),
            get_attempt_path(last_attempt),
        )
