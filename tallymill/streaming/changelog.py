"""A streaming aggregate published as a changelog, with one Parquet partition of changed rows per micro-batch.

`folder/batch=N` holds the rows changed by batch N, and `folder/batch=0`, if present, holds the initial result before
any input. Publishing cost scales with the changes rather than the full result, and a batch replayed after a failure
overwrites its own partition. A full snapshot is also written periodically, so reading the current result takes only
the latest snapshot and a few batches, however long the stream has run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.ranking import max_row_per_key
from tallymill.sources import filesystem
from tallymill.sources.literals import empty_frame
from tallymill.sources.sinks import write_table
from tallymill.streaming.runner import run

Transform = Callable[[DataFrame], DataFrame]

_BATCHES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class Changelog:
    """The changelog, stored in `folder`, of a streaming aggregate with one row per value of `keys`."""

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()

    def maintain(
        self,
        source: DataFrame,
        aggregate: Transform,
        seconds: float = 0,
        echo: bool = False,
    ) -> "Changelog":
        """Publish updates to `aggregate(source)` for `seconds`, or until the stream has caught up if 0.

        There is no watermark, so late rows are never dropped. With `echo`, batches are printed to the console.
        """

        def publish_initial_result() -> None:
            if self.is_empty():
                self.publish(aggregate(empty_frame(self.spark, source.schema)), 0, echo)

        # A global aggregate has one row before any input. A grouped one only needs batch 0 if no input ever arrived.
        if not self.keys:
            publish_initial_result()
        update_writer = aggregate(source).writeStream.outputMode("update")
        writer = update_writer.foreachBatch(
            lambda batch_df, batch_id: self.publish(batch_df, batch_id + 1, echo)
        )
        run(self.spark, writer, self.folder, seconds)
        publish_initial_result()
        return self

    def publish(self, changes_df: DataFrame, batch: int, echo: bool = False) -> None:
        """Write the rows changed by the next batch, plus a snapshot if one is due, and mark the batch as published."""
        published_df = write_table(changes_df, self._path(batch))
        if self.keys and batch and batch % _BATCHES_PER_SNAPSHOT == 0:
            self._since_snapshot(batch - _BATCHES_PER_SNAPSHOT, batch).write.parquet(
                self._snapshot(batch)
            )
        filesystem.touch(self.spark, self._marker(batch))
        if echo:
            published_df.show(truncate=False)

    def has(self, batch: int) -> bool:
        """Return whether the batch has been published."""
        return filesystem.exists(self.spark, self._marker(batch))

    def is_empty(self) -> bool:
        """Return True if no batch has been published yet."""
        return not (self.has(0) or self.has(1))

    def history(self) -> DataFrame:
        """Return all published rows with their `batch` number."""
        return self._changes(0 if self.has(0) else 1, self._last_batch())

    def current(self) -> DataFrame:
        """Return the result as of the last published batch."""
        last = self._last_batch()
        # The first batch with input contains the full result, as does every batch of a global aggregate.
        if last <= 1 or not self.keys:
            return self.spark.read.parquet(self._path(last))
        if last % _BATCHES_PER_SNAPSHOT == 0:
            return self.spark.read.parquet(self._snapshot(last))
        return self._since_snapshot(last - last % _BATCHES_PER_SNAPSHOT, last)

    def _since_snapshot(self, snapshot_batch: int, last: int) -> DataFrame:
        df = self._changes(snapshot_batch + 1, last)
        if snapshot_batch:
            df = df.unionByName(
                self.spark.read.parquet(self._snapshot(snapshot_batch)),
                allowMissingColumns=True,
            )
        return max_row_per_key(df, self.keys, ["batch"]).drop("batch")

    def _changes(self, first: int, last: int) -> DataFrame:
        return self.spark.read.option("basePath", self.folder).parquet(
            *map(self._path, range(first, last + 1))
        )

    def _last_batch(self) -> int:
        if self.is_empty():
            raise FileNotFoundError(f"No stream has published to {self.folder}.")
        return filesystem.find_last_sequence_number(self.spark, self._marker)

    def _path(self, batch: int) -> str:
        return f"{self.folder}/batch={batch}"

    def _marker(self, batch: int) -> str:
        return f"{self._path(batch)}/_published"

    def _snapshot(self, batch: int) -> str:
        return f"{self._path(batch)}/_snapshot/rows"
