"""Run a streaming query from its checkpoint, for a fixed duration or until it has caught up."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymill import settings
from tallymill.sources.scratch import ScratchScope

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run(
    spark: SparkSession, writer: DataStreamWriter, folder: str, seconds: float = 0
) -> None:
    """Run a streaming query for `seconds`, or until all currently available input is processed if 0.

    Offsets and state are stored in `folder/_checkpoint`, so the next run resumes where this one stopped. An interrupted
    batch is then replayed with the same batch ID, which sinks rely on for exactly-once output.
    """
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    with _use_rocksdb_state_store(spark):
        query = (writer if seconds else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination(seconds or None)
    finally:
        query.stop()


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its ID, then deletes its scratch tables."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(batch_df.sparkSession) as scope:
            try:
                process_batch(batch_df, batch_id)
            finally:
                scope.release()

    return stream_df.writeStream.foreachBatch(process_and_clean_up)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context. Session settings take precedence."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if settings.is_local_master(spark.sparkContext.master):
        # By default Spark would open 200 state stores and commit each of them in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(settings.get_parallelism(spark))
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
