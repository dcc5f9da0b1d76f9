"""Test that results are unchanged when tasks fail mid-execution and are retried."""

from pyspark import TaskContext

from tallymill.operators.staging import stage, stage_split
from tallymill.plans.access_logs import loading
from tallymill.sources.tables import read_table
from tests.support import assert_rows


def _with_first_attempt_failure(df):
    """Return the same rows, making each task's first attempt fail after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def test_staging_does_not_double_count_on_task_retry(spark):
    df = spark.range(1000).selectExpr("repeat('é', 50) AS text", "id < 10 AS is_early")
    early, late = stage_split(_with_first_attempt_failure(df), "is_early")
    assert (
        (early.n_rows, late.n_rows)
        == (early.frame.count(), late.frame.count())
        == (10, 990)
    )
    assert early.n_bytes + late.n_bytes == stage(df).n_bytes > 100 * 1000


def test_request_ids_are_stable_on_task_retry(spark, sample_dir, tmp_path):
    lines_df = read_table(spark, sample_dir, "access_log_lines")
    baseline = loading.load(lines_df, str(tmp_path / "a"))
    retried = loading.load(_with_first_attempt_failure(lines_df), str(tmp_path / "b"))
    assert_rows(retried.read(), baseline.read())
    assert retried.read().count() == lines_df.count()
