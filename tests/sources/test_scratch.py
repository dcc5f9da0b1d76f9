"""Tests for scoped cleanup of scratch tables."""

from tallymill.operators.staging import store
from tallymill.sources import filesystem
from tallymill.sources.scratch import ScratchScope


def test_release_deletes_only_tables_created_in_scope(spark):
    before_df = store(spark.range(1))
    with ScratchScope(spark) as scope:
        scoped_df = store(before_df)
    after_df = store(scoped_df)
    scope.release()
    assert [
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]
