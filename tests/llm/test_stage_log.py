"""Test that persisted stage outputs are reused if and only if the inputs are unchanged."""

import pytest

from tallymill.llm.stage_log import StageLog


@pytest.fixture
def source(tmp_path):
    (tmp_path / "input").write_text("one")
    return tmp_path / "input"


@pytest.mark.parametrize("n_rows", [0, 3])
def test_completed_stage_is_not_recomputed(spark, tmp_path, source, n_rows):
    first_log, second_log = (
        StageLog.open(spark, f"{tmp_path}/out", [str(source)]) for _ in range(2)
    )
    completed_stage = first_log.finish("numbers", lambda: spark.range(n_rows))
    assert completed_stage.n_rows == n_rows
    assert second_log.finish("numbers", lambda: spark.range(9)) == completed_stage


def test_rejects_output_dir_with_changed_inputs_or_unrelated_files(
    spark, tmp_path, source
):
    StageLog.open(spark, f"{tmp_path}/out", [str(source)])
    source.write_text("one more")
    for output_dir in (tmp_path / "out", tmp_path):
        with pytest.raises(FileExistsError):
            StageLog.open(spark, str(output_dir), [str(source)])
