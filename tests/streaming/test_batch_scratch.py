"""Tests that long-running streams do not leak micro-batch scratch tables. The log lines are synthetic."""

from pathlib import Path

import pytest

from tallymill.sources.scratch import new_scratch_path
from tests.support import make_file_rows, write_files

LINES = [
    f'{host}.example - - [25/Oct/2021:10:00:00 -0400] "GET /index.html HTTP/1.0" 200 512'
    for host in "aab"
]


@pytest.mark.parametrize("job", ["load-stream", "correlate-stream"])
def test_micro_batch_cleans_up_scratch_tables(spark, run, tmp_path, job):
    scratch_dir = Path(new_scratch_path(spark, "unused")).parent
    paths_before = set(scratch_dir.iterdir())
    run(
        "logs",
        job,
        write_files(tmp_path / "in", make_file_rows("access-20211025-000.log", *LINES)),
        tmp_path / "out",
    )
    assert any((tmp_path / "out").rglob("*.parquet"))
    assert set(scratch_dir.iterdir()) == paths_before
