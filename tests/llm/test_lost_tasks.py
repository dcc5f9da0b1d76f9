"""Tests that operators return the same rows after task retries and run without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext

from tallymill.llm import fingerprints, near_duplicates, packing, passages
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.license_scan import scan_licenses
from tests.support import assert_rows

ROOT = Path(__file__).parents[2]

DRIVER_ONLY_PACKAGE_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from tallymill.llm import queries
from tallymill.session import build_session

spark = build_session("elsewhere", "local[4]", {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": "shared"})
for query in (corpus_pipeline.run, queries.embedding_neighbours, queries.archived_pages, queries.license_labels):
    assert query(spark, sys.argv[2]).collect()
"""


def _fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("lost")


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates.drop_near_duplicates,
        passages.remove_repeated_passages,
        scan_licenses,
        pytest.param(
            lambda docs: fingerprints.count_near_duplicates(
                fingerprints.add_fingerprints(docs)
            ),
            id="fingerprints",
        ),
        pytest.param(
            lambda docs: packing.pack_documents(docs, Vocabulary.load(), 1), id="pack"
        ),
    ],
)
def test_task_retries_do_not_change_output(spark, sample_dir, operator):
    docs = spark.read.parquet(
        str(Path(sample_dir).with_name("sf0.001") / "documents.parquet")
    )
    assert_rows(
        operator(docs.repartition(3).mapInArrow(_fail_once, docs.schema)),
        operator(docs),
    )


def test_runs_without_package_installed_on_executors(sample_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        DRIVER_ONLY_PACKAGE_SCRIPT,
        ROOT,
        Path(sample_dir).with_name("sf0.001"),
    ]
    process = subprocess.run(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, capture_output=True
    )
    assert process.returncode == 0, process.stderr.decode()[-2000:]
