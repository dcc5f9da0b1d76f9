"""Tests for text and table readers, output sinks and scratch space."""

import csv
import random

import pytest

from tallymill.sources import sinks
from tallymill.sources.lines import read_lines
from tallymill.sources.scratch import new_scratch_path, resolve_checkpoint_dir
from tallymill.sources.tables import LINE_SCHEMA, read_table
from tests.support import (
    assert_rows,
    frame,
    make_file_rows,
    max_partition_fraction,
    read_output_lines,
    get_physical_plan,
    write_files,
    write_parquet,
)


def _incompressible_lines():
    rng = random.Random(9)
    return [rng.randbytes(1000).hex() for _ in range(1500)]


def test_read_lines_includes_relative_file_path(spark, tmp_path):
    rows = make_file_rows("a.txt", "one", "", " two ") + make_file_rows(
        "day=1/b c+é%20.gz", "three"
    )
    input_dir = write_files(tmp_path / "in put", rows)
    assert_rows(read_lines(spark, str(input_dir)), rows)
    assert_rows(read_lines(spark, f"file://{input_dir}/"), rows)
    assert_rows(read_lines(spark, f"{input_dir}/*.txt"), rows[:3])
    assert "Exchange" not in get_physical_plan(read_lines(spark, str(input_dir)))


def test_large_gzip_file_is_repartitioned_across_cores(spark, tmp_path):
    input_dir = write_files(
        tmp_path, make_file_rows("large.gz", *_incompressible_lines())
    )
    assert max_partition_fraction(read_lines(spark, str(input_dir))) < 0.2


def test_single_row_group_table_is_repartitioned_only_on_request(spark, tmp_path):
    write_parquet(
        tmp_path / "link_lines.parquet",
        make_file_rows("f", *_incompressible_lines()),
        LINE_SCHEMA,
    )
    assert max_partition_fraction(read_table(spark, str(tmp_path), "link_lines")) == 1
    assert (
        max_partition_fraction(
            read_table(spark, str(tmp_path), "link_lines", spread=True)
        )
        < 0.2
    )


def test_csv_preserves_spaces_quotes_and_commas(spark, tmp_path):
    row = [" padded ", 'say "hi", twice\\']
    sinks.write_csv(frame(spark, [row], "a string, b string"), str(tmp_path / "out"))
    assert list(csv.reader(read_output_lines(tmp_path / "out"))) == [row]


@pytest.mark.parametrize(
    ("form", "line"),
    [
        ("csv", ",2"),
        ("tsv", "\t2"),
        ("json", '{"a":null,"b":2}'),
        ("json-arrays", "[null,2]"),
    ],
)
def test_each_format_preserves_null_fields_and_overwrites_previous_output(
    spark, tmp_path, form, line
):
    sinks.write_as(spark.range(5), str(tmp_path / "out"), "parquet")
    sinks.write_as(
        frame(spark, [(None, 2)], "a string, b int"), str(tmp_path / "out"), form
    )
    assert read_output_lines(tmp_path / "out") == [line]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_refuses_to_overwrite_non_output_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        sinks.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "precious"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "k8s://host", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    assert (
        resolve_checkpoint_dir("hdfs://cluster/checkpoints/", master)
        == "hdfs://cluster/checkpoints"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(None, master)
