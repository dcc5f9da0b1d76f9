"""End-to-end tests for the corpus CLI commands."""

import subprocess
import sys
from pathlib import Path

import pytest

from tallymill import cli
from tallymill.llm import jobs, queries, toxicity_training
from tallymill.llm.toxicity import ToxicityModel
from tests.support import assert_rows

ROOT = Path(__file__).parents[2]


@pytest.fixture
def tables_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture
def docs(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _run_corpus_cli(*args):
    cli.main(["corpus", *map(str, args)], {"corpus": jobs})


def test_archive_and_encode_jobs_round_trip(spark, tables_dir, docs, tmp_path):
    _run_corpus_cli("archive", f"{tables_dir}/pages.parquet", tmp_path / "warc")
    _run_corpus_cli("unarchive", tmp_path / "warc", tmp_path / "records")
    records_df = spark.read.parquet(str(tmp_path / "records")).selectExpr(
        "page_id", "string(payload)"
    )
    assert_rows(
        records_df, spark.read.parquet(f"{tables_dir}/pages.parquet").drop("url")
    )

    _run_corpus_cli("encode", f"{tables_dir}/documents.parquet", tmp_path / "ids")
    _run_corpus_cli("decode", tmp_path / "ids", tmp_path / "texts")
    assert_rows(
        spark.read.parquet(str(tmp_path / "texts")).select("doc_id", "decoded"),
        docs.select("doc_id", "text"),
    )


def test_saved_toxicity_model_matches_trained_model_and_is_not_overwritten(
    spark, tables_dir, docs, tmp_path
):
    docs_path = f"{tables_dir}/documents.parquet"
    labels_path = f"{tables_dir}/labels.parquet"
    model_path = tmp_path / "model.json"
    _run_corpus_cli("train-toxicity", docs_path, labels_path, model_path)
    trained_model = toxicity_training.train(
        docs.repartition(5), spark.read.parquet(labels_path)
    )
    assert ToxicityModel.load(spark, str(model_path)) == trained_model
    _run_corpus_cli("score-toxicity", docs_path, model_path, tmp_path / "out")
    assert_rows(spark.read.parquet(str(tmp_path / "out")), trained_model.score(docs))
    with pytest.raises(FileExistsError):
        trained_model.save(spark, str(model_path))


@pytest.mark.parametrize(
    ("job", "affected", "query", "reported"),
    [
        (
            "drop-near-duplicates",
            "true",
            queries.near_duplicate_classes,
            "doc_id = component_id",
        ),
        (
            "cut-passages",
            "length(text) < n_chars",
            queries.repeated_passages,
            "n_removed > 0",
        ),
        ("mask-secrets", "text LIKE '%[SECRET]%'", queries.secret_spans, "spans <> ''"),
        ("scan-licenses", "true", queries.license_labels, "labels <> ''"),
    ],
)
def test_job_output_matches_corresponding_query(
    spark, tables_dir, tmp_path, job, affected, query, reported
):
    _run_corpus_cli(job, f"{tables_dir}/documents.parquet", tmp_path / "out")
    expected = query(spark, tables_dir).where(reported).select("doc_id").collect()
    assert expected
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).where(affected).select("doc_id"),
        expected,
    )


def test_fingerprint_pack_and_vector_jobs_process_all_input(
    spark, tables_dir, docs, tmp_path
):
    docs_path = f"{tables_dir}/documents.parquet"
    vectors_path = f"{tables_dir}/embeddings.parquet"
    _run_corpus_cli("fingerprint", docs_path, tmp_path / "prints")
    _run_corpus_cli("pack", docs_path, tmp_path / "packed", 50256, "--capacity", 512)
    _run_corpus_cli(
        "neighbours", vectors_path, vectors_path, tmp_path / "near", "--count", 2
    )
    fingerprints_df, packed_df, neighbours_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("prints", "packed", "near")
    )
    assert (
        fingerprints_df.count()
        == packed_df.selectExpr("explode(doc_ids)").distinct().count()
        == docs.count()
    )
    assert neighbours_df.count() == 2 * spark.read.parquet(vectors_path).count()
    _run_corpus_cli("index-vectors", vectors_path, tmp_path / "index")
    _run_corpus_cli(
        "search-index",
        vectors_path,
        tmp_path / "index",
        tmp_path / "found",
        "--count",
        2,
    )
    assert_rows(spark.read.parquet(str(tmp_path / "found")), neighbours_df)


def test_module_help_and_readme_list_every_job():
    command = [sys.executable, "-m", "tallymill.llm", "corpus", "--help"]
    help_text = subprocess.run(
        command, cwd=ROOT, capture_output=True, text=True, check=True
    ).stdout
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    job_names = [job.__name__.replace("_", "-") for job in jobs.JOBS]
    assert all(name in help_text and f"`{name}`" in readme for name in job_names)
