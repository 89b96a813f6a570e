"""Tests for the corpus job CLI and its README."""

from importlib import resources

from shoptrail.llm.__main__ import main
from shoptrail.llm.jobs import JOBS
from tests.samples import read_file


def test_cli_writes_job_output(spark, corpus_dir, tmp_path):
    main(
        [
            "document_shards",
            "--data-dir",
            corpus_dir,
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert output_df.count() == len(read_file(corpus_dir, "documents"))


def test_readme_lists_every_job():
    readme = (resources.files("shoptrail.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    assert all(f"`{name}`" in readme for name in JOBS)
