"""Tests for running a corpus plan from the command line."""

from saldoflow.llm.__main__ import main


def test_save_option_writes_all_result_rows(spark, sample_dir, sample_sql, tmp_path):
    main(["assign_shards", "--tables", sample_dir, "--save", str(tmp_path / "shards")])
    saved_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [(saved_df.count(),)] == sample_sql("SELECT count(*) FROM documents")
