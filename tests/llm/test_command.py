"""Tests for the corpus query CLI."""

from __future__ import annotations

from platewatch.llm.__main__ import main
from tests.feed_files import get_sample_data_dir
from tests.llm.corpus import sample


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    main(
        [
            "page_texts",
            "--data-dir",
            str(get_sample_data_dir("sf0.001")),
            "--save-to",
            str(tmp_path / "texts"),
        ],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == sample(spark, "pages", "sf0.001").count()
    )
