"""Tests for the command-line interface."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from platewatch.cli import COMMANDS, main


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "state_top20: The US states with most recalls" in capsys.readouterr().out


@pytest.mark.parametrize("command", COMMANDS)
def test_command_exits_when_required_arguments_are_missing(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    assert "the following arguments are required" in capsys.readouterr().err


def test_query_saves_result_and_fails_if_output_exists(spark, gold_dir, tmp_path):
    argv = [
        "query",
        "--name",
        "state_top20",
        "--data-dir",
        gold_dir,
        "--save-to",
        str(tmp_path / "states"),
    ]
    main(argv, spark)
    assert spark.read.parquet(str(tmp_path / "states")).count() == 20
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)


def test_sql_command_can_query_views(spark, gold_dir, capsys):
    main(
        [
            "sql",
            "--gold-dir",
            gold_dir,
            "--statement",
            "SELECT DISTINCT Source FROM vw_recalls_analysis",
        ],
        spark,
    )
    assert "UK_FSA" in capsys.readouterr().out


def test_options_are_parsed_to_declared_types(spark, feeds_dir, tmp_path):
    main(
        [
            "export-outbreaks",
            "--input-dir",
            feeds_dir,
            "--output-dir",
            str(tmp_path),
            "--run-date",
            "20260304",
        ],
        spark,
    )
    assert (tmp_path / "outbreaks_2026-03-04").is_dir()
