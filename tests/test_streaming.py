"""Test that streaming results match batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import dataclasses
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platewatch.crosscheck import duckdb_sql, statements
from platewatch.registry import all_queries
from platewatch.sources.feeds import Feeds
from platewatch.storage import files
from platewatch.streaming import jobs
from platewatch.streaming.arrivals import read_landing_stream, replay_as_stream
from platewatch.streaming.counts import stream_weekly_quality
from platewatch.streaming.pages import INGESTED_RECORDS, ingest_on_arrival
from platewatch.streaming.sinks import ROCKSDB_PROVIDER, process_available_batches
from tests.comparing import assert_matches_sql, assert_same_rows, run_duckdb
from tests.feed_files import make_food_recall, page, write_rows


@pytest.fixture
def run_with_stops(spark, feeds_dir, tmp_path, monkeypatch):
    """Return a runner that lands a shuffled feed in three files and fails just before one commit and after another."""
    commit = files.touch

    def fail_before_commit(*_args):
        raise InterruptedError("test stop")

    def fail_after_commit(*args):
        commit(*args)
        fail_before_commit()

    def run(job, feed: str, *input_dir: str):
        rows = pq.read_table(Path(feeds_dir) / f"{feed}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        job_args = (
            spark,
            str(tmp_path / "landing"),
            *input_dir,
            str(tmp_path / "out"),
            1,
        )
        for part, failing_commit in enumerate(
            [fail_after_commit, fail_before_commit, None]
        ):
            write_rows(tmp_path / "landing" / f"{part}.parquet", feed, rows[part::3])
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="test stop"
                ):
                    patch.setattr(files, "touch", failing_commit)
                    job(*job_args)
        job(*job_args)
        files_before = set((tmp_path / "out").rglob("*.parquet"))
        result_df = job(*job_args)
        assert set((tmp_path / "out").rglob("*.parquet")) == files_before
        return result_df

    return run


def assert_one_alert_per_new_recall(alerts_df, feeds_dir):
    expected_dtypes, candidate_rows = run_duckdb(
        duckdb_sql("possible_class1_alerts"), feeds_dir
    )
    assert alerts_df.dtypes == expected_dtypes
    assert_same_rows(
        alerts_df.select("RecallNumber"), {row[:1] for row in candidate_rows}
    )
    assert set(map(tuple, alerts_df.collect())) <= set(candidate_rows)


@pytest.mark.parametrize(
    "name", [name for name in statements() if name.startswith("stream_")]
)
def test_replay_matches_batch_result_in_non_utc_time_zone(
    spark, feeds_dir, set_conf, name
):
    set_conf({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert_matches_sql(
        all_queries()[name](spark, feeds_dir), duckdb_sql(name), feeds_dir
    )


def test_multi_file_feed_is_replayed_in_place(spark, tmp_path):
    for part in range(6):
        write_rows(
            tmp_path / "fda_pages.parquet" / f"{part}.parquet",
            "fda_pages",
            [page(part)],
        )
    stream_df = replay_as_stream(Feeds(spark, str(tmp_path)), "fda_pages")
    batches = []
    process_available_batches(
        stream_df.select("_metadata.file_path"),
        str(tmp_path / "out"),
        lambda df, _batch_id: batches.append(df.collect()),
    )
    assert [len(batch) for batch in batches] == [2, 2, 2]
    assert all(str(tmp_path) in row.file_path for batch in batches for row in batch)


def test_replay_handles_empty_feed(spark, empty_dir):
    assert_matches_sql(
        stream_weekly_quality(spark, empty_dir),
        duckdb_sql("stream_weekly_quality"),
        empty_dir,
    )


def test_page_ingestion_matches_batch_after_restarts(
    spark, run_with_stops, feeds_dir, tmp_path
):
    assert_matches_sql(
        run_with_stops(jobs.follow_pages, "fda_pages"),
        duckdb_sql("stream_pages_ingest"),
        feeds_dir,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/set_aside")).filter(
        "problem <> 'unnumbered'"
    )
    _, audit_rows = run_duckdb(duckdb_sql("fda_pages_audit"), feeds_dir)
    expected_rejects = [
        row[1:3] for row in audit_rows if row[2] in ("corrupt", "no_results")
    ]
    assert_same_rows(rejected_df.select("file_name", "problem"), expected_rejects)


def test_reason_counts_match_batch_after_restarts(run_with_stops, feeds_dir):
    counts_df = run_with_stops(jobs.follow_reasons, "fda_enforcement", feeds_dir)
    assert_matches_sql(counts_df, duckdb_sql("stream_monthly_reason_counts"), feeds_dir)


def test_report_counts_match_batch_after_restarts(run_with_stops, feeds_dir, tmp_path):
    counts_df = run_with_stops(jobs.follow_reports, "adverse_reports", feeds_dir)
    assert_matches_sql(counts_df, duckdb_sql("stream_adverse_monthly"), feeds_dir)
    assert ROCKSDB_PROVIDER in (tmp_path / "out/progress/offsets/0").read_text()


def test_weekly_quality_matches_batch_after_restarts(run_with_stops, feeds_dir):
    weekly_df = run_with_stops(jobs.follow_quality, "fda_enforcement")
    assert_matches_sql(weekly_df, duckdb_sql("stream_weekly_quality"), feeds_dir)


def test_large_table_uses_appends_with_periodic_compaction(spark, tmp_path):
    table_spec = dataclasses.replace(INGESTED_RECORDS, small_bytes=0, added_share=1.5)
    for page_id in (9, 7, 8, 5, 3):
        page_row = page(page_id, make_food_recall("A", city=f"page {page_id}"))
        write_rows(tmp_path / "landing" / f"{page_id}.parquet", "fda_pages", [page_row])
    stream_df = read_landing_stream(spark, str(tmp_path / "landing"), "fda_pages", 1)
    records_df = ingest_on_arrival(stream_df, str(tmp_path / "out"), table_spec)
    assert records_df.select("city", "sightings").collect() == [("page 3", 5)]
    version_types = [
        path.name.split("-")[1] for path in sorted((tmp_path / "out/table").iterdir())
    ]
    assert version_types == ["whole", "added", "added", "whole", "added"]
