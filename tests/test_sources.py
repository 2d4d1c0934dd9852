"""Test source file formats and reading feeds from the input directory."""

from __future__ import annotations

import bz2
import gzip
import json
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewatch.crosscheck import duckdb_sql
from platewatch.plans.landing import land_feeds
from platewatch.sources.feeds import Feeds
from platewatch.sources.formats import SOURCE_FORMATS, Csv, JsonDocuments
from platewatch.sources.schemas import texts
from platewatch.staging.recalls import recalls_harmonized
from tests.comparing import assert_matches_sql, assert_same_rows

FORMATS = [Csv(), Csv(header=False), JsonDocuments(), JsonDocuments("results")]


def to_repr_rows(rows: list[dict]) -> list[tuple]:
    return [(repr(row),) for row in rows]


@pytest.mark.parametrize("file_format", FORMATS, ids=repr)
def test_file_format_round_trips_special_characters(spark, tmp_path, file_format):
    # The garbled strings are synthetic test data.
    tokens = [*'"\\,\n\r \t#\x00\x1a\ufeff\u2028🚫a', '""', "\r\n", "\\N"]
    rng = random.Random(0)

    def make_random_value() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(4)))
        )

    rows = [(make_random_value(), str(i), make_random_value()) for i in range(5000)]
    if file_format == Csv(header=False):
        # Any row may be the first in a file, where a leading U+FEFF is read as a byte order mark.
        rows = [(first and first.lstrip("\ufeff"), *rest) for first, *rest in rows]
    file_format.write(
        spark.createDataFrame(rows, "a string, b string, c string").repartition(40),
        str(tmp_path),
    )
    assert_same_rows(file_format.read(spark, str(tmp_path), texts("a", "b", "c")), rows)


@pytest.mark.parametrize("file_format", FORMATS, ids=repr)
def test_file_format_round_trips_empty_table(spark, tmp_path, file_format):
    file_format.write(spark.createDataFrame([], "a string"), str(tmp_path))
    assert file_format.read(spark, str(tmp_path), texts("a")).collect() == []


def test_csv_header_detection_triggers_no_spark_jobs(spark, tmp_path):
    Csv().write(spark.range(0, 100, 1, 3), str(tmp_path))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "headers")
    df = Csv().read(spark, str(tmp_path), {"id": "bigint"})
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup("headers") == []
    assert_same_rows(df, spark.range(100))


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    # These edge-case files, including the invalid byte in one header, are synthetic test data.
    contents = {
        "plain.csv": b'a,b\n1,x\n1,x\n,""\n',
        "a list+50%20 #\u00e9.csv": b"\xef\xbb\xbfb,a\r\nx,2\r\n",
        "deeper/late.csv": b"\n\nb,c,a\nx,y,3\n",
        "returns.csv": b"c\xff,a\ry,4\r",
        "packed.csv.gz": gzip.compress(b"b,a\nx,5\n"),
        "packed.csv.bz2": bz2.compress(b"a\n6\n"),
        "header_only.csv": b"b",
        "blank.csv": b"\n\n",
        "nothing_packed.csv.gz": gzip.compress(b""),
        "_hidden.csv": b"a,b\n7,x\n",
        **dict.fromkeys(["empty.csv", "empty.csv.gz", "empty.csv.bz2"], b""),
    }
    (tmp_path / "deeper").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("1", "x"),
        ("1", "x"),
        (None, ""),
        ("2", "x"),
        ("3", "x"),
        ("4", None),
        ("5", "x"),
        ("6", None),
    ]
    assert_same_rows(Csv().read(spark, str(tmp_path), texts("a", "b")), expected)


def test_json_documents_are_limited_to_1000_records(spark, tmp_path):
    JsonDocuments("results").write(spark.range(0, 2500, 1, 1), str(tmp_path))
    assert sorted(
        len(json.loads(path.read_text())["results"]) for path in tmp_path.glob("part-*")
    ) == [500, 1000, 1000]


def test_reads_wrapped_and_top_level_json_arrays_as_one_table(spark, tmp_path):
    (tmp_path / "wrapped.json").write_text(
        '{"meta": {}, "results": [{"a": "1", "extra": 0}, {"b": "2"}]}'
    )
    (tmp_path / "bare.json").write_text('[{"a": "3"}]')
    df = JsonDocuments("results").read(spark, str(tmp_path), texts("a", "b"))
    assert_same_rows(df, [("1", None), (None, "2"), ("3", None)])


def test_landed_feeds_match_source_tables_and_harmonized_output(
    spark, feeds_dir, tmp_path
):
    totals = {
        row.Feed: row[1:]
        for row in land_feeds(spark, feeds_dir, str(tmp_path)).collect()
    }
    assert totals.keys() == SOURCE_FORMATS.keys()
    for feed in SOURCE_FORMATS:
        original = pq.read_table(Path(feeds_dir) / f"{feed}.parquet")
        landed = Feeds(spark, str(tmp_path)).read(feed).toArrow()
        assert_same_rows(
            to_repr_rows(landed.to_pylist()), to_repr_rows(original.to_pylist())
        )
        values = [
            value
            for column in original.columns
            if column.type == pa.string()
            for value in column.to_pylist()
        ]
        assert totals[feed] == (
            len(original),
            values.count(None),
            sum(len(value or "") for value in values),
        )
    shutil.copy(Path(feeds_dir) / "code_maps.parquet", tmp_path)
    assert_matches_sql(
        recalls_harmonized(spark, str(tmp_path)),
        duckdb_sql("recalls_harmonized"),
        feeds_dir,
    )


def test_missing_columns_are_read_as_null(spark, tmp_path):
    pq.write_table(
        pa.table({"row_id": [1], "surprise": ["x"]}), tmp_path / "fsis_recalls.parquet"
    )
    assert Feeds(spark, str(tmp_path)).read("fsis_recalls").collect() == [
        (1, *[None] * 8)
    ]


def test_only_optional_feeds_may_be_missing(spark, tmp_path, caplog):
    feeds = Feeds(spark, str(tmp_path))
    assert feeds.read("uk_alerts").isEmpty()
    assert "uk_alerts" in caplog.text
    with pytest.raises(FileNotFoundError, match="fda_enforcement"):
        feeds.read("fda_enforcement")
