"""Test table overwrites and appends, including recovery from interrupted jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from platewatch.concurrency import run_concurrently
from platewatch.storage.scratch import (
    releasing_shuffles,
    releasing_stored_rows,
    make_scratch_folder,
    get_shared_folder,
    materialize,
)
from platewatch.storage.tables import (
    is_complete,
    publish_tables,
    write_in_parts,
    write_table,
)
from platewatch.storage.versions import VersionedTable
from tests.comparing import assert_zstd_parquet, assert_same_rows, list_scratch_files


def make_failing_df(spark):
    return spark.range(0, 10, 1, 2).selectExpr(
        "if(id = 9, raise_error('stopped'), id) AS id"
    )


def test_appends_accumulate_until_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    assert table.read().collect() == [] and table.label() is None
    table.append(spark.range(2))
    table.append(spark.range(1), "second")
    assert_same_rows(table.read(), [(0,), (0,), (1,)])
    assert table.label() == "second"
    table.replace(table.read().distinct())
    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_appends_are_compacted_at_part_limit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    table.most_parts = 2
    for i in range(4):
        table.append(spark.range(i, i + 1))
    assert len(table.parts()) == 2
    assert_same_rows(table.read(), spark.range(4))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"})
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(make_failing_df(spark))
    spark.range(7).write.parquet(str(tmp_path / "v00000009-whole"))
    assert table.read().collect() == [(0,)]
    table.replace(spark.range(3, 4))
    assert table.read().collect() == [(3,)]


def test_no_table_is_published_if_any_write_fails(spark, tmp_path):
    publish_tables(spark, {"a": spark.range(1), "b": spark.range(2)}, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        publish_tables(
            spark, {"a": spark.range(5), "b": make_failing_df(spark)}, str(tmp_path)
        )
    assert [spark.read.parquet(str(tmp_path / name)).count() for name in "ab"] == [1, 2]


def test_publish_tables_writes_zstd_parquet(spark, tmp_path):
    assert_zstd_parquet(
        publish_tables(spark, {"a": spark.range(3)}, str(tmp_path))["a"]
    )


def test_write_table_overwrites_with_zstd_parquet(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "table"))
    written_df = write_table(spark.range(2).repartition(2), str(tmp_path / "table"))
    assert_same_rows(written_df, [(0,), (1,)])
    assert_zstd_parquet(written_df)


def test_write_in_parts_marks_table_complete_only_after_last_part(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    with pytest.raises(PySparkException, match="stopped"):
        write_in_parts([spark.range(2), make_failing_df(spark)], path)
    assert not is_complete(spark, path)
    assert_same_rows(
        write_in_parts([spark.range(2), spark.range(7, 8), spark.range(0)], path),
        [(0,), (1,), (7,)],
    )
    assert is_complete(spark, path)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = make_scratch_folder(spark, "test")
    second_dir = make_scratch_folder(spark, "test")
    assert first_dir != second_dir and first_dir.startswith(get_shared_folder(spark))


def test_shuffle_cleanup_stays_enabled_until_outermost_context_exits(spark, set_conf):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    set_conf({conf_key: "false"})
    with pytest.raises(InterruptedError), releasing_shuffles(spark):
        with releasing_shuffles(spark):
            assert spark.conf.get(conf_key) == "true"
        assert spark.conf.get(conf_key) == "true"
        raise InterruptedError
    assert spark.conf.get(conf_key) == "false"


def test_context_cleans_up_only_its_own_materialized_data_even_on_failure(spark):
    existing_df = materialize(spark.range(1), "test")
    files_before = list_scratch_files(spark)
    with pytest.raises(InterruptedError), releasing_stored_rows(spark):
        outer_df = materialize(spark.range(2), "test")
        with releasing_stored_rows(spark):
            run_concurrently(
                spark, {"inner": lambda: materialize(spark.range(3), "test")}
            )
        assert outer_df.count() == 2 and list_scratch_files(spark) > files_before
        raise InterruptedError
    assert list_scratch_files(spark) == files_before
    assert existing_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
