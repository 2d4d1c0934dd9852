"""Test incremental loads of recalls into a persisted star schema."""

from __future__ import annotations

from pathlib import Path

import pytest

from platewatch.plans.builds import write_star
from platewatch.plans.star_loads import load_recalls, star_incremental_load
from platewatch.quality.warehouse_checks import dq_orphans
from platewatch.storage import files
from platewatch.warehouse.model import StoredWarehouse
from tests.comparing import assert_zstd_parquet, assert_same_rows
from tests.feed_files import eu_notice, make_food_recall, write_feeds


@pytest.mark.parametrize(("step", "calls_before_stop"), [("touch", 0), ("move", 3)])
def test_load_retry_is_idempotent_and_preserves_keys(
    spark, tmp_path, monkeypatch, step, calls_before_stop
):
    warehouse = StoredWarehouse(spark, str(tmp_path / "star"))
    initial_rows = [
        make_food_recall("A", state="TX", recalling_firm="Zeta"),
        make_food_recall("B", state="OH", recalling_firm="Bolt"),
    ]
    new_rows = [
        make_food_recall("C", state="AK", recalling_firm="Acme"),
        make_food_recall("D", state="OH", recalling_firm="Bolt"),
    ]
    initial_rows[0] |= {"product_description": "soup", "classification": "Class I"}
    write_star(
        spark,
        write_feeds(tmp_path / "1", fda_enforcement=initial_rows),
        warehouse.folder,
    )
    original_files = {
        path: path.read_bytes() for path in Path(warehouse.folder).rglob("*.parquet")
    }
    input_dir = write_feeds(
        tmp_path / "2",
        fda_enforcement=new_rows,
        rasff_current=[eu_notice(origin="Peru")],
    )

    original_func = getattr(files, step)
    allowed_calls = iter(range(calls_before_stop))

    def fail_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_func(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, step, fail_after_allowed_calls)
        load_recalls(spark, input_dir, warehouse.folder, 2)
    for _ in range(2):
        loaded_df = load_recalls(spark, input_dir, warehouse.folder, 2).select(
            "RecallKey", "Geography", "Origin", "CompanyKey"
        )
        assert_same_rows(
            loaded_df,
            [(3, "USA|AK", None, 3), (4, "USA|OH", None, 2), (5, "USA|TX", "Peru", 1)],
        )
    geography_df = warehouse.table("dim_geography", "GeographyKey", "NaturalKey")
    assert_same_rows(
        geography_df, enumerate(["USA|TX", "USA|OH", "USA|", "USA|AK", "Peru"], start=1)
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert dq_orphans(spark, warehouse.folder).filter("OrphanRows > 0").isEmpty()


def test_incremental_loads_match_full_build(spark, feeds_dir, gold_dir):
    incremental_df = star_incremental_load(spark, feeds_dir)
    full_df = StoredWarehouse(spark, gold_dir).table("fact_recalls")
    assert_same_rows(
        *(
            df.select("RecallID", "DateKey", "RecallGroup")
            for df in (incremental_df, full_df)
        )
    )
    for key in ("RecallKey", "ProductKey", "CompanyKey"):
        assert_same_rows(
            *(df.select(key).distinct() for df in (incremental_df, full_df))
        )
    load_numbers = [
        row.LoadNumber for row in incremental_df.orderBy("RecallKey").collect()
    ]
    assert load_numbers == sorted(load_numbers) and set(load_numbers) == {1, 2}


def test_load_writes_zstd_parquet(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path / "feeds",
        fda_enforcement=[make_food_recall("A", product_description="soup")],
    )
    warehouse = StoredWarehouse(spark, str(tmp_path / "star"))
    load_recalls(spark, input_dir, warehouse.folder, 1)
    for name in ("fact_recalls", "dim_product"):
        assert_zstd_parquet(warehouse.table(name))
