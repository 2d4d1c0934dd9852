"""Tests for building, publishing, repairing and validating the gold tables."""

from __future__ import annotations

import csv
import logging
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from platewatch.crosscheck import duckdb_sql, with_dependency_ctes
from platewatch.functions.columns import with_exprs
from platewatch.plans import refresh
from platewatch.plans.builds import (
    write_adverse_events,
    write_star,
    write_yearly_summary,
)
from platewatch.plans.gold import publish, refresh_catalog
from platewatch.plans.review_export import export_review
from platewatch.plans.schema_update import update_schemas
from platewatch.quality.sql_script import STATEMENTS, run_quality_script
from platewatch.quality.validation import key_counts, validate_star
from platewatch.quality.warehouse_checks import dq_orphans
from platewatch.warehouse.catalog import register_in_database
from platewatch.warehouse.model import StoredWarehouse, open_warehouse
from platewatch.warehouse.schemas import GOLD_SCHEMAS
from platewatch.warehouse.views import HEALTH_VIEW, RECALLS_VIEW
from tests.comparing import (
    assert_zstd_parquet,
    assert_same_rows,
    run_duckdb,
    list_scratch_files,
)
from tests.feed_files import (
    read_sample_table,
    make_food_recall,
    write_feeds,
    write_rows,
)


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def copy_tables(gold_dir: str, target_dir: Path, *table_names: str) -> str:
    for name in table_names:
        shutil.copytree(Path(gold_dir) / name, target_dir / name)
    return str(target_dir)


def test_stored_tables_match_declared_schemas(spark, gold_dir):
    for name, schema in GOLD_SCHEMAS.items():
        assert spark.read.parquet(f"{gold_dir}/{name}").dtypes == list(schema.items())


def test_recall_counts_groups_by_arbitrary_view_columns(spark, feeds_dir, gold_dir):
    columns = (
        "CountryCode",
        "OriginRegion",
        "CompanyCity",
        "WeekOfYear",
        "ActionTaken",
    )
    expected = (
        StoredWarehouse(spark, gold_dir)
        .recalls_view()
        .groupBy(*columns)
        .count()
        .collect()
    )
    for folder in (feeds_dir, gold_dir):
        counts_df = open_warehouse(spark, folder).recall_counts(*columns)
        assert_same_rows(counts_df.groupBy(*columns).sum("Recalls"), expected)


def test_star_schema_from_us_feeds_only_rebuilds_in_strict_mode(
    spark, tmp_path, caplog
):
    feeds = {
        "fda_enforcement": [
            make_food_recall("A", recalling_firm="Acme", country="NONE"),
            make_food_recall("B"),
        ],
        "fsis_recalls": [{"langcode": "English", "problem_type": "listeria"}],
        **{
            name: read_sample_table(name).to_pylist()
            for name in ("keyword_rules", "code_maps")
        },
    }
    for name, rows in feeds.items():
        write_rows(tmp_path / f"{name}.parquet", name, rows)
    warehouse = StoredWarehouse(spark, str(tmp_path / "star"))

    with caplog.at_level(logging.INFO, "platewatch"):
        write_star(spark, str(tmp_path), warehouse.folder)
    assert (
        "FDA: 2 recalls, 100.0% with a valid date, 100.0% unclassified" in caplog.text
    )
    assert_same_rows(
        warehouse.table("fact_recalls", "RecallKey", "CompanyKey"),
        [(1, 1), (2, 1), (3, 1)],
    )
    assert_same_rows(
        warehouse.table("dim_geography", "GeographyKey", "Country"),
        [(1, "United States"), (2, None)],
    )

    write_star(spark, str(tmp_path), warehouse.folder, strict=True)
    companies_df = warehouse.recalls_view().select("RecallKey", "CompanyName")
    assert_same_rows(companies_df, [(1, "Acme"), (2, "Unknown"), (3, "Unknown")])
    assert dq_orphans(spark, warehouse.folder).filter("OrphanRows > 0").isEmpty()


@pytest.mark.parametrize(
    ("whole_texts", "group", "firms"),
    [(False, "Other", 1), (True, "Foreign Objects", 2)],
)
def test_whole_texts_controls_classification_and_company_deduplication(
    spark, tmp_path, whole_texts, group, firms
):
    recalls = [
        make_food_recall(
            "F",
            reason_for_recall="x" * 600 + " glass",
            recalling_firm="x" * 200 + suffix,
        )
        for suffix in "AB"
    ]
    warehouse = StoredWarehouse(spark, str(tmp_path / "star"))
    write_star(
        spark,
        write_feeds(tmp_path, fda_enforcement=recalls),
        warehouse.folder,
        whole_texts=whole_texts,
    )
    assert warehouse.table("fact_recalls", "RecallGroup").collect() == [(group,)] * 2
    assert warehouse.table("dim_company").count() == firms


def test_empty_adverse_events_feed_logs_zero_reports(
    spark, empty_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "platewatch"):
        assert write_adverse_events(spark, empty_dir, str(tmp_path)).isEmpty()
    assert "0 consumer reports read" in caplog.text


def test_adverse_event_keys_are_consecutive(spark, tmp_path, caplog):
    cheese, cosmetic = (
        {"products": [{"industry_name": name}]} for name in ("Cheeses", "Cosmetics")
    )
    folder = write_feeds(
        tmp_path, adverse_reports=[cheese, cosmetic, cheese, {}, cheese]
    )
    with caplog.at_level(logging.INFO, "platewatch"):
        events_df = write_adverse_events(spark, folder, str(tmp_path / "out"))
    assert_same_rows(
        events_df.select("AdverseEventKey", "ProductType"),
        [(1, "Dairy"), (2, "Dairy"), (3, "Dairy")],
    )
    assert "5 consumer reports read, 1 on cosmetics skipped, 3 kept" in caplog.text


def test_adverse_event_scratch_files_use_zstd_and_are_removed_after_write(
    spark, tmp_path
):
    folder = write_feeds(
        tmp_path, adverse_reports=[{"products": [{"industry_name": "Cheeses"}]}] * 2
    )
    assert_zstd_parquet(open_warehouse(spark, folder).table("fact_adverse_events"))
    scratch_files_before = list_scratch_files(spark)
    events_df = write_adverse_events(spark, folder, str(tmp_path / "out"))
    assert list_scratch_files(spark) == scratch_files_before
    assert_same_rows(events_df.select("AdverseEventKey"), [(1,), (2,)])


def test_yearly_summary_skips_missing_sheet_but_requires_fact_table(
    spark, gold_dir, tmp_path, caplog
):
    folder = write_feeds(
        tmp_path,
        fsis_sheets=[{"file_name": "summary_2023.csv", "line_no": 0, "c1": "5.5"}],
    )
    with pytest.raises(FileNotFoundError):
        write_yearly_summary(spark, folder, str(tmp_path / "star"))
    summary_df = write_yearly_summary(
        spark, folder, copy_tables(gold_dir, tmp_path / "star", "fact_recalls")
    )
    assert summary_df.filter("Source = 'FSIS' AND Year >= 2022").select(
        "Year", "RecallCount"
    ).collect() == [(2023, 5)]
    assert "sheet for 2022" in caplog.text and "sheet for 2023" not in caplog.text


def test_publish_skips_incomplete_and_unlisted_tables(spark, gold_dir, tmp_path):
    staging_dir = copy_tables(gold_dir, tmp_path / "staging", "dim_company")
    target_dir = copy_tables(gold_dir, tmp_path / "gold", "dim_date")
    shutil.copytree(f"{staging_dir}/dim_company", f"{staging_dir}/unlisted")
    shutil.copytree(
        f"{staging_dir}/dim_company",
        f"{staging_dir}/dim_date",
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    dim_date_mtimes = get_file_mtimes(f"{target_dir}/dim_date")
    companies_df = spark.read.parquet(f"{staging_dir}/dim_company")
    for _ in range(2):
        status_df = publish(spark, staging_dir, target_dir)
        assert status_df.filter("RowCount IS NOT NULL").collect() == [
            ("dim_company", "published", companies_df.count())
        ]
        assert_same_rows(spark.read.parquet(f"{target_dir}/dim_company"), companies_df)
    assert get_file_mtimes(f"{target_dir}/dim_date") == dim_date_mtimes
    assert not Path(target_dir, "unlisted").exists()
    assert {
        row[1:]
        for row in publish(spark, str(tmp_path / "nothing"), target_dir).collect()
    } == {("skipped", None)}


def test_refresh_catalog_does_not_modify_files(spark, gold_dir):
    mtimes_before = get_file_mtimes(gold_dir)
    assert_same_rows(
        refresh_catalog(spark, gold_dir).collect(), refresh_catalog(spark, gold_dir)
    )
    assert get_file_mtimes(gold_dir) == mtimes_before


def test_persistent_views_match_session_views_without_modifying_files(
    spark, gold_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}'")
    mtimes_before = get_file_mtimes(gold_dir)
    for _ in range(2):
        register_in_database(spark, gold_dir, "published")
    assert get_file_mtimes(gold_dir) == mtimes_before
    warehouse = StoredWarehouse(spark, gold_dir)
    for name, view in {
        RECALLS_VIEW: warehouse.recalls_view,
        HEALTH_VIEW: warehouse.health_view,
    }.items():
        assert spark.table(f"published.{name}").dtypes == view().dtypes
        assert_same_rows(spark.table(f"published.{name}"), view())


def test_registration_refuses_to_drop_managed_table(spark, gold_dir, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("occupied.dim_date")
    with pytest.raises(ValueError, match="managed"):
        register_in_database(spark, gold_dir, "occupied")
    assert spark.table("occupied.dim_date").count() == 3


class TestSchemaUpdate:
    def drifted(self, spark, gold_dir, tmp_path, **column_exprs: str) -> str:
        events_df = StoredWarehouse(spark, gold_dir).table("fact_health_impact")
        with_exprs(events_df.drop("Serotype"), **column_exprs).write.parquet(
            str(tmp_path / "fact_health_impact")
        )
        return copy_tables(gold_dir, tmp_path, "dim_date")

    def test_rewrites_only_drifted_tables_and_preserves_values(
        self, spark, gold_dir, tmp_path
    ):
        column_exprs = {
            "Year": "coalesce(double(Year), double('NaN'))",
            "Deaths": "string(Deaths)",
            "Extra": "1",
        }
        folder = self.drifted(spark, gold_dir, tmp_path, **column_exprs)
        dim_date_mtimes = get_file_mtimes(tmp_path / "dim_date")
        report_df = update_schemas(spark, folder).select(
            "ColumnName", "StoredType", "DeclaredType"
        )
        type_changes = [("Year", "double", "int"), ("Deaths", "string", "int")]
        assert_same_rows(
            report_df,
            [*type_changes, ("Extra", "int", None), ("Serotype", None, "string")],
        )
        expected_df = with_exprs(
            StoredWarehouse(spark, gold_dir).health_view(), Serotype="string(NULL)"
        )
        assert_same_rows(spark.table("vw_health_impact_analysis"), expected_df)
        assert get_file_mtimes(tmp_path / "dim_date") == dim_date_mtimes
        assert update_schemas(spark, folder).isEmpty()

    @pytest.mark.parametrize("value", ["1.5D", "1e12D", "'many'"])
    def test_rejects_lossy_cast(self, spark, gold_dir, tmp_path, value):
        folder = self.drifted(spark, gold_dir, tmp_path, Deaths=value)
        mtimes_before = get_file_mtimes(tmp_path / "fact_health_impact")
        with pytest.raises(
            PySparkException, match="fact_health_impact.Deaths is declared int"
        ):
            update_schemas(spark, folder)
        assert get_file_mtimes(tmp_path / "fact_health_impact") == mtimes_before


def test_validation_counts_missing_tables_as_empty(spark, gold_dir, tmp_path, caplog):
    folder = copy_tables(gold_dir, tmp_path, "fact_recalls")
    report = {row[:2]: row.Value for row in validate_star(spark, folder).collect()}
    assert report["size", "dim_geography"] == report["health", "Illnesses"] == 0
    assert report["orphans", "GeographyKey"] == report["size", "fact_recalls"] > 0
    assert "lacks the table dim_geography" in caplog.text


def test_quality_script_writes_all_sections(spark, feeds_dir, gold_dir, tmp_path):
    reference_queries = {
        "counts_by_source": ("dq_source_dates", "SELECT Source, RecordCount"),
        "date_ranges": (
            "dq_source_dates",
            "SELECT Source, EarliestDate, LatestDate, YearSpan",
        ),
        "classes": ("class_distribution", ""),
        "top_states": ("state_top20", "SELECT * EXCLUDE Position"),
        "years": ("calendar_recalls", "SELECT Year, Source, count(*) GROUP BY ALL"),
        "top_categories": ("category_top15", "SELECT * EXCLUDE Position"),
        "top_companies": ("company_top15", "SELECT * EXCLUDE Position"),
        "outbreaks_by_year": (
            "health_measures_by_year",
            "SELECT Period::INT, #2, #3, #4, #5 WHERE Period <> 'Total'",
        ),
        "top_pathogens": ("pathogen_top15", "SELECT * EXCLUDE Position"),
        "null_counts": (
            "fact_recalls",
            "SELECT count(*), count(*) - count(COLUMNS('^Recall(ID|Date)|Source'))",
        ),
        "orphan_counts": (
            "dq_orphans",
            "SELECT KeyColumn, OrphanRows WHERE KeyColumn SIMILAR TO '(Geo|Class).*'",
        ),
        "latest_months": ("monthly_trend_24", ""),
        "summary": ("sql_quality_report", ""),
    }
    assert reference_queries.keys() == STATEMENTS.keys()
    run_quality_script(spark, gold_dir, str(tmp_path))
    for section, (source, select_clause) in reference_queries.items():
        _, expected_rows = run_duckdb(
            with_dependency_ctes(f"-- uses: {source}\nFROM {source} {select_clause}"),
            feeds_dir,
        )
        assert_same_rows(spark.read.parquet(str(tmp_path / section)), expected_rows)


def test_review_export_writes_sorted_standard_csv(spark, feeds_dir, gold_dir, tmp_path):
    def read_csv_rows(name: str) -> list[list[str]]:
        rows = []
        for path in sorted((tmp_path / name).glob("part-*")):
            with path.open(newline="", encoding="utf-8") as file:
                rows += list(csv.reader(file))[1:]
        return rows

    export_review(spark, gold_dir, str(tmp_path))
    records = read_csv_rows("all_records")
    sort_keys = [
        (category, group, not subgroup, subgroup, source)
        for _, source, category, group, subgroup, _ in records
    ]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(
        read_csv_rows("unclassified"),
        [record for record in records if record[2] == "Other"],
    )
    for name, query_name in {
        "summary": "review_summary",
        "by_source": "review_by_source",
    }.items():
        assert_same_rows(
            read_csv_rows(name),
            [map(str, row) for row in run_duckdb(duckdb_sql(query_name), feeds_dir)[1]],
        )


def test_key_counts_returns_exact_distinct_counts(spark, tmp_path):
    distinct_keys = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40]
    rows = [(key,) for key in [*distinct_keys, 1, 63, -1, None, None]]
    spark.createDataFrame(rows, "RecallKey bigint").write.parquet(
        str(tmp_path / "fact_recalls")
    )
    counts_df = key_counts(
        StoredWarehouse(spark, str(tmp_path)), ["fact_recalls", "dim_date"]
    )
    assert_same_rows(
        counts_df, [("fact_recalls", len(rows), len(distinct_keys)), ("dim_date", 0, 0)]
    )


def test_refresh_cleans_up_scratch_files(spark, tmp_path):
    folder = write_feeds(
        tmp_path, fda_enforcement=[make_food_recall("A"), make_food_recall("B")]
    )
    scratch_files_before = list_scratch_files(spark)
    counts_df = refresh.refresh(
        spark, folder, str(tmp_path / "staging"), str(tmp_path / "gold")
    )
    assert list_scratch_files(spark) == scratch_files_before
    assert ("fact_recalls", 2, 2) in counts_df.collect()


def test_refresh_resumes_after_last_completed_stage(
    spark, feeds_dir, gold_dir, tmp_path, monkeypatch
):
    staging_dir = str(tmp_path / "staging")
    target_dir = str(tmp_path / "gold")

    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_yearly_summary", raise_interrupted)
        refresh.refresh(spark, feeds_dir, staging_dir, target_dir)
    assert not Path(target_dir).exists()

    completed_stage_mtimes = get_file_mtimes(staging_dir)
    counts_df = refresh.refresh(spark, feeds_dir, staging_dir, target_dir)
    assert completed_stage_mtimes.items() <= get_file_mtimes(staging_dir).items()
    row_counts = {
        name: StoredWarehouse(spark, gold_dir).table(name).count()
        for name in GOLD_SCHEMAS
    }
    assert_same_rows(
        counts_df,
        [(name, row_count, row_count) for name, row_count in row_counts.items()],
    )
    assert_same_rows(
        *(
            spark.read.parquet(f"{folder}/validation_report")
            for folder in (target_dir, gold_dir)
        )
    )

    # A completed run is not resumed: the next run starts by rebuilding the star schema.
    monkeypatch.setattr(refresh, "write_star", raise_interrupted)
    with pytest.raises(InterruptedError):
        refresh.refresh(spark, feeds_dir, staging_dir, target_dir)
