"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import json
import logging
import re
from datetime import date
from pathlib import Path

import pytest

from platewatch.plans.agency_files import write_star_from_downloads
from platewatch.plans.builds import write_star
from platewatch.quality.validation import validate_star
from platewatch.registry import all_queries
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import RECALL_FEEDS
from platewatch.storage import files
from platewatch.warehouse import dimensions, facts, model, views
from platewatch.warehouse.catalog import register_in_database, register_with_views
from tests.comparing import assert_same_rows, list_scratch_files
from tests.feed_files import make_food_recall, make_meat_recall, write_feeds
from tests.test_downloads import write_downloads


@pytest.fixture
def plan_of(spark, feeds_dir, set_conf, capsys):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(query_name: str, input_dir: str = feeds_dir) -> str:
        all_queries()[query_name](spark, input_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "recalls_fda",
        "recalls_rasff",
        "recall_reasons_classified",
        "products_categorized",
    ],
)
def test_narrow_transformations_have_no_exchange(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_report_scans_only_required_feeds_and_columns(plan_of):
    plan = plan_of("fiscal_quarter_recalls")
    scanned_columns = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scanned_columns == [
        {"event_id", "product_type", "recall_initiation_date", "report_date"},
        {"recall_number", "open_date", "langcode", "recall_type"},
    ]
    assert "EqualTo(product_type,Food)" in plan


@pytest.mark.parametrize(
    "name", ["yearly_source_crosstab", "company_rolling_12m", "approx_distinct_recalls"]
)
def test_filters_do_not_reparse_dates(plan_of, name):
    assert plan_of(name).count("report_date#") == plan_of("recalls_fda").count(
        "report_date#"
    )


def test_reports_deduplicate_reasons_before_classifying(plan_of):
    plan = plan_of("taxonomy_share")
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index(
        "HashAggregate(keys=[ReasonForRecall"
    )


def test_gold_report_joins_only_required_dimensions(plan_of, gold_dir):
    assert set(re.findall(r"dim_\w+", plan_of("state_top20", gold_dir))) == {
        "dim_geography",
        "dim_classification",
    }


@pytest.mark.parametrize(
    ("size", "is_spread"), [(1 << 20, False), (20 << 20, True), (1 << 40, False)]
)
def test_only_mid_sized_input_is_repartitioned_for_parallelism(
    spark, feeds_dir, monkeypatch, size, is_spread
):
    monkeypatch.setattr(files, "size", lambda _spark, _path: size)
    feeds = Feeds(spark, feeds_dir)
    pages_df = feeds.read("fda_pages")
    assert (feeds.spread(pages_df, "page_id") is not pages_df) == is_spread


@pytest.fixture
def executed_plans(spark, set_conf):
    """Return a callable that lists the final plans executed since the test began, each split into operators."""
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    set_conf({"spark.sql.adaptive.enabled": "false"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_plans(count: int) -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(runs.apply, range(runs.size()))
        }

    baseline_id = max(get_latest_plans(1), default=-1)
    return lambda: [
        plan.split("\n\n")
        for run_id, plan in get_latest_plans(200).items()
        if run_id > baseline_id
    ]


def test_star_build_scans_feeds_and_shuffles_long_texts_once(
    spark, feeds_dir, tmp_path, set_conf, executed_plans
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_star(spark, feeds_dir, str(tmp_path))
    operators = [op for plan in executed_plans() for op in plan]
    assert [
        sum(f"{feed}.parquet]" in op for op in operators) for feed in RECALL_FEEDS
    ] == [1] * 5
    shuffles = [op for op in operators if re.match(r"\s*\(\d+\) Exchange", op)]
    assert (
        sum(
            bool(re.search("ReasonForRecall|DistributionScope", shuffle))
            for shuffle in shuffles
        )
        == 1
    )


def test_star_build_writes_facts_first_and_cleans_up_scratch_files(
    spark, feeds_dir, tmp_path, set_conf, executed_plans
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files_before = list_scratch_files(spark)
    assert (
        write_star(spark, feeds_dir, str(tmp_path)).filter("RowCount > 0").count() == 7
    )
    assert list_scratch_files(spark) == files_before
    first_write = next(
        plan for plan in map("\n".join, executed_plans()) if str(tmp_path) in plan
    )
    assert f"{tmp_path}/fact_recalls" in first_write and "_slice" not in first_write


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_large_fact_table_is_shuffled_and_written_in_batches(
    spark, tmp_path, set_conf, monkeypatch, executed_plans, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(model, "LEAST_PART_ROWS", 50)
    recalls = [
        make_food_recall(
            f"F-{n}",
            row_id=1000 * n,
            product_description=f"jam {n % 7}",
            recalling_firm=f"Firm {n % 3}",
        )
        for n in range(200)
    ]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[*recalls, make_food_recall("nameless", row_id=1 << 40)],
    )
    write_star(spark, input_dir, str(tmp_path / "star"))
    path = str(tmp_path / "star" / "fact_recalls")
    writes = [
        plan
        for plan in map("\n".join, executed_plans())
        if path in plan and "row_number()" in plan
    ]
    assert len(writes) == 4
    expected = [(n + 1, f"F-{n}", n % 7 + 1, n % 3 + 1) for n in range(200)] + [
        (201, "nameless", 1, 1)
    ]
    assert_same_rows(
        spark.read.parquet(path).select(
            "RecallKey", "RecallID", "ProductKey", "CompanyKey"
        ),
        expected,
    )


def test_star_build_from_downloads_avoids_count_only_scans(
    spark, tmp_path, set_conf, executed_plans
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "1b"})
    downloads_dir = write_downloads(tmp_path, "fsis", "cdc")
    # The duplicate, null-ID and empty records are synthetic test data.
    jam = make_food_recall("F-1", product_description="jam", recalling_firm="Acme")
    tea = make_food_recall("F-2", product_description="tea", recalling_firm="Best")
    (tmp_path / "fda_enforcement").mkdir()
    (tmp_path / "fda_enforcement/all.json").write_text(
        json.dumps({"results": [jam, {}, tea, tea, make_food_recall(None)]})
    )
    lineage = write_star_from_downloads(
        spark, downloads_dir, str(tmp_path / "star")
    ).collect()
    assert_same_rows(
        [
            (
                row.Feed,
                row.Position,
                row.FactKey,
                row.RecordID,
                row.ProductName,
                row.CompanyName,
            )
            for row in lineage
        ],
        [
            ("fda_enforcement", 1, 1, "F-1", "jam", "Acme"),
            ("fda_enforcement", 3, 2, "F-2", "tea", "Best"),
            ("fda_enforcement", 4, 3, "F-2", "tea", "Best"),
            ("fda_enforcement", 5, 4, None, "jam", "Acme"),
            ("fsis_recalls", 1, 5, "M-1", "jam", "Acme"),
            ("fsis_recalls", 2, 6, "M-2", "jam", "Acme"),
            ("cdc_outbreaks", 2, 1, "CDC-1", None, None),
        ],
    )
    scans = [op for plan in executed_plans() for op in plan if "Location:" in op]
    expected = {
        # One scan each to compute file sizes, detect skewed files and write the numbered copy.
        r"platewatch-fda_enforcement-\w+/rows": 3,
        # Position index (1), dimensions (4), a sketch and a join for each of five keys (10), facts (1), lineage (1).
        r"platewatch-recalls-\w+/rows": 17,
        "feeds/cdc_outbreaks.parquet": 4,
        "star/fact_recalls": 2,
        "star/fact_lineage": 2,
        "star/dim_product": 1,
    }
    assert {
        table: sum(bool(re.search(f"{table}]", scan)) for scan in scans)
        for table in expected
    } == expected
    assert all("IsNotNull(Firm)" in scan for scan in scans if "Firm:string" in scan)


def test_coverage_metrics_are_aggregated_across_fact_batches(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(model, "LEAST_PART_ROWS", 2)
    recalls = [
        make_food_recall("F-1", row_id=n << 20, reason_for_recall="listeria")
        for n in range(3)
    ]
    undated = make_food_recall(None, row_id=1 << 30, recall_initiation_date=None)
    input_dir = write_feeds(
        tmp_path, fda_enforcement=[*recalls, undated], fsis_recalls=[make_meat_recall()]
    )
    with caplog.at_level(logging.INFO, "platewatch.plans.builds"):
        write_star(spark, input_dir, str(tmp_path / "star"))
    assert caplog.messages == [
        "FDA: 4 recalls, 75.0% with a valid date, 25.0% unclassified",
        "FSIS: 1 recalls, 0.0% with a valid date, 100.0% unclassified",
    ]


def test_product_text_is_shuffled_at_most_once_per_plan(
    spark, feeds_dir, executed_plans
):
    all_queries()["dim_product"](spark, feeds_dir).collect()
    shuffles_per_plan = [
        [op for op in plan if re.match(r"\s*\(\d+\) Exchange", op)]
        for plan in executed_plans()
    ]
    assert (
        max(
            sum("ProductText" in op for op in shuffles)
            for shuffles in shuffles_per_plan
        )
        == 1
    )


def test_event_summary_shuffles_products_once_and_never_shuffles_reasons(
    spark, feeds_dir, executed_plans
):
    all_queries()["recall_events_summary"](spark, feeds_dir).collect()
    shuffles = [
        op
        for plan in executed_plans()
        for op in plan
        if re.match(r"\s*\(\d+\) Exchange", op)
    ]
    assert [
        sum(column in shuffle for shuffle in shuffles)
        for column in ("ProductText", "ReasonForRecall")
    ] == [1, 0]


def test_event_summary_counts_duplicates_and_defaults_to_first_dimension_members(
    spark, tmp_path
):
    # The duplicate and incomplete records are synthetic test data.
    tea = make_food_recall(
        "F-2",
        row_id=2,
        event_id="A",
        product_description="tea",
        classification="Class III",
    )
    recalls = [
        make_food_recall("F-1", product_description="jam", classification="Class II"),
        tea,
        tea,
        make_food_recall(
            "F-3", event_id="B", product_description="jam", reason_for_recall="listeria"
        ),
        make_food_recall(None, event_id="B", recall_initiation_date="20190301"),
        make_food_recall(
            None, event_id="C", product_description="", recall_initiation_date=None
        ),
        make_food_recall("F-4", event_id=""),
    ]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=recalls,
        fsis_recalls=[make_meat_recall(recall_number="A"), {}],
    )
    assert_same_rows(
        all_queries()["recall_events_summary"](spark, input_dir),
        [
            ("FDA", "A", 2, 1, date(2020, 1, 15), 2, "Other"),
            ("FDA", "B", 2, 1, date(2019, 3, 1), 5, "Biological Contamination, Other"),
            ("FDA", "C", 1, 1, None, 5, "Other"),
            ("FSIS", "A", 1, 1, None, 5, "Other"),
        ],
    )


def test_intermediate_tables_store_short_description_once(spark, tmp_path):
    short, long = "plum jam", "pear " * 60
    recalls = [
        make_food_recall("F-1", product_description=text)
        for text in (short, long, "", None)
    ]
    warehouse = model.DerivedWarehouse(
        Feeds(spark, write_feeds(tmp_path, fda_enforcement=recalls))
    )
    warehouse.share_staging()
    files_before = list_scratch_files(spark)
    assert_same_rows(
        warehouse.table("dim_product", "ProductText", "ProductName"),
        [(short, short), (long[:200], long)],
    )
    scratch_dfs = [
        spark.read.parquet(str(table_dir))
        for table_dir in {
            path.parent for path in list_scratch_files(spark) - files_before
        }
    ]
    assert [sum(row.count(short) for row in df.collect()) for df in scratch_dfs] == [
        1,
        1,
    ]


def test_yearly_summary_leaves_no_shuffle_files(spark, gold_dir):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    totals_df = spark.createDataFrame(
        [(2022, 3, 40)], "Year int, RecallCount bigint, PoundsRecalled bigint"
    )
    summary_df = facts.build_yearly_summary(
        model.StoredWarehouse(spark, gold_dir).table("fact_recalls"), totals_df
    )
    assert len(summary_df.collect()) > 1
    assert list_shuffle_files() <= files_before


@pytest.mark.parametrize(
    "name",
    [
        "fact_recalls",
        "sql_quality_report",
        "view_recalls_analysis",
        "gold_catalog_refresh",
        "gold_publish",
        "star_incremental_load",
        "star_schema_build",
        "star_validation_report",
        "warehouse_full_refresh",
    ],
)
def test_fact_numbering_avoids_collect_list(
    spark, feeds_dir, set_conf, executed_plans, name
):
    """Rows buffered for the classifier spill to disk, so per-row key arrays would use thousands of times more space."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    all_queries()[name](spark, feeds_dir).collect()
    plans = [
        plan
        for plan in map("\n".join, executed_plans())
        if "keyword_hits" in plan and "row_number()" in plan
    ]
    assert plans and not any("collect_list" in plan for plan in plans)


def test_validation_aggregates_by_key_before_shuffling(spark, gold_dir, executed_plans):
    validate_star(spark, gold_dir).collect()
    shuffles = [
        op
        for plan in executed_plans()
        for op in plan
        if re.match(r"\s*\(\d+\) Exchange", op)
    ]
    keys = [
        set(re.findall(r"(Product|Geography|Classification|Date)Key", shuffle))
        for shuffle in shuffles
    ]
    assert {"Product"} in keys and max(map(len, keys)) == 1


def test_registering_views_triggers_no_spark_jobs(spark, gold_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "registering")
    register_with_views(spark, gold_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup("registering") == []


@pytest.mark.parametrize(
    ("columns", "joined"), [("Source", set()), ("CompanyName", {"dim_company"})]
)
def test_view_query_joins_only_required_dimensions(
    spark, gold_dir, executed_plans, columns, joined
):
    register_with_views(spark, gold_dir)
    spark.sql(
        f"SELECT {columns}, count(*) FROM {views.RECALLS_VIEW} GROUP BY ALL"
    ).collect()
    plan = "\n".join(executed_plans()[-1])
    assert set(re.findall(r"dim_\w+", plan)) == joined and ("Join" in plan) == bool(
        joined
    )


def test_view_shuffles_facts_before_adding_dimension_columns(
    spark, gold_dir, set_conf, executed_plans
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    register_with_views(spark, gold_dir)
    spark.table(views.RECALLS_VIEW).collect()
    shuffles = [
        op for op in executed_plans()[-1] if re.match(r"\s*\(\d+\) Exchange", op)
    ]
    shuffles_by_key = {
        re.search(r"\w+Key", op.partition("Arguments:")[2])[0]: op
        for op in shuffles
        if "RecallID" in op
    }
    assert not re.search(
        "ProductName|SeverityLevel",
        shuffles_by_key["CompanyKey"] + shuffles_by_key["ProductKey"],
    )
    assert "DateKey" not in shuffles_by_key


def test_permanent_view_salts_default_dimension_key(
    spark, gold_dir, tmp_path, set_conf, monkeypatch
):
    monkeypatch.setattr(views, "SLICE_ROWS", 10)
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    spark.sql(f"CREATE DATABASE sliced LOCATION '{tmp_path}'")
    register_in_database(spark, gold_dir, "sliced")
    view_df = spark.sql(
        f"SELECT RecallKey, CompanyName FROM sliced.{views.RECALLS_VIEW}"
    )
    partition_sizes = list(map(len, view_df.rdd.glom().collect()))
    assert len(partition_sizes) > 1 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
    reference_sql = "SELECT RecallKey, CompanyName FROM sliced.fact_recalls JOIN sliced.dim_company USING (CompanyKey)"
    assert_same_rows(view_df, spark.sql(reference_sql))


def test_recent_recalls_query_does_not_build_full_dimensions(
    spark, feeds_dir, monkeypatch
):
    original_with_keys = dimensions.with_keys
    row_counts = []

    def with_keys_spy(members_df, table):
        row_counts.append(members_df.count())
        return original_with_keys(members_df, table)

    monkeypatch.setattr(dimensions, "with_keys", with_keys_spy)
    assert all_queries()["recent_recalls_10"](spark, feeds_dir).count() == 10
    assert len(row_counts) == 4 and max(row_counts) < 50
