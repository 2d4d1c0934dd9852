"""Verify that every batch query expressible in SQL matches its reference SQL exactly in columns, types and rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from platewatch.crosscheck import duckdb_sql, statements
from platewatch.registry import all_queries
from platewatch.warehouse.model import StoredWarehouse
from tests.comparing import assert_matches_sql

QUERIES_BY_SETTING = {
    "feeds": [
        name
        for name in all_queries()
        if name in statements() and not name.startswith("stream_")
    ],
    # Reports and data quality checks that also run against the gold layer.
    "gold": """
        view_recalls_analysis view_health_impact dq_source_dates dq_null_threshold dq_orphans dq_expected_counts
        class_distribution category_top15 company_top15 state_top20 state_year_matrix origin_flows taxonomy_share
        region_severity_comparison recall_measures_by_slicer recall_reach_measures recalls_avg_monthly recalls_to_date
        recalls_monthly_trends fiscal_quarter_recalls recent_recalls_10 recall_events_summary health_measures_by_year
        adverse_breakdown product_type_recalls_vs_adverse yearly_summary_totals species_totals
    """.split(),
    # Queries that must return rows on empty input, or that special-case it.
    "empty": """
        star_validation_report dq_null_threshold dq_orphans dq_expected_counts dq_type_conformance cdc_feed_profile
        cdc_snapshot_merge recall_measures_by_slicer recall_reach_measures recalls_yoy_growth health_measures_by_year
        adverse_outcome_totals species_totals rule_hit_audit firm_groups class1_alert_run recent_recalls_10
    """.split(),
    # Queries where a foreign key can default to 1 with no matching dimension row.
    "blank": """
        view_recalls_analysis recall_reach_measures recalls_avg_monthly product_type_recalls_vs_adverse
        recall_events_summary region_severity_comparison company_top15
    """.split(),
    # Queries whose joins and row numbering execute differently on large tables.
    "shuffled": """
        view_recalls_analysis fact_recalls_strict vehicle_illness_table firm_groups fda_recall_upsert
        cdc_snapshot_merge class1_alert_run
    """.split(),
    # Queries that parse or format dates.
    "unusual_session": ["recalls_harmonized", "view_health_impact"],
}

SESSION_SETTINGS = {
    "shuffled": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    },
    "unusual_session": {
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.ansi.enabled": False,
    },
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, feeds_dir, gold_dir, empty_dir, blank_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently in separate Spark sessions, since a single case leaves most cores idle."""

    def compare(setting: str, name: str) -> None:
        session = spark.newSession()
        for key, value in SESSION_SETTINGS.get(setting, {}).items():
            session.conf.set(key, value)
        input_dir = {"empty": empty_dir, "blank": blank_dir}.get(setting, feeds_dir)
        result_df = all_queries()[name](
            session, gold_dir if setting == "gold" else input_dir
        )
        assert_matches_sql(result_df, duckdb_sql(name), input_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["setting"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("setting", "name"),
    [
        (setting, name)
        for setting, names in QUERIES_BY_SETTING.items()
        for name in names
    ],
)
def test_query(comparisons, setting, name):
    comparisons[setting, name].result()


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        *(
            (name, name)
            for name in (
                "dim_date",
                "dim_geography",
                "dim_classification",
                "dim_product",
                "dim_company",
            )
        ),
        *((name, name) for name in ("fact_recalls", "fact_health_impact")),
        ("fact_yearly_summary", "yearly_summary_build"),
        ("fact_fsis_species", "species_by_year"),
        ("fact_adverse_events", "adverse_events"),
    ],
)
def test_published_table(spark, feeds_dir, gold_dir, table, statement):
    published_df = StoredWarehouse(spark, gold_dir).table(table).drop("AdverseEventKey")
    assert_matches_sql(published_df, duckdb_sql(statement), feeds_dir)
