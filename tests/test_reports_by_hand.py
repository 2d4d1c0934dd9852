"""Test reports and data quality checks against manually calculated results."""

from __future__ import annotations

from datetime import date
from platewatch.insights.reaction_signals import adverse_reaction_signals
from platewatch.quality.settings_checks import dq_code_map_gaps, dq_species_coverage
from platewatch.reports.distributions import class_distribution
from platewatch.reports.events import recent_recalls_10
from platewatch.reports.firms import company_rolling_12m, company_top15
from platewatch.reports.geography import origin_flows, state_top20
from platewatch.reports.measures import recall_reach_measures
from platewatch.reports.trends import (
    fiscal_quarter_recalls,
    recalls_to_date,
    recalls_yoy_growth,
)
from platewatch.staging.eu import rasff_current_standardized
from platewatch.staging.uk import uk_alerts_flat
from tests.comparing import assert_same_rows
from tests.feed_files import eu_notice, make_food_recall, make_meat_recall, write_feeds


def on(initiation_date: str | None, **fields) -> dict:
    return make_food_recall("F", recall_initiation_date=initiation_date, **fields)


def test_rolling_12m_window_handles_leap_day(spark, tmp_path):
    days = [
        "20230228",
        "20230301",
        "20230301",
        "20240228",
        "20240229",
        "20240301",
        "20250228",
        "20110101",
    ]
    classes = {"20230301": "Class I", "20240228": "class i"}
    recalls = [
        on(day, recalling_firm="Acme", classification=classes.get(day)) for day in days
    ]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            *recalls,
            on("20240229", recalling_firm="ACME"),
            on("20240229"),
        ],
    )
    assert_same_rows(
        company_rolling_12m(spark, input_dir),
        [
            ("Acme", date(2023, 2, 28), 1, 1, 0),
            ("Acme", date(2023, 3, 1), 2, 3, 2),
            ("Acme", date(2024, 2, 28), 1, 3, 2),
            ("Acme", date(2024, 2, 29), 1, 4, 2),
            ("Acme", date(2024, 3, 1), 1, 3, 0),
            ("Acme", date(2025, 2, 28), 1, 3, 0),
            ("ACME", date(2024, 2, 29), 1, 1, 0),
        ],
    )


def test_running_totals_reset_each_month_and_year(spark, tmp_path):
    recalls = [on("20240131"), on("20240229"), on("20240229"), on("20241231"), on(None)]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=recalls,
        fsis_recalls=[make_meat_recall(open_date="2024-02-01")],
    )
    totals = {row[:2]: row[2:] for row in recalls_to_date(spark, input_dir).collect()}
    assert len(totals) == 5 * 5479
    assert [
        totals["FDA", date_key]
        for date_key in (20240228, 20240229, 20240301, 20241231, 20250101)
    ] == [
        (0, 0, 1),
        (2, 2, 3),
        (0, 0, 3),
        (1, 1, 4),
        (0, 0, 0),
    ]
    assert (totals["All", 20240229], totals["RASFF", 20240229]) == (
        (2, 3, 4),
        (0, 0, 0),
    )


def test_yoy_growth_is_zero_when_prior_year_has_no_recalls(spark, tmp_path):
    years = [2011, 2012, 2012, 2013, 2013, 2013, 2015, 2016]
    growth_df = recalls_yoy_growth(
        spark,
        write_feeds(tmp_path, fda_enforcement=[on(f"{year}0601") for year in years]),
    )
    assert growth_df.count() == 75
    assert_same_rows(
        growth_df.filter("Source = 'All' AND Year <= 2016").drop("Source"),
        [
            (2012, 2, 0, 0.0, "◆ Stable"),
            (2013, 3, 2, 0.5, "▲ Increasing"),
            (2014, 0, 3, -1.0, "▼ Decreasing"),
            (2015, 1, 0, 0.0, "◆ Stable"),
            (2016, 1, 1, 0.0, "◆ Stable"),
        ],
    )


def test_fiscal_year_starts_in_october(spark, tmp_path):
    events = [
        ("20230930", "A"),
        ("20231001", "A"),
        ("20231231", "A"),
        ("20231231", None),
        ("20240401", "B"),
    ]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[on(day, event_id=event_id) for day, event_id in events],
        fsis_recalls=[make_meat_recall(open_date="2026-10-01", recall_number="1")],
        rasff_current=[eu_notice()],
    )
    assert_same_rows(
        fiscal_quarter_recalls(spark, input_dir),
        [
            ("FDA", 2023, 4, 1, 1, 1),
            ("FDA", 2024, 1, 3, 1, 3),
            ("FDA", 2024, 3, 1, 1, 4),
            ("FSIS", 2027, 1, 1, 1, 1),
        ],
    )


def test_origin_flows_default_to_first_dimension_member_and_break_ties_by_name(
    spark, tmp_path
):
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            on(
                "20200101",
                state="OH",
                country="USA",
                classification="Class I",
                reason_for_recall="glass",
            ),
            on(
                "20200101",
                country="ITALY",
                classification="Class III",
                reason_for_recall="glass",
            ),
            on("20200101"),
        ],
        rasff_current=[
            eu_notice(origin="Italy", hazards="listeria", risk_decision="serious"),
            eu_notice(origin="Italy", notifying_country="ITALY"),
            eu_notice(origin="Italy", notifying_country="Spain"),
            eu_notice(origin="Italy, Spain", notifying_country="Spain"),
        ],
    )
    assert_same_rows(
        origin_flows(spark, input_dir),
        [
            ("United States", "United States", 1, 1, 1.0, False, "Foreign Objects"),
            ("Italy", "United States", 2, 1, 0.5, True, "Biological Contamination"),
            ("Italy", "Italy", 1, 0, 0.25, False, "Other"),
            ("Italy", "Spain", 1, 0, 0.25, True, "Other"),
        ],
    )


def test_meat_recalls_are_attributed_to_first_company(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            on(
                "20200101",
                state="TX",
                recalling_firm="Zeta",
                product_description="thing",
                classification="Class I",
            ),
            on(
                "20210101",
                state="OH",
                recalling_firm="Acme",
                product_description="thing",
                classification="Class II",
            ),
            on(
                None,
                state="OH",
                recalling_firm="Acme",
                product_description="thing",
                classification="Class II",
            ),
        ],
        fsis_recalls=[
            make_meat_recall(
                open_date="2020-05-05", product="ham", species="Beef", recall_class="1"
            )
        ],
    )
    assert_same_rows(
        recall_reach_measures(spark, input_dir),
        [
            ("2020", 1, 1, 2, "Beef", 1, 1),
            ("2021", 1, 1, 1, "Other", 1, 0),
            ("Total", 2, 2, 2, "Other", 2, 2),
        ],
    )
    assert company_top15(spark, input_dir).collect() == [
        (1, "Acme", "OH", 2, 0),
        (2, "Zeta", "TX", 2, 2),
    ]
    assert state_top20(spark, input_dir).collect() == [
        (1, "OH", "United States", 2, 0),
        (2, "TX", "United States", 1, 1),
    ]
    shares = {
        row[:2]: round(float(row[-1]), 2)
        for row in class_distribution(spark, input_dir).collect()
    }
    assert shares == {
        ("FDA", "Class I"): 33.33,
        ("FDA", "Class II"): 66.67,
        ("FSIS", "Class I"): 100,
    }


def test_recent_recalls_use_first_seen_dimension_attributes(spark, tmp_path):
    prefix = "x" * 200
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            on("20120101"),
            on(
                "20120101",
                recalling_firm="First",
                city="Akron",
                product_description="milk",
                classification="Class II",
            ),
            on(
                "20120101",
                recalling_firm="Acme",
                city="Old Town",
                state="TX",
                product_description=f"{prefix} old",
            ),
            on(
                "20260101",
                recalling_firm="Acme",
                city="New Town",
                product_description=f"{prefix} new",
                row_id=9000,
            ),
        ],
        rasff_current=[
            eu_notice(origin="GREAT BRITAIN", row_id=50),
            eu_notice("01-01-2025 00:00:00", row_id=60),
        ],
        uk_alerts=[{"created": "2024-01-01", "row_id": 70}],
    )
    columns = [
        "RecallKey",
        "State",
        "CountryCode",
        "OriginalClassification",
        "ProductName",
        "CompanyCity",
    ]
    assert recent_recalls_10(spark, input_dir, limit=3).select(columns).collect() == [
        (4, None, "USA", "Class II", f"{prefix} old", "Old Town"),
        (6, "TX", "USA", "unknown", "milk", "Akron"),
        (7, None, None, "Alert", "milk", "Akron"),
    ]


def test_uk_alerts_use_last_valid_type_code_and_risk_statement(spark, tmp_path):
    alert = {
        "created": "2024-02-29T23:30:00-05:00",
        "short_title": "Short",
        "alert_types": ["x/AA", "x/PRIN", "x/fafa", None],
        "product_details": [{"product_name": "nan"}, {"product_name": "Second"}],
        "problem": [
            {"risk_statement": "First", "allergen": [{"label": "Milk"}, {"label": ""}]},
            {"risk_statement": "Last", "allergen": [{"label": "Milk"}]},
            {"risk_statement": "None"},
        ],
        "country": [
            {"label": '["Wales", "England"]'},
            {"label": "[]"},
            {"label": "Scotland"},
        ],
        "status": {"label": '["Published"]'},
    }
    passthrough_cols = ("Reference", "Title", "Url")
    assert_same_rows(
        uk_alerts_flat(
            spark, write_feeds(tmp_path, uk_alerts=[alert, {"created": "2023-02-29"}])
        ).drop(*passthrough_cols),
        [
            (
                1,
                date(2024, 2, 29),
                "Short",
                "Product Recall",
                "Last",
                "Milk, Milk",
                "Wales, Scotland",
                "Published",
            ),
            (2, None, None, "Alert", None, None, "United Kingdom", None),
        ],
    )


def test_rasff_filters_invalid_dates_and_parses_only_first_hazard(spark, tmp_path):
    notices = [
        eu_notice(
            "01-01-2021 00:00:00",
            hazards="Aflatoxin B-1  -{ mycotoxins }, lead - {metals}",
        ),
        eu_notice("29-02-2024 23:59:59", hazards="lead - {}"),
        *map(
            eu_notice,
            [
                "31-12-2020 23:59:59",
                "29-02-2023 10:00:00",
                "1-1-2022 10:00:00",
                "01-01-2022 24:00:00",
            ],
        ),
    ]
    standardized_df = rasff_current_standardized(
        spark, write_feeds(tmp_path, rasff_current=notices)
    )
    assert_same_rows(
        standardized_df.select("NotifiedDate", "Substance", "HazardCategory"),
        [
            (date(2021, 1, 1), "Aflatoxin B-1", "mycotoxins"),
            (date(2024, 2, 29), "lead - {}", None),
        ],
    )


def test_species_coverage_maps_catfish_to_siluriformes(spark, tmp_path):
    species = ["Catfish", "Mixed Meat", "Bison", "nan", "CATFISH "]
    notices = [
        make_meat_recall(
            recall_number=f"{name} 1", species=name, open_date="2012-06-01"
        )
        for name in species
    ]
    sheet = [
        {"file_name": "species_by_year.csv", "line_no": 8, "c1": "3", "c2": "1"},
        {"file_name": "species_by_year.csv", "line_no": 18, "c1": "70", "c2": "5"},
    ]
    coverage_df = dq_species_coverage(
        spark,
        write_feeds(tmp_path, fsis_recalls=notices + notices[:1], fsis_sheets=sheet),
    )
    rows = {row[:2]: row[2:] for row in coverage_df.collect()}
    assert rows[2012, "Siluriformes (Fish)"] == (3, 70, 2, -1)
    assert (
        rows[2012, "Mixed"]
        == rows[2012, "Not listed"]
        == rows[2012, "Not stated"]
        == (0, None, 1, 1)
    )
    assert (rows[None, "Siluriformes (Fish)"], rows[2012, "All"]) == (
        (4, 75, 2, -2),
        (3, 70, 5, 2),
    )


def test_code_map_gap_resolved_by_fallback_is_not_flagged(spark, tmp_path):
    countries = ["CANADA", "Canada", "CANADA", "ITALY", "ISLE OF MAN", "Isle of Man"]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[on(None, country=country) for country in countries],
        adverse_reports=[{"products": [{"industry_name": "Sweeteners"}]}],
    )
    assert dq_code_map_gaps(spark, input_dir).collect() == [
        ("country", "ISLE OF MAN", 2, "Isle Of Man", True),
        ("industry", "Sweeteners", 1, "Other", True),
        ("country", "CANADA", 3, "Canada", False),
    ]


def test_reaction_signals_count_distinct_reports(spark, tmp_path):
    def make_report(
        report_number: str | None,
        product: str | None,
        *reactions: str,
        industry: str = "Cheeses",
    ) -> dict:
        products = [
            {"name_brand": product, "industry_name": industry},
            {"name_brand": "ignored"},
        ]
        return {
            "report_number": report_number,
            "products": products,
            "reactions": reactions,
        }

    reports = [make_report(f"A{i}", "Brie ", "rash", "RASH") for i in (1, 2, 3, 3)]
    reports += [
        make_report("A3", "tea", "cough"),
        *(make_report(f"B{i}", None, "") for i in range(20)),
    ]
    reports += [
        make_report(None, "brie", "rash"),
        make_report("C", "brie", "rash", industry="Cosmetics"),
    ]
    signals = adverse_reaction_signals(
        spark, write_feeds(tmp_path, adverse_reports=reports)
    ).collect()
    assert sorted(
        (*row[:6], round(row.OddsRatio, 1), round(row.LowerBound, 2), row.IsSignal)
        for row in signals
    ) == [
        ("BRIE", "COUGH", 1, 2, 0, 20, 24.6, 0.77, False),
        ("BRIE", "RASH", 3, 0, 0, 20, 287.0, 4.85, True),
        ("TEA", "COUGH", 1, 0, 0, 22, 135.0, 1.92, False),
        ("TEA", "RASH", 1, 0, 2, 20, 24.6, 0.77, False),
    ]
