"""Test models on held-out data, themes on synthetic reasons, and outbreak links against a brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter
from statistics import mean

from platewatch.crosscheck import duckdb_sql
from platewatch.insights.outbreak_links import (
    outbreak_recall_links,
    recall_health_burden,
)
from platewatch.insights.predictions import reason_group_suggest, recall_class_predict
from platewatch.insights.themes import (
    NO_THEME,
    RARE_WORDINGS,
    unclassified_reason_themes,
    unclassified_reasons_by_theme,
)
from tests.comparing import assert_same_rows, run_duckdb
from tests.feed_files import (
    get_sample_data_dir,
    eu_notice,
    make_food_recall,
    write_feeds,
)


def make_recall(reason: str | None, year: int = 2020, **fields) -> dict:
    return make_food_recall(
        "F", reason_for_recall=reason, recall_initiation_date=f"{year}0101", **fields
    )


class TestClassPrediction:
    def test_beats_majority_class_baseline_on_holdout_years(self, spark):
        labeled = (
            recall_class_predict(spark, str(get_sample_data_dir("sf0.01")))
            .filter("KnownClass IS NOT NULL")
            .collect()
        )
        baseline_accuracy = max(
            Counter(row.KnownClass for row in labeled).values()
        ) / len(labeled)
        assert (
            mean(row.KnownClass == row.PredictedClass for row in labeled)
            > baseline_accuracy + 0.15
        )
        assert all(0 <= row.ClassIProbability <= 1 for row in labeled)
        class_i_probabilities = [
            row.ClassIProbability for row in labeled if row.KnownClass == "Class I"
        ]
        assert mean(class_i_probabilities) > mean(
            row.ClassIProbability for row in labeled
        )

    def test_holdout_labels_do_not_leak_into_training(self, spark, tmp_path):
        train = [
            make_recall("germs", classification="Class I"),
            make_recall("dent", classification="Class III"),
        ] * 3
        holdout = [make_recall("GERMS", 2023, classification="Class II")] * 20 + [
            make_recall(None, 2010)
        ]
        rows = recall_class_predict(
            spark, write_feeds(tmp_path, fda_enforcement=train + holdout)
        ).collect()
        assert sorted(row.RowId for row in rows) == list(range(7, 28))
        assert {row.PredictedClass for row in rows if row.KnownClass} == {"Class I"}
        assert all(row.ClassIProbability is not None for row in rows)

    def test_trains_on_all_products_sharing_a_reason(self, spark, tmp_path):
        examples = [
            ("Class I", "soup"),
            ("Class I", "sprouts"),
            ("Class III", "soup"),
            ("Class III", "candy"),
        ]
        train = [
            make_recall("x", classification=label, product_description=food)
            for label, food in examples
        ]
        holdout = [
            make_recall("x", 2024, product_description=food)
            for food in ("sprouts", "candy")
        ]
        df = recall_class_predict(
            spark, write_feeds(tmp_path, fda_enforcement=train + holdout)
        ).orderBy("RowId")
        assert [row.PredictedClass for row in df.collect()] == ["Class I", "Class III"]

    def test_trains_on_single_example_with_null_text(self, spark, tmp_path):
        input_dir = write_feeds(
            tmp_path,
            fda_enforcement=[
                make_recall(None, classification="Class II"),
                make_recall("x"),
            ],
        )
        assert recall_class_predict(spark, input_dir).collect() == [
            (2, None, "Class II", 0.0)
        ]

    def test_empty_training_set_returns_null_predictions(self, spark, tmp_path):
        input_dir = write_feeds(
            tmp_path,
            fda_enforcement=[make_recall("germs", 2024, classification="Class I")],
        )
        assert recall_class_predict(spark, input_dir).collect() == [
            (1, "Class I", None, None)
        ]


class TestGroupSuggestion:
    def test_agrees_with_rules_on_unseen_texts(self, spark):
        rows = reason_group_suggest(spark, str(get_sample_data_dir("sf0.01"))).collect()
        assert (
            mean(
                row.RuleGroup == row.SuggestedGroup
                for row in rows
                if row.RuleGroup != "Other"
            )
            > 0.9
        )
        assert all(
            row.SuggestedGroup not in (None, "Other") and 0 <= row.Confidence <= 1
            for row in rows
        )

    def test_suggests_group_for_misspelt_keyword(self, spark, tmp_path):
        reasons = [
            "salmonella",
            "cadmium",
            "plastic",
            "Salmonela",
            "SALMONELA",
            "plastik",
            "plastik",
        ]
        input_dir = write_feeds(
            tmp_path, fda_enforcement=[make_recall(reason) for reason in reasons]
        )
        assert_same_rows(
            reason_group_suggest(spark, input_dir).drop("Confidence"),
            [
                ("Salmonela", "Other", 1, "Biological Contamination"),
                ("SALMONELA", "Other", 1, "Biological Contamination"),
                ("plastik", "Other", 2, "Foreign Objects"),
            ],
        )


class TestThemes:
    def test_extracts_themes_from_templated_reasons(self, spark, tmp_path):
        templates = [
            "Withdrawn over {}.",
            "The plant reported {} in lot 7.",
            "{} (confirmed)",
        ]
        problems = [
            "listeria",
            "glass",
            "cadmium",
            "mildew",
            "odd texture",
            "clumping",
            "lsteria",
            "listria",
        ]
        reasons = [
            template.format(problem) for template in templates for problem in problems
        ] + ["Withdrawn", "?", None]
        input_dir = write_feeds(
            tmp_path, fda_enforcement=[make_recall(reason) for reason in reasons]
        )
        themes = {
            row.Theme: row
            for row in unclassified_reason_themes(spark, input_dir).collect()
        }
        recall_counts = {name: row.Recalls for name, row in themes.items()}
        assert recall_counts == {
            "listeria (misspelt)": 6,
            "odd texture": 3,
            "clumping": 3,
            NO_THEME: 2,
        }
        assert themes["listeria (misspelt)"].CandidateKeywords.startswith(
            "listria, lsteria"
        )

    def test_excludes_boilerplate_from_themes(self, spark, tmp_path):
        problems = ["clumping", "cloudiness", "short fill", "odd texture"]
        reasons = [
            f"The firm acted after {problem} in lot {lot}."
            for problem in problems
            for lot in range(3)
        ]
        reasons += [
            "The firm acted after rumours.",
            "The firm acted after hearsay.",
            "padding " * 80 + "listeria",
        ]
        notices = [eu_notice(hazards=problem) for problem in problems]
        input_dir = write_feeds(
            tmp_path,
            fda_enforcement=[make_recall(reason) for reason in reasons],
            rasff_current=notices,
        )
        recall_counts = dict(
            unclassified_reason_themes(spark, input_dir)
            .select("Theme", "Recalls")
            .collect()
        )
        assert recall_counts == {**dict.fromkeys(problems, 4), RARE_WORDINGS: 2}

    def test_assigns_one_matching_theme_per_unclassified_reason(self, spark, feeds_dir):
        assigned = unclassified_reasons_by_theme(spark, feeds_dir).collect()
        _, recalls = run_duckdb(
            re.sub(r"\b500\b", "1000000", duckdb_sql("fact_recalls")), feeds_dir
        )
        unclassified = Counter(
            reason
            for reason, category in (row[11:13] for row in recalls)
            if category == "Other"
        )
        del unclassified[None]
        assert_same_rows([row[1:] for row in assigned], unclassified.items())
        assert all(
            row.Theme in row.ReasonForRecall.lower()
            for row in assigned
            if not row.Theme.endswith(")")
        )


def test_outbreak_links_match_on_untruncated_text(spark, tmp_path):
    padding = "and so on " * 60
    recall = make_recall(
        f"{padding}listeria",
        product_description=f"{padding}kale",
        distribution_pattern=f"{padding}OH",
    )
    outbreak = {
        "file_name": "cdc_nors_1.json",
        "primary_mode": "Food",
        "onset_year": "2020",
        "state": "Ohio",
    }
    outbreak |= {
        "etiology": f"{padding}; Listeria",
        "food_vehicle": "rice; " * 40 + "kale",
    }
    links_df = outbreak_recall_links(
        spark, write_feeds(tmp_path, fda_enforcement=[recall], cdc_outbreaks=[outbreak])
    )
    assert links_df.select("RecallID", "Food", "PlaceEvidence").collect() == [
        ("F", "kale", "same state")
    ]


def test_outbreak_links_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    agents = ["Listeria", "Salmonella", "unknown"]
    foods = ["soft cheese", "kale", "kalette", "smoked sea trout"]
    states = {"Ohio": "OH", "Texas": "TX", "Multistate": None}
    scopes = {
        "Nationwide": set(),
        "Sold in OH, CA": {"OH", "CA"},
        "texas only": {"TX"},
        "Export": set(),
        None: set(),
    }
    recalls = [
        (rng.choice(agents), rng.choice(foods), rng.randrange(24), scope)
        for scope in [*scopes] * 30
    ]
    outbreaks = [
        (rng.choice(agents), rng.sample(foods, 2), rng.randrange(24), state)
        for state in [*states] * 30
    ]

    def rank_place_evidence(state: str, scope: str | None) -> tuple[int, str] | None:
        if states[state] in scopes[scope]:
            return 0, "same state"
        if scope == "Nationwide":
            return 1, "nationwide"
        return None if states[state] and scopes[scope] else (2, "not stated")

    expected = []
    for outbreak_key, (agent, food_vehicles, onset, state) in enumerate(
        outbreaks, start=1
    ):
        candidates = [
            (rank_place_evidence(state, scope), month - onset, recall_key)
            for recall_key, (recall_agent, food, month, scope) in enumerate(
                recalls, start=1
            )
            if recall_agent == agent != "unknown"
            and food in food_vehicles
            and 0 <= month - onset <= 3
            and rank_place_evidence(state, scope)
        ]
        if candidates:
            (_, place), lag_months, recall_key = min(candidates)
            expected.append((outbreak_key, recall_key, lag_months, place))

    def make_recall_row(agent: str, food: str, month: int, scope: str | None) -> dict:
        years, months = divmod(month, 12)
        return make_food_recall(
            "F",
            reason_for_recall=f"May carry {agent}",
            product_description=f"Farm {food.title()}, 2 oz",
            recall_initiation_date=f"{2020 + years}-{months + 1}-15",
            distribution_pattern=scope,
        )

    def make_outbreak_row(
        agent: str, food_vehicles: list[str], onset: int, state: str
    ) -> dict:
        years, months = divmod(onset, 12)
        metadata = {
            "file_name": "cdc_nors_1.json",
            "onset_year": str(2020 + years),
            "onset_month": str(months + 1),
        }
        details = {
            "primary_mode": "Food",
            "etiology": agent,
            "food_vehicle": ", raw; ".join(food_vehicles),
            "illnesses": "4",
        }
        return {**metadata, **details, "state": state}

    reports = [
        {**make_outbreak_row(*outbreak), "cdcid": str(i)}
        for i, outbreak in enumerate(outbreaks)
    ]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[make_recall_row(*recall) for recall in recalls],
        cdc_outbreaks=reports * 2,
    )
    assert len({place for *_, place in expected}) == 3
    links_df = outbreak_recall_links(spark, input_dir)
    assert_same_rows(
        links_df.select(
            "HealthImpactKey", "RecallKey", "MonthsAfterOnset", "PlaceEvidence"
        ),
        expected,
    )
    burden_df = recall_health_burden(spark, input_dir).select("RecallKey", "Illnesses")
    assert_same_rows(
        burden_df,
        [
            (key, 4 * count)
            for key, count in Counter(row[1] for row in expected).items()
        ],
    )
