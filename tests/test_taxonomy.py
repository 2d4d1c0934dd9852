"""Test reason, product and severity classification against manually derived results."""

from __future__ import annotations

from platewatch.sources.feeds import Feeds
from platewatch.taxonomy.audit import reason_whole_text_changes
from platewatch.taxonomy.products import products_categorized
from platewatch.taxonomy.reasons import classify_reasons
from platewatch.taxonomy.severity import with_severity
from tests.comparing import assert_same_rows
from tests.feed_files import make_food_recall, write_feeds


def test_reason_classification_uses_first_matching_stage(spark, empty_dir):
    contaminants = {
        "Undeclared milk and SALMONELLA": ("Biological Contamination", "Salmonella"),
        "undeclared peanut and milk": ("Allergens", "Milk"),
        "crayfish missing from label": ("Allergens", "Fish"),
        "misleading claim": ("Chemical Contamination", "Lead"),
        "glass after a roof leak": ("Foreign Objects", "Glass"),
        "undeclared dye": ("Undeclared Food Colors", "Undeclared Food Colors - Other"),
        "undisclosed dye": ("Allergens", "Allergens - Other"),
        "high plate count": (
            "Biological Contamination",
            "Biological Contamination - Other",
        ),
    }
    expected = [
        *(
            (reason, "Product Contaminant", *levels)
            for reason, levels in contaminants.items()
        ),
        ("omits the net weight", "Process Issue", "Mislabeling", "Mislabeling - Other"),
        ("milk", "Other", "Other", "Other"),
        (None, "Other", "Other", None),
    ]
    reasons_df = spark.createDataFrame(
        [row[:1] for row in expected], "ReasonForRecall string"
    )
    assert_same_rows(
        classify_reasons(reasons_df, Feeds(spark, empty_dir).keyword_rules), expected
    )


def test_reports_classification_changes_caused_by_reason_truncation(spark, tmp_path):
    filler = "and so on " * 300
    reasons = [
        f"glass {filler} listeria",
        f"listeria {filler} glass",
        filler,
        "listeria",
        None,
    ]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            make_food_recall("F", reason_for_recall=reason) for reason in reasons
        ],
        fsis_recalls=[{"langcode": "English", "problem_type": f"milk {filler} label"}],
        rasff_hist=[
            {
                "product_type": "food",
                "date_text": "2015-01-01",
                "substance_finding": f"{filler} lead",
            }
        ],
        uk_alerts=[{"problem": [{"risk_statement": f"{filler} glass"}]}],
    )
    assert_same_rows(
        reason_whole_text_changes(spark, input_dir),
        [
            (
                "fda_enforcement",
                1,
                "Foreign Objects",
                "Glass",
                "Biological Contamination",
                "Listeria",
            ),
            ("fsis_recalls", 1, "Other", "Other", "Allergens", "Milk"),
            ("rasff_hist", 1, "Other", "Other", "Chemical Contamination", "Lead"),
            ("uk_alerts", 1, "Other", "Other", "Foreign Objects", "Glass"),
        ],
    )


def test_products_are_categorized_by_full_description(spark, tmp_path):
    descriptions = ["Peanut butter", "x" * 3000 + " trout", "water", None]
    input_dir = write_feeds(
        tmp_path,
        fda_enforcement=[
            make_food_recall("F", product_description=text) for text in descriptions
        ],
        fsis_recalls=[
            {"langcode": "English", "product": "p", "species": name}
            for name in (None, "Beef", " Catfish")
        ],
    )
    assert_same_rows(
        products_categorized(spark, input_dir),
        [
            ("fda_enforcement", 1, "Dairy", "Dairy"),
            ("fda_enforcement", 2, "Fish/Seafood", "Seafood"),
            ("fda_enforcement", 3, "Other", "Other"),
            ("fsis_recalls", 1, "Meat/Poultry", "Fresh Protein"),
            ("fsis_recalls", 2, "Beef", "Other"),
            ("fsis_recalls", 3, " Catfish", "Seafood"),
        ],
    )


def test_severity_is_normalized_across_sources(spark):
    expected = [
        ("FDA", "Class II", None, "Class II", 5, "Medium"),
        ("FDA", "1", None, "1", 0, "Unknown"),
        ("FSIS", "1", None, "Class I", 10, "High"),
        ("FSIS", "1.0", None, "1.0", 0, "Unknown"),
        ("UK_FSA", "Allergy Alert", None, None, 8, "High"),
        ("RASFF", "alert", "Not Serious", None, 2, "Low"),
        ("RASFF", " Information ", "undecided", None, 3, "Low"),
        ("RASFF", "info", None, None, 5, "Medium"),
        ("RASFF", "news flash", None, None, 2, "Low"),
        ("RASFF", None, None, None, 0, "Unknown"),
    ]
    input_df = spark.createDataFrame(
        [row[:3] for row in expected], ["Source", "Classification", "RiskDecision"]
    )
    assert_same_rows(with_severity(input_df), expected)
