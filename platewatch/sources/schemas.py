"""Explicit schemas for the source feeds and configuration tables.

Feed values arrive as strings and are cast in staging. ``row_id`` is a record's position within its feed.
"""

from __future__ import annotations

from platewatch.storage.tables import Schema


def texts(*names: str) -> dict[str, str]:
    """Return schema entries that declare the given columns as strings."""
    return dict.fromkeys(names, "string")


# FDA enforcement record fields, shared by the bulk file and the paginated responses.
ENFORCEMENT_SCHEMA = texts(
    "recall_number",
    "event_id",
    "product_type",
    "classification",
    "recalling_firm",
    "city",
    "state",
    "country",
    "product_description",
    "reason_for_recall",
    "distribution_pattern",
    "recall_initiation_date",
    "report_date",
)

OUTBREAK_SCHEMA = texts(
    "cdcid",
    "onset_year",
    "onset_month",
    "state",
    "primary_mode",
    "etiology",
    "serotype_or_genotype",
    "food_vehicle",
    "ifsac_category",
    "setting",
    "illnesses",
    "hospitalizations",
    "deaths",
)

FEED_SCHEMAS: dict[str, Schema] = {
    "fda_enforcement": {
        "row_id": "bigint",
        "landed_at": "timestamp_ntz",
        **ENFORCEMENT_SCHEMA,
        "openfda": "struct<brand_name:array<string>,upc:array<string>>",
    },
    "fda_pages": {
        "page_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "notified_recalls": texts("recall_number"),
    "fsis_recalls": {
        "row_id": "bigint",
        **texts(
            "recall_number",
            "open_date",
            "recall_class",
            "product",
            "species",
            "problem_type",
        ),
        **texts("langcode", "recall_type"),
    },
    "fsis_sheets": {
        "file_name": "string",
        "line_no": "int",
        **texts(*(f"c{index}" for index in range(14))),
    },
    "rasff_hist": {
        "row_id": "bigint",
        **texts(
            "reference",
            "date_text",
            "notifying",
            "origin",
            "product_type",
            "type2",
            "subject",
            "product",
        ),
        **texts(
            "product_category",
            "action_taken",
            "distribution_status",
            "hazard_category",
            "substance_finding",
        ),
    },
    "rasff_current": {
        "row_id": "bigint",
        **texts(
            "reference",
            "date_text",
            "notifying_country",
            "origin",
            "product_type",
            "classification",
        ),
        **texts("risk_decision", "subject", "category", "distribution", "hazards"),
    },
    "uk_alerts": {
        "row_id": "bigint",
        **texts("notation", "created", "title", "short_title", "alert_url"),
        "alert_types": "array<string>",
        "product_details": "array<struct<product_name:string>>",
        "problem": "array<struct<risk_statement:string,allergen:array<struct<label:string>>>>",
        "country": "array<struct<label:string>>",
        "status": "struct<label:string>",
    },
    "cdc_outbreaks": {"row_id": "bigint", "file_name": "string", **OUTBREAK_SCHEMA},
    "adverse_reports": {
        **texts("report_number", "date_created"),
        "products": "array<struct<name_brand:string,industry_code:string,industry_name:string>>",
        "outcomes": "array<string>",
        "reactions": "array<string>",
        "consumer": "struct<age:string,age_unit:string,gender:string>",
    },
    "keyword_rules": {"rule_id": "bigint", **texts("rule_set", "keyword", "label")},
    "code_maps": {"entry_id": "bigint", **texts("map_name", "code", "mapped")},
}
