"""Generators for feeds with edge-case values. All data defined here, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from platewatch.sources.schemas import FEED_SCHEMAS
from tests.feed_files import read_sample_table, write_feeds

BLANKS = [None, "", "None", "nan", " "]
LONG_TEXT = "é🚫" * 100

US_DATES = [
    *(
        "20200229",
        "20210228",
        "20210301",
        "20200228",
        "20120101",
        "20261231",
        "20111231",
        "20270101",
        "99991231",
    ),
    *(
        "2024-1-5",
        "2024-01-15 10:00:00",
        "05/06/2024",
        "15/01/2024",
        "1/2/2023",
        "00010101",
        "15821010",
    ),
    *(
        "20240230",
        "2024115",
        " 20240115",
        "20240115\n",
        "00000101",
        "13/13/2024",
        "2024-1-5 10:00",
        "٢٠٢٤٠١١٥",
    ),
]
COUNTRIES = [
    *(
        "United States",
        "USA",
        " italy ",
        "\xa0GERMANY\u2003",
        "THE NETHERLANDS",
        "TÜRKİYE",
        "GREAT BRITAIN",
        "UNKNOWN",
    ),
    *(
        "COTE D'IVOIRE",
        "new zealand",
        "McDonald Islands",
        "GUINEA-BISSAU",
        "Norway",
        "Spain, Italy",
        " None ",
        "123",
    ),
]
REASONS = [
    *(
        "Salmonella and undeclared milk",
        "undeclared MILK",
        "milk",
        "misleading claim",
        "lead (pb)",
        "B1+B2 found",
    ),
    *(
        "undeclared colour red",
        "FD&C yellow",
        "roof leak",
        "omits something",
        "microbial growth",
        "crayfish label",
    ),
    *(
        "nuts (allergens)",
        "nuts(allergens)",
        "a snail",
        'quote " and \\ and\r\nbreak\x01\x1f',
        "eXcoli",
        "e. coli",
    ),
    "x" * 495 + " listeria",
]
PRODUCTS = [
    "peanut butter",
    "Beef burger",
    "donut",
    "water",
    LONG_TEXT + " cheese",
    LONG_TEXT + " trout",
    "p" * 600 + " kale",
]
CLASSES = [
    "Class I",
    "Class II",
    "Class III",
    "CLASS I",
    "class i",
    " Class I",
    "1",
    "2",
    "3",
    "0",
    "1.0",
]
NUMBERS = [f"N-{number}" for number in range(40)] + ["n-1", "N-1 ", "N-\x02"]
FIRMS = [
    "Acme",
    "ACME",
    "A.C.M.E.",
    "Unknown",
    "Émile",
    "～",
    "🚫",
    "---",
    "+++",
    LONG_TEXT + "1",
    LONG_TEXT + "2",
]
COUNTS = [
    "0",
    "7",
    "12.0",
    "0.5",
    "2.75",
    "999999999",
    "1234567890",
    "-1",
    " 4",
    "4\n",
    "1e3",
    "<5",
    "5.",
]
CATEGORIES = [
    "Dairy",
    " DAIRY\t",
    "smoked fish mix",
    "sweets",
    "Beef",
    "pet treats",
    "Pork",
]
NOTIFICATIONS = [
    "alert",
    "Alert Notification (update)",
    " information ",
    "news flash",
    "unknown",
    "for",
    "other",
]
LABELS = [
    "England",
    '["Wales"]',
    '[ "Scotland" , "x" ]',
    "[]",
    '[""]',
    '["None"]',
    "[1]",
    '["a", 1]',
    '["cut',
    '"a"',
]
INDUSTRIES = ["Cheeses", "cheeses", "Cosmetics", "cosmetic kits", "Fresh Fruit"]

RECORD_VALUES = {
    "recall_number": NUMBERS,
    "event_id": [f"E{number}" for number in range(300)],
    "product_type": ["Food"] * 12 + ["food", "Drugs"],
    "classification": CLASSES,
    "recalling_firm": FIRMS,
    "city": ["Ayr", "Bath"],
    "state": ["CA", "ca", "TX", "NY "],
    "country": COUNTRIES,
    "product_description": PRODUCTS,
    "reason_for_recall": REASONS,
    "distribution_pattern": ["Nationwide", "Shipped to CA", LONG_TEXT + "more"],
    "recall_initiation_date": US_DATES,
    "report_date": US_DATES,
}
EU_VALUES = {
    "reference": NUMBERS,
    "origin": COUNTRIES,
    "product_type": ["food", "FOOD", "Food"] * 4 + ["food ", "feed"],
    "subject": PRODUCTS,
}
TEXT_VALUES = {
    "fda_enforcement": RECORD_VALUES,
    "fsis_recalls": {
        "recall_number": NUMBERS,
        "open_date": US_DATES,
        "recall_class": CLASSES,
        "product": PRODUCTS,
        "species": CATEGORIES,
        "problem_type": REASONS,
        "langcode": ["English"] * 8 + ["english", "Spanish"],
        "recall_type": ["Closed Recall", "Public Health Alert", "public health alert"],
    },
    "rasff_hist": {
        **EU_VALUES,
        "date_text": ["2012-01-01", "2020-12-31 23:59", "2016-02-29x"] * 3
        + ["2021-01-01", "2015-2-3", "2015-02-30"],
        "notifying": COUNTRIES,
        "type2": NOTIFICATIONS,
        "product": [*PRODUCTS, "\u2003\t"],
        "product_category": CATEGORIES,
        "action_taken": ["seized", LONG_TEXT + "more"],
        "distribution_status": ["at home", LONG_TEXT + "more"],
        "hazard_category": ["allergens", "metals"],
        "substance_finding": REASONS,
    },
    "rasff_current": {
        **EU_VALUES,
        "date_text": [
            "01-01-2021 00:00:00",
            "29-02-2024 23:59:59",
            "01-01-2031 01:00:00",
        ]
        * 4
        + [
            "31-12-2020 23:59:59",
            "01-01-2022 24:00:00",
            "1-1-2022 10:00:00",
            "01-01-2022",
            "30-02-2022 10:00:00",
        ],
        "notifying_country": COUNTRIES,
        "classification": NOTIFICATIONS,
        "risk_decision": [
            "serious",
            "SERIOUS",
            " serious",
            "potential risk",
            "not serious",
            "unknown",
            "undecided",
        ],
        "category": CATEGORIES,
        "distribution": ["Italy,Spain", LONG_TEXT + "more"],
        "hazards": [
            *(
                "Listeria - {germs}",
                "t-2 toxin-{ a },lead - {b}",
                "lead",
                " - {metals}",
                "milk\u2003-\n{allergens}",
            ),
            *("lead - {}", "lead - { }", "a\nb - {c}", "- {x}", "lead - {open"),
        ],
    },
    "uk_alerts": {
        "notation": NUMBERS,
        "created": [
            "2020-02-29",
            "2023-12-31T23:30:00-05:00",
            "2023-06-31",
            "2023-6-3",
            "31/12/2023",
        ],
        "title": PRODUCTS,
        "short_title": PRODUCTS,
        "alert_url": ["https://alerts.example.invalid/1"],
    },
    "cdc_outbreaks": {
        "cdcid": NUMBERS,
        "onset_year": ["2011", "2012", "2020", "2026", "2027", "20", "2020.0", " 2020"],
        "onset_month": ["1", "01", "12", "0", "13", "001", "1.0"],
        "state": ["Ohio", "Multistate"],
        "primary_mode": ["Food"] * 6 + ["food", "Water"],
        "etiology": ["Salmonella; Listeria", "Norovirus", LONG_TEXT + "listeria"],
        "serotype_or_genotype": ["GII"],
        "food_vehicle": PRODUCTS,
        "ifsac_category": CATEGORIES,
        "setting": ["Home", "home"],
        **dict.fromkeys(("illnesses", "hospitalizations", "deaths"), COUNTS),
    },
    "adverse_reports": {
        "report_number": NUMBERS,
        "date_created": [
            "20200115",
            "20200229",
            "20210229",
            "202001",
            "2020011",
            "202001159",
            "20111231",
            "20x01301",
        ],
    },
}

MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>",
        '{"results": [{"recall_number": "X"}',
        '{"results": []} tail',
        "[] []",
        "[]]",
    ),
    *(
        "{'results': []}",
        '{"error": 1}',
        '{"results": {"a": 1}}',
        '{"results": null}',
        '{"results": "[]"}',
    ),
    *(
        '{"meta": {"results": [{"recall_number": "X"}]}}',
        "null",
        "7",
        '"[]"',
        "[]",
        ' \n{"results": []}\n',
        "{}",
    ),
    '[1, null, "{\\"recall_number\\": \\"X\\"}", [{"recall_number": "X"}], {}, {"recall_number": "MIXED"}]',
]


class _RandomValueGenerator(random.Random):
    def text(self, choices: list) -> str | None:
        return self.choice(BLANKS if self.random() < 0.15 else choices)

    def record(self, field_choices: dict[str, list]) -> dict:
        return {name: self.text(choices) for name, choices in field_choices.items()}

    def struct(self, **field_choices: list) -> dict | None:
        return None if self.random() < 0.1 else self.record(field_choices)

    def several(self, factory) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randrange(4))]
        )


def _generate_nested_fields(feed: str, rng: _RandomValueGenerator) -> dict:
    def generate_problem() -> dict | None:
        problem = rng.struct(risk_statement=REASONS)
        return problem and {
            **problem,
            "allergen": rng.several(lambda: rng.struct(label=["Milk", "Fish"])),
        }

    if feed == "fda_enforcement":
        midnight = datetime(2024, 1, 1) + timedelta(days=rng.randint(-9, 9))
        return {"landed_at": midnight - timedelta(microseconds=rng.randrange(2))}
    if feed == "cdc_outbreaks":
        names = ["cdc_nors_2026-01-19.json"] * 3 + [
            "cdc_nors_2025-10-13.json",
            "cdc_nors_zvalidation.json",
            "z.json",
        ]
        return {"file_name": rng.choice(names)}
    if feed == "uk_alerts":
        return {
            "alert_types": rng.several(
                lambda: rng.text(["x/AA", "x/PRIN", "x/FAFA/AA", "x/aa", "x/Alert"])
            ),
            "product_details": rng.several(lambda: rng.struct(product_name=PRODUCTS)),
            "problem": rng.several(generate_problem),
            "country": rng.several(lambda: rng.struct(label=LABELS)),
            "status": rng.struct(label=LABELS),
        }
    if feed == "adverse_reports":
        return {
            "products": rng.several(
                lambda: rng.struct(name_brand=PRODUCTS, industry_name=INDUSTRIES)
            ),
            "outcomes": rng.several(
                lambda: rng.text(["Death", "death", "Hospitalization", "Disability"])
            ),
            "reactions": rng.several(lambda: rng.text(["FEVER"])),
            "consumer": rng.struct(
                age=[*COUNTS, "400"],
                age_unit=["MONTH(S)", "day", "week"],
                gender=["F", "f"],
            ),
        }
    return {}


def generate_edge_case_rows(seed: int, count: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for each non-lookup feed, scaled by ``count``. Row IDs span the full bigint range."""
    rng = _RandomValueGenerator(seed)

    def generate_id() -> int:
        return rng.randrange(-(2**63), 2**63)

    rows = {
        feed: [
            {
                "row_id": generate_id(),
                **rng.record(field_choices),
                **_generate_nested_fields(feed, rng),
            }
            for _ in range(count)
        ]
        for feed, field_choices in TEXT_VALUES.items()
    }
    rows["adverse_reports"] += rows["adverse_reports"][: count // 5]
    pages = [[rng.record(RECORD_VALUES) for _ in range(8)] for _ in range(count // 10)]
    bodies = [
        json.dumps(rng.choice([page, {"results": page}]), indent=rng.choice([None, 1]))
        for page in pages
    ]
    rows["fda_pages"] = [
        {
            "page_id": generate_id(),
            "file_name": f"odd_{i}.json",
            "landed_at": datetime(2024, 1, 1),
            "body": body,
        }
        for i, body in enumerate(bodies + MALFORMED_BODIES)
    ]
    rows["notified_recalls"] = [
        {"recall_number": number} for number in [*NUMBERS[:10], "None"]
    ]
    return rows


def write_mixed_feeds(output_dir: Path) -> str:
    """Write the smallest sample dataset with edge-case rows and lookup entries appended."""
    extra_rows = {
        **generate_edge_case_rows(seed=1, count=150),
        "keyword_rules": [
            {
                "rule_id": -5,
                "rule_set": "process",
                "keyword": 'quote " and \\',
                "label": "O'Neil's",
            },
            {"rule_id": -4, "rule_set": "draft", "keyword": "milk", "label": "Unused"},
            {
                "rule_id": -3,
                "rule_set": "pathogen",
                "keyword": "MILK",
                "label": "Never",
            },
        ],
        "code_maps": [
            {
                "entry_id": 9000,
                "map_name": "country",
                "code": "ITALY",
                "mapped": "Shadowed",
            }
        ],
    }
    rows_by_feed = {
        feed: read_sample_table(feed).to_pylist() + extra_rows.get(feed, [])
        for feed in FEED_SCHEMAS
    }
    return write_feeds(output_dir, **rows_by_feed)


def write_minimal_feeds(output_dir: Path) -> str:
    """Write minimal rows that pass the filters, plus empty lookup tables, so that some dimensions are empty."""
    metadata = {"landed_at": datetime(2024, 1, 1)}
    return write_feeds(
        output_dir,
        fda_enforcement=[
            metadata,
            {**metadata, "product_type": "Food", "report_date": "20200101"},
        ],
        fda_pages=[{**metadata, "file_name": "page.json"}],
        fsis_recalls=[{}, {"langcode": "English"}],
        rasff_hist=[{}, {"product_type": "food", "date_text": "2015-01-01"}],
        rasff_current=[
            {},
            {"product_type": "food", "date_text": "01-01-2022 00:00:00"},
        ],
        uk_alerts=[{}],
        cdc_outbreaks=[{"file_name": "cdc_nors_1.json", "primary_mode": "Food"}],
        adverse_reports=[{}, {"products": [None]}],
        keyword_rules=[],
        code_maps=[],
    )
