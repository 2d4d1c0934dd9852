"""Tests for ingesting raw files in the agencies' published formats. All records are synthetic."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest

from platewatch.plans.agency_files import ingest_downloads, write_star_from_downloads
from platewatch.sources.feeds import Feeds
from platewatch.warehouse.tables import fact_health_impact, fact_recalls
from tests.comparing import assert_same_rows
from tests.feed_files import read_sample_table, make_food_recall, write_rows

UK_ALERT = {
    "notation": "UK-1",
    "shortTitle": "Short",
    "alertURL": "https://example.org/1",
    "type": ["https://example.org/AA"],
    "productDetails": [{"productName": "Scones"}],
    "problem": [{"riskStatement": "glass"}, None],
    "country": [{"label": ["Wales"]}],
}
DOWNLOADS = {
    "fda_enforcement/part_2.json": json.dumps([make_food_recall("F-3")]),
    "fda_enforcement/part_1.json": json.dumps(
        {"results": [make_food_recall("F-1"), {}, make_food_recall("F-2")]}, indent=1
    ),
    "fsis_recalls/a list.csv": '\ufefflangcode,class,x,recall_number,problem_type\r\nEnglish,1,x,M-1,"two\nlines"\r\n',
    "fsis_recalls/b.csv": "recall_number,problem_type,langcode\nM-2,listeria,English\n",
    "rasff_hist/old.csv": "Type,substance/finding,REFERENCE,Date,Action taken\nfood,lead,E-1,2015-01-01,seized\n",
    "rasff_current/new.csv": "reference,date,type\nE-2,01-02-2022 10:00:00,food\n",
    "uk_alerts/alerts.json": json.dumps({"items": [UK_ALERT]}),
    "cdc_outbreaks/cdc_nors_2025-01-01.json": '[{"cdcid": "old", "primary_mode": "Food"}]',
    "cdc_outbreaks/cdc_nors_2026-01-01.json/part-1": '[{"cdcid": "water", "primary_mode": "Water"}]',
    "cdc_outbreaks/cdc_nors_2026-01-01.json/part-2": '[{"year": "2020", "month": 7, "primary_mode": "Food"}]',
    "cdc_outbreaks/cdc_nors_validation.json": '[{"cdcid": "test", "primary_mode": "Food"}]',
}


def write_downloads(output_dir: Path, *feed_prefixes: str) -> str:
    for name, content in DOWNLOADS.items():
        if name.startswith(feed_prefixes or ""):
            (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / name).write_bytes(content.encode())
    for name in ("keyword_rules", "code_maps"):
        write_rows(
            output_dir / f"{name}.parquet", name, read_sample_table(name).to_pylist()
        )
    return str(output_dir)


def test_lineage_maps_each_fact_to_its_source_record(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "platewatch"):
        lineage_df = write_star_from_downloads(
            spark, write_downloads(tmp_path), str(tmp_path / "star")
        )
    assert_same_rows(
        lineage_df.select(
            "Feed", "Position", "FactKey", "RecordID", "DateKey", "ReasonForRecall"
        ),
        [
            ("fda_enforcement", 1, 1, "F-1", 20200115, None),
            ("fda_enforcement", 3, 2, "F-2", 20200115, None),
            ("fda_enforcement", 4, 3, "F-3", 20200115, None),
            ("fsis_recalls", 1, 4, "M-1", None, "two\nlines"),
            ("fsis_recalls", 2, 5, "M-2", None, "listeria"),
            ("rasff_hist", 1, 6, "E-1", 20150101, "lead ()"),
            ("rasff_current", 1, 7, "E-2", 20220201, None),
            ("uk_alerts", 1, 8, "UK-1", None, "glass"),
            ("cdc_outbreaks", 2, 1, "CDC-1", 20200701, None),
        ],
    )
    alert_df = lineage_df.filter("RecordID = 'UK-1'").select(
        "OriginalClassification", "ProductName", "DistributionScope"
    )
    assert alert_df.collect() == [("Allergy Alert", "Scones", "Wales")]
    for message in (
        "cdc_nors_2026-01-01.json",
        "fda_enforcement: 4 records",
        "fda_enforcement: 3 facts",
        "species",
    ):
        assert message in caplog.text


def test_queries_read_raw_downloads_in_place(spark, tmp_path):
    input_dir = write_downloads(tmp_path)
    recall_ids = ["F-1", "F-2", "F-3", "M-1", "M-2", "E-1", "E-2", "UK-1"]
    assert_same_rows(
        fact_recalls(spark, input_dir).select("RecallKey", "RecallID"),
        enumerate(recall_ids, start=1),
    )
    assert fact_health_impact(spark, input_dir).select(
        "OutbreakID", "Month"
    ).collect() == [("CDC-1", 7)]


def test_only_fda_and_fsis_downloads_are_required(spark, tmp_path, caplog):
    ingested_df = ingest_downloads(
        spark, write_downloads(tmp_path, "fda", "fsis"), str(tmp_path / "feeds")
    )
    assert ingested_df.count() == 6 and "lacks the feed uk_alerts" in caplog.text
    assert ("fsis_recalls", 2, "M-2", 5, 18) in ingested_df.collect()
    assert (
        Feeds(spark, str(tmp_path / "feeds"))
        .read("fsis_recalls")
        .filter("row_id = 1")
        .first()
        .recall_class
        == "1"
    )
    assert (
        write_star_from_downloads(spark, str(tmp_path), str(tmp_path / "star")).count()
        == 5
    )
    with pytest.raises(FileNotFoundError, match="fsis_recalls"):
        ingest_downloads(
            spark, write_downloads(tmp_path / "less", "fda"), str(tmp_path / "none")
        )
