"""Helpers for writing small test feeds. All test records are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platewatch.sources.schemas import FEED_SCHEMAS


def get_sample_data_dir(scale_factor: str) -> Path:
    """Return the sample data directory for the given scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def read_sample_table(feed: str) -> pa.Table:
    return pq.read_table(get_sample_data_dir("sf0.001") / f"{feed}.parquet")


def write_rows(path: Path, feed: str, rows: list[dict]) -> None:
    """Write feed rows to one Parquet file. A leading integer column defaults to the 1-based row number."""
    schema = read_sample_table(feed).schema
    position_col = schema.names[0] if pa.types.is_integer(schema.types[0]) else None
    numbered_rows = [
        {position_col: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_feeds(input_dir: Path, **feeds: list[dict]) -> str:
    """Write a complete input directory. Omitted feeds are empty; config tables default to the sample data."""
    for feed in FEED_SCHEMAS:
        default_rows = (
            read_sample_table(feed).to_pylist()
            if feed in ("keyword_rules", "code_maps")
            else []
        )
        write_rows(input_dir / f"{feed}.parquet", feed, feeds.get(feed, default_rows))
    return str(input_dir)


def make_food_recall(number: str | None, **fields) -> dict:
    """Build a food enforcement record."""
    return {
        "recall_number": number,
        "product_type": "Food",
        "recall_initiation_date": "20200115",
        **fields,
    }


def make_meat_recall(**fields) -> dict:
    """Build a meat notice that qualifies as a recall."""
    return {"langcode": "English", **fields}


def eu_notice(date_text: str = "01-06-2022 12:00:00", **fields) -> dict:
    """Build an EU food notification. The default date uses the new export format."""
    return {"date_text": date_text, "product_type": "food", **fields}


def page(page_id: int, *records: dict) -> dict:
    """Build a page of enforcement records with a valid JSON body."""
    return {
        "page_id": page_id,
        "file_name": f"page_{page_id}.json",
        "body": json.dumps({"results": records}),
    }
