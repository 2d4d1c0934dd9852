"""CSV exports for manual review of the recall reason classification."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs
from platewatch.functions.text import remove_control_chars
from platewatch.plans.builds import write_scratch_recall_facts, read_recall_facts
from platewatch.reports.distributions import build_source_sheet, build_summary_sheet
from platewatch.sources.formats import Csv
from platewatch.sources.schemas import texts
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder
from platewatch.taxonomy.reasons import LEVELS, UNCLASSIFIED

EXPORT_COLUMNS = ("RecallID", "Source", *LEVELS, "ReasonForRecall")
_INPUT_COLUMNS = ("RecallKey", *EXPORT_COLUMNS)


def _build_export_rows(facts_df: DataFrame) -> DataFrame:
    # RecallKey is only a tiebreaker. It lets the sort spread even the largest class across many partitions.
    sorted_df = facts_df.orderBy(
        *map(asc_nulls_last, (*LEVELS, "Source", "RecallKey"))
    ).select(*EXPORT_COLUMNS)
    return with_exprs(
        sorted_df,
        **{
            column: remove_control_chars(column)
            for column in ("RecallID", "ReasonForRecall")
        },
    )


def export_review(spark: SparkSession, star_dir: str, output_dir: str) -> DataFrame:
    """Write four CSV sheets from a stored star schema and return ``all_records``, the sorted list of all recalls."""
    facts_df = read_recall_facts(spark, star_dir, _INPUT_COLUMNS)
    counts_df = with_exprs(facts_df, Recalls="1L")
    sheets = {
        "all_records": _build_export_rows(facts_df),
        "unclassified": _build_export_rows(
            facts_df.filter(f"RecallCategory = '{UNCLASSIFIED}'")
        ),
        "summary": build_summary_sheet(counts_df),
        "by_source": build_source_sheet(counts_df),
    }
    csv = Csv()
    run_concurrently(
        spark,
        {
            name: partial(csv.write, sheets[name], files.join_path(output_dir, name))
            for name in sheets
        },
    )
    return csv.read(
        spark, files.join_path(output_dir, "all_records"), texts(*EXPORT_COLUMNS)
    )


def classification_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new review export and read back every recall with its reason and classification."""
    return export_review(
        spark,
        write_scratch_recall_facts(spark, data_dir, _INPUT_COLUMNS),
        make_scratch_folder(spark, "review"),
    )
