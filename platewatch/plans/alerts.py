"""Raise exactly one alert per Class I recall, even with duplicate records or interrupted runs.

The alert table is the outbox for the downstream message sender, and also the alert history. New alerts are
deduplicated against both it and the notified set, so a failure between the two writes causes no duplicates,
and the next run brings the set up to date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from platewatch.functions.columns import named, select_exprs, union_all
from platewatch.functions.text import is_present, default_if_empty
from platewatch.operators.changes import find_new_rows
from platewatch.plans.page_ingest import deduplicate_records
from platewatch.sources.feeds import Feeds
from platewatch.sources.pages import read_entries
from platewatch.sources.schemas import texts
from platewatch.storage.scratch import checkpoint, make_scratch_folder
from platewatch.storage.versions import VersionedTable

IS_CLASS_I = "upper(classification) = 'CLASS I'"

# Alert column expressions, with defaults for blank source fields.
ALERT_FIELDS = {
    "RecallNumber": "recall_number",
    "Source": "'FDA'",
    "Product": default_if_empty(
        "product_description", "Product description not available"
    ),
    "Reason": default_if_empty("reason_for_recall", "Not specified"),
    "Firm": default_if_empty("recalling_firm", "Not specified"),
    "Distribution": default_if_empty("distribution_pattern", "Not specified"),
    "ReportDate": "nullif(report_date, '')",
}


def _select_recall_numbers(records_df: DataFrame) -> DataFrame:
    return select_exprs(records_df, RecallNumber="recall_number")


class NotifiedSet:
    """Persisted set of already notified recall numbers. Falls back to ``initial`` until the first save."""

    def __init__(self, state_dir: str, initial: DataFrame) -> None:
        self._saved = VersionedTable(
            initial.sparkSession, state_dir, texts("RecallNumber")
        )
        self._initial = _select_recall_numbers(initial)

    def read(self) -> DataFrame:
        """Return the set as a single ``RecallNumber`` column."""
        return self._saved.read() if self._saved.parts() else self._initial

    def catch_up(self, alert_table: AlertTable) -> None:
        """Add the alerts written since the last save. Each save is labelled with the latest alert part it covers."""
        parts = alert_table.parts()
        labels = [uuid.uuid5(uuid.NAMESPACE_URL, part).hex for part in parts]
        saved_label = self._saved.label()
        pending_parts = (
            parts[labels.index(saved_label) + 1 :] if saved_label in labels else parts
        )
        if pending_parts or not self._saved.parts():
            self.add(alert_table.read(pending_parts), labels[-1] if labels else None)

    def add(self, alerts_df: DataFrame, label: str | None = None) -> None:
        """Add the alerts' recall numbers and save the set. After the first save, only new numbers are written."""
        recall_numbers_df = alerts_df.select("RecallNumber")
        if not self._saved.parts():
            self._saved.replace(
                self._initial.union(recall_numbers_df).distinct(), label
            )
        else:
            self._saved.append(
                find_new_rows(
                    self.read(),
                    checkpoint(recall_numbers_df.distinct()),
                    "RecallNumber",
                ),
                label,
            )


class AlertTable(VersionedTable):
    """Alert history, with one row per alert."""

    def __init__(self, spark: SparkSession, alert_dir: str) -> None:
        super().__init__(spark, alert_dir, texts(*ALERT_FIELDS))

    def raise_new(self, records_df: DataFrame, notified_set: NotifiedSet) -> DataFrame:
        """Append and return alerts for recalls not yet alerted on. ``records_df`` must be unique by recall number."""
        existing_df = notified_set.read().union(self.read().select("RecallNumber"))
        alerts_df = checkpoint(
            find_new_rows(
                existing_df,
                checkpoint(select_exprs(records_df, **ALERT_FIELDS)),
                "RecallNumber",
            )
        )
        if not alerts_df.isEmpty():
            self.append(alerts_df)
        return alerts_df


def _class_i_records(feeds: Feeds) -> DataFrame:
    return deduplicate_records(read_entries(feeds)).filter(IS_CLASS_I)


def raise_alerts(
    spark: SparkSession, input_dir: str, state_dir: str, alert_dir: str
) -> DataFrame:
    """Raise and return alerts for Class I recalls in the landed pages that have not yet been notified."""
    feeds = Feeds(spark, input_dir)
    notified_set = NotifiedSet(state_dir, feeds.read("notified_recalls"))
    alert_table = AlertTable(spark, alert_dir)
    alerts_df = alert_table.raise_new(_class_i_records(feeds), notified_set)
    notified_set.catch_up(alert_table)
    return alerts_df


def _with_notified_flag(df: DataFrame, notified_df: DataFrame) -> DataFrame:
    """Return distinct recall numbers with ``IsNotified``, using one aggregation instead of a distinct and a join."""
    union_df = union_all(
        [
            select_exprs(df, "RecallNumber", Asked="true"),
            select_exprs(notified_df, "RecallNumber", Asked="false"),
        ]
    )
    flags_df = union_df.groupBy("RecallNumber").agg(
        *named(WasAsked="bool_or(Asked)", IsNotified="NOT bool_and(Asked)")
    )
    return flags_df.filter("WasAsked").drop("WasAsked")


def class1_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by an initial run over the landed pages."""
    return raise_alerts(
        spark,
        data_dir,
        make_scratch_folder(spark, "state"),
        make_scratch_folder(spark, "alerts"),
    )


def notified_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages' Class I recall numbers into the notified set and return the saved set with an ``IsNew`` flag."""
    feeds = Feeds(spark, data_dir)
    notified_set = NotifiedSet(
        make_scratch_folder(spark, "state"), feeds.read("notified_recalls")
    )
    previous_df = notified_set.read()
    notified_set.add(_select_recall_numbers(_class_i_records(feeds)))
    return select_exprs(
        _with_notified_flag(notified_set.read(), previous_df),
        "RecallNumber",
        IsNew="NOT IsNotified",
    )


def notified_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recall number in the bulk feed with its notification status and the size of the notified set."""
    feeds = Feeds(spark, data_dir)
    recall_numbers_df = _select_recall_numbers(
        feeds.read("fda_enforcement").filter(is_present("recall_number"))
    )
    notified_df = _select_recall_numbers(feeds.read("notified_recalls"))
    return _with_notified_flag(recall_numbers_df, notified_df).withColumn(
        "NotifiedTotal", notified_df.agg(count("*")).scalar()
    )
