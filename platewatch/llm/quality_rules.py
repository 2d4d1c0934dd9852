"""Filter documents with two fixed rules and robust outlier detection per language and source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from platewatch.functions.columns import with_pushdown_barrier, with_exprs
from platewatch.llm.robust_covariance import RobustModels, mahalanobis_threshold
from platewatch.llm.tables import limit_arrow_batch_size, row_struct
from platewatch.llm.text_statistics import STATISTICS, text_statistics
from platewatch.storage.scratch import materialize

# Feature expressions and the initial scales used to select a group's first inliers. Ratios are square-rooted to
# stabilise their variance, and their denominators are smoothed so that short texts look less extreme.
FEATURES = {
    "ln((word_chars + 5) / (n_words + 1))": 0.12,
    "sqrt(n_symbols / (word_chars + 50))": 0.03,
    "sqrt(n_marks / (word_chars + 50))": 0.06,
    "sqrt(n_digits / (word_chars + 200))": 0.10,
    "sqrt(n_capital_words / (n_words + 10))": 0.08,
    "sqrt(n_echo_words / (n_words + 10))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.12,
    "sqrt(n_repeat_words / (n_words + 10))": 0.15,
}


class QualityRules:
    """Quality filter for ``(doc_id, text, lang, source)`` documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words in repeated n-grams. The remaining documents are used to fit minimum covariance determinant (MCD)
    estimates of the ``FEATURES`` per language and source, and are rejected as outliers if their tail probability
    under a multivariate normal distribution is below ``tail``.

    Null text has no words and fails. A null language or source forms its own group. A group with fewer than
    ``min_group`` distinct documents falls back to the model for its language, then for the corpus; if the corpus is
    also too small, only the base rules apply. Duplicate rows get the same result, a distance equal to the threshold
    passes, and empty input returns an empty result.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        min_words: int = 20,
        max_repeat_percent: int = 30,
        tail: float = 1e-5,
        min_group: int = 50,
    ) -> None:
        self._documents = limit_arrow_batch_size(documents)
        self._min_group, self._tail = min_group, tail
        self._base_rules = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
        self.max_distance = mahalanobis_threshold(tail, len(FEATURES))

    @cached_property
    def models(self) -> RobustModels:
        """The robust covariance models, fitted on all documents that pass the base rules."""
        passing_df = self._statistics.filter(f"NOT ({self._base_rules})")
        return RobustModels(
            passing_df,
            FEATURES,
            ["lang", "source"],
            min_points=self._min_group,
            tail=self._tail,
        )

    def verdicts(self) -> DataFrame:
        """Return each document's ``STATISTICS``, Mahalanobis ``distance``, and ``base_failed`` and ``kept`` flags."""
        return self._judge(self._statistics).select(
            "doc_id", *STATISTICS, "base_failed", "distance", "kept"
        )

    def kept(self) -> DataFrame:
        """Return passing documents with all columns. Recomputing statistics is cheaper than shuffling the documents."""
        return self._judge(self._measured()).filter("kept").select("row.*")

    @cached_property
    def _statistics(self) -> DataFrame:
        return materialize(self._measured().drop("row"), "statistics")

    def _measured(self) -> DataFrame:
        df = self._documents.select(
            row_struct(),
            "doc_id",
            "lang",
            "source",
            text_statistics("text").alias("counts"),
        )
        return (
            with_pushdown_barrier(df, "counts").select("*", "counts.*").drop("counts")
        )

    def _judge(self, stats_df: DataFrame) -> DataFrame:
        scored_df = with_exprs(
            self.models.with_distance(stats_df, spread_by=["doc_id"]),
            base_failed=self._base_rules,
        )
        return with_exprs(
            scored_df,
            kept=f"NOT base_failed AND coalesce(distance <= {self.max_distance}D, true)",
        )
