"""Multinomial naive Bayes text classifier, trained in one aggregation and stored as a DataFrame.

The model has one row per training term, with no vocabulary size limit, and is joined to the rows to classify.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from platewatch.functions.columns import (
    array_of,
    with_exprs,
    literal,
    named,
    select_exprs,
)
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import checkpoint


class TextClassifier:
    """Trains on ``(Terms: array<string>, Label, Weight)`` rows. Scans them twice and assumes few distinct labels."""

    def __init__(self, training_df: DataFrame, *, smoothing: float) -> None:
        self._label_weights = dict(
            sorted(training_df.groupBy("Label").sum("Weight").collect())
        )
        if not self._label_weights:
            return
        self._columns = [f"_label{index}" for index in range(len(self._label_weights))]
        count_exprs = [
            f"sum(IF(Label = {literal(label)}, Weight, 0)) + {smoothing}D"
            for label in self._label_weights
        ]
        terms_df = select_exprs(training_df, "Label", "Weight", _term="explode(Terms)")
        counts_df = checkpoint(
            terms_df.groupBy("_term").agg(
                *named(**dict(zip(self._columns, count_exprs)))
            )
        )
        totals = counts_df.selectExpr(
            *(f"coalesce(sum({column}), 1)" for column in self._columns)
        ).first()
        # Decimal sums are order-independent, so identical texts get identical predictions.
        log_probs = {
            name: f"CAST(ln({name} / {total}D) AS DECIMAL(8, 6))"
            for name, total in zip(self._columns, totals)
        }
        self._terms = Lookup(select_exprs(counts_df, "_term", **log_probs), ["_term"])

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``Predicted`` and a ``Probabilities`` map based on ``Terms``. The ``key`` expression must be unique per row.

        Out-of-vocabulary terms are ignored. Both columns are null if the training set was empty.
        """
        if not self._label_weights:
            return with_exprs(
                df,
                Predicted="string(NULL)",
                Probabilities="CAST(NULL AS MAP<STRING, DOUBLE>)",
            )
        keyed_df = with_exprs(df, _key=key)
        log_probs_df = join_lookups(
            select_exprs(keyed_df, "_key", _term="explode(Terms)"),
            self._terms,
            spread_by=["_key"],
        )
        sums_df = log_probs_df.groupBy("_key").agg(
            *named(**{column: f"sum({column})" for column in self._columns})
        )
        log_priors = map(math.log, self._label_weights.values())
        scores = ", ".join(
            f"{log_prior}D + coalesce({column}, 0)"
            for log_prior, column in zip(log_priors, self._columns)
        )
        scored_df = with_exprs(
            keyed_df.join(sums_df, "_key", "left"), _scores=f"array({scores})"
        )
        labels = array_of(self._label_weights)
        normalizer = "aggregate(_odds, 0D, (so_far, odds) -> so_far + odds)"
        return select_exprs(
            with_exprs(
                scored_df,
                _odds="transform(_scores, score -> exp(score - array_max(_scores)))",
            ),
            *df.columns,
            Predicted=f"element_at({labels}, int(array_position(_odds, 1D)))",
            Probabilities=f"map_from_arrays({labels}, transform(_odds, odds -> odds / {normalizer}))",
        )
