"""Predict recall classes and reason groups with text classifiers trained on labelled recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    with_pushdown_barrier,
    with_exprs,
    named,
    is_in,
    select_exprs,
)
from platewatch.functions.text import words
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.text_model import TextClassifier
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import stage_recalls
from platewatch.staging.us import stage_fda
from platewatch.storage.scratch import checkpoint
from platewatch.taxonomy.reasons import UNCLASSIFIED, classify_reasons
from platewatch.taxonomy.severity import US_CLASS_SCORES


def recall_class_predict(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2023
) -> DataFrame:
    """Predict the class of each US food recall outside the training set, to rank new recalls for early alerts.

    The model is trained only on reason and product tokens from labelled recalls dated before ``cutoff_year``.
    Sample weights sum to 1 per reason and class, so events with many products do not dominate training.
    """
    feeds = Feeds(spark, data_dir)
    is_labelled = is_in("Classification", US_CLASS_SCORES)
    reason_tokens, product_tokens = (
        words(f"coalesce({column}, '')")
        for column in ("ReasonForRecall", "ProductText")
    )
    recalls = checkpoint(
        select_exprs(
            stage_fda(feeds.spread(feeds.read("fda_enforcement"), "row_id")),
            "RowId",
            Label=f"CASE WHEN {is_labelled} THEN Classification END",
            IsExample=f"({is_labelled} AND year(RecallDate) < {cutoff_year}) <=> true",
            Terms=f"array_union({reason_tokens}, transform({product_tokens}, word -> 'product ' || word))",
            Reason="xxhash64(ReasonForRecall)",
        )
    )
    train_df = recalls.filter("IsExample")
    weights = checkpoint(
        train_df.groupBy("Reason", "Label").agg(*named(Weight="1 / count(*)"))
    )
    model = TextClassifier(
        join_lookups(
            train_df, Lookup(weights, ["Reason", "Label"]), spread_by=["RowId"]
        ),
        smoothing=1.0,
    )
    return select_exprs(
        model.predict(recalls.filter("NOT IsExample"), "RowId"),
        "RowId",
        KnownClass="Label",
        PredictedClass="Predicted",
        ClassIProbability="nvl2(Predicted, coalesce(try_element_at(Probabilities, 'Class I'), 0D), NULL)",
    )


def reason_group_suggest(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2024
) -> DataFrame:
    """Suggest a group for each recall reason outside the training set, including all unclassified reasons.

    The model is trained on rule-classified reasons first seen before ``cutoff_year``. Features include
    prefixes and suffixes as well as whole words, so a misspelt keyword still indicates its group.
    """
    feeds = Feeds(spark, data_dir)
    recalls = with_pushdown_barrier(stage_recalls(feeds), "ReasonForRecall").filter(
        "ReasonForRecall IS NOT NULL"
    )
    reason_stats = recalls.groupBy("ReasonForRecall").agg(
        *named(Recalls="count(*)", FirstYear="year(min(RecallDate))")
    )
    classified_df = classify_reasons(
        feeds.spread(reason_stats, "ReasonForRecall"), feeds.keyword_rules
    )
    long_words = "filter(Words, word -> length(word) > 4)"
    affixes = f"flatten(transform({long_words}, word -> array(left(word, 4) || '-', '-' || right(word, 4))))"
    reasons = checkpoint(
        select_exprs(
            with_exprs(classified_df, Words=words("ReasonForRecall")),
            "ReasonForRecall",
            "Recalls",
            Label="RecallGroup",
            IsExample=f"(RecallGroup <> '{UNCLASSIFIED}' AND FirstYear < {cutoff_year}) <=> true",
            Terms=f"array_union(Words, {affixes})",
        )
    )
    model = TextClassifier(
        with_exprs(reasons.filter("IsExample"), Weight="1D"), smoothing=0.05
    )
    return select_exprs(
        model.predict(reasons.filter("NOT IsExample"), "md5(ReasonForRecall)"),
        "ReasonForRecall",
        RuleGroup="Label",
        Recalls="Recalls",
        SuggestedGroup="Predicted",
        Confidence="Probabilities[Predicted]",
    )
