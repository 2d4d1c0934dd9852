"""Document classification by co-training (Blum and Mitchell, 1998).

Each target has two classifiers: one uses only a document's content and the other only its page metadata. In every
round both score all documents, and each one's most confident predictions on unlabelled documents become
pseudo-labels for the other. Both are calibrated on held-out labelled rows, which also determine the ensemble
weights, so an uninformative view neither produces pseudo-labels nor affects the combined score.

A text is scored in overlapping windows that cover all of it. Labels are per document rather than per window, so a
classifier is fitted on the terms of all windows together, and calibrated on its pooled document-level scores.

The documents are read once. Each round scans the materialized views, and only bounded sets of training rows are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, desc, lit, row_number

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.llm.batches import integers, lengths_to_offsets
from platewatch.llm.document_views import (
    VIEWS,
    build_document_views,
    extract_text_terms,
    extract_window_terms,
)
from platewatch.llm.logistic import TermModel, fit_logistic
from platewatch.llm.tables import bounded_sample
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.picking import first_rows
from platewatch.storage.scratch import materialize

# One in every N labelled texts is held out for calibration.
_CALIBRATION_SHARE = 4
_CALIBRATION_RIDGE = 1.0
# Number of hash buckets in the first stage of top-k selection, so that no single task ranks all candidates.
_SLICES = 64


def compute_cotraining_scores(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    *,
    by_worst_window: Collection[str] = ("toxic",),
    max_labelled: int = 6000,
    rounds: int = 3,
    per_round: int = 400,
    confidence: float = 0.95,
) -> DataFrame:
    """Score every document for each binary target column T of ``labels``.

    ``T_score`` is the combined probability and ``T_VIEW`` is the probability from each view.

    Targets in ``by_worst_window`` max-pool their window logits, since one passage is enough to make a text positive.
    Other targets describe the text as a whole and use mean pooling.

    At most ``max_labelled`` labelled documents, sampled by hash, are used for fitting and calibration. In each of the
    ``rounds``, a view pseudo-labels up to ``per_round`` documents, in proportion to the class balance, whose predicted
    class has a probability of at least ``confidence``. Ties are broken by hash.

    Duplicate texts count once in training. Null labels and labels with unknown or null ids are ignored, and
    conflicting labels are averaged. With no labels, every probability is 0.5. Null texts and duplicate rows are
    scored normally, extra columns are ignored, and empty input gives an empty result.
    """
    views = materialize(build_document_views(documents), "views", compression="zstd")
    labelled = _sample_labelled(views, labels, targets, max_labelled)
    pairs = {
        target: _ClassifierPair(labelled, target, target in by_worst_window)
        for target in targets
    }
    del labelled
    for _ in range(rounds):
        pseudo_labels = _select_pseudo_labels(views, pairs, per_round, confidence)
        if not len(pseudo_labels):
            break
        pseudo_labelled = _with_terms(pseudo_labels, views)
        for target, pair in pairs.items():
            pair.learn(
                pseudo_labelled.filter(pc.equal(pseudo_labelled["target"], target))
            )

    score_exprs = {}
    for target, pair in pairs.items():
        intercept, weights = pair.combination()
        weighted_logits = [
            f"{weight}D * {target}_{view}" for view, weight in zip(VIEWS, weights)
        ]
        score_exprs[f"{target}_score"] = _sigmoid_expr(
            " + ".join([f"{intercept}D", *weighted_logits])
        )
        score_exprs |= {
            f"{target}_{view}": _sigmoid_expr(f"{target}_{view}") for view in VIEWS
        }
    return select_exprs(_predict_logits(views, pairs), "doc_id", **score_exprs)


class _ClassifierPair:
    """The calibrated classifiers for one target, one per view, each with its own training set."""

    def __init__(self, labelled: pa.Table, target: str, by_worst_window: bool) -> None:
        rows = labelled.select(
            ["text_hash", *VIEWS, "content_terms", target]
        ).rename_columns({target: "label"})
        rows = rows.filter(rows["label"].is_valid())
        self.by_worst_window = by_worst_window
        is_held_out = rows["text_hash"].to_numpy() % _CALIBRATION_SHARE == 0
        self._held_out = rows.filter(is_held_out)
        self._training = dict.fromkeys(VIEWS, rows.filter(~is_held_out))
        self.known_texts = rows["text_hash"].to_numpy()
        self.positive_share = (rows["label"].to_numpy().sum() + 1) / (len(rows) + 2)
        self._held_out_logits: dict[str, np.ndarray] = {}
        self.models = {view: self._fit(view) for view in VIEWS}

    def learn(self, pseudo_labelled: pa.Table) -> None:
        """Refit each view's classifier after adding the rows pseudo-labelled by the other view."""
        self.known_texts = np.append(
            self.known_texts, pseudo_labelled["text_hash"].to_numpy()
        )
        for view, train_rows in self._training.items():
            if len(
                new_rows := pseudo_labelled.filter(
                    pc.not_equal(pseudo_labelled["teacher"], view)
                )
            ):
                self._training[view] = pa.concat_tables(
                    [
                        train_rows,
                        new_rows.select(train_rows.column_names).cast(
                            train_rows.schema
                        ),
                    ]
                )
                self.models[view] = self._fit(view)

    def combination(self) -> tuple[float, np.ndarray]:
        """Return the intercept and weights for combining the per-view logits, fitted on the held-out labels."""
        logits = np.column_stack([self._held_out_logits[view] for view in VIEWS])
        return fit_logistic(
            logits, self._held_out["label"].to_numpy(), _CALIBRATION_RIDGE
        )

    def _fit(self, view: str) -> TermModel:
        """Fit on the training rows, calibrate on the held-out rows, then refit on both and apply that calibration."""

        def fit_model(rows: pa.Table) -> TermModel:
            return TermModel.fit(
                *_flatten_terms(rows["content_terms" if view == "content" else view]),
                rows["label"].to_numpy(),
            )

        # Arrow would otherwise retain memory from the collected and split tables, on top of what the fit needs.
        pa.default_memory_pool().release_unused()
        model = fit_model(self._training[view])
        (logits,) = _predict_view_logits(
            [(model, self.by_worst_window)], view, self._held_out[view].combine_chunks()
        )
        intercept, (slope,) = fit_logistic(
            logits[:, None], self._held_out["label"].to_numpy(), _CALIBRATION_RIDGE
        )
        self._held_out_logits[view] = intercept + slope * logits
        return fit_model(
            pa.concat_tables([self._training[view], self._held_out])
        ).rescaled(intercept, slope)


def _flatten_terms(terms: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(terms).to_numpy(), integers(pc.list_value_length(terms))


def _predict_view_logits(
    models: Sequence[tuple[TermModel, bool]], view: str, values: pa.Array
) -> list[np.ndarray]:
    """Return each model's document logits for one view. A model's flag selects max rather than mean window pooling."""
    if view != "content":
        return [model.logits(*_flatten_terms(values)) for model, _ in models]
    chunks_by_model = [[np.zeros(0)] for _ in models]
    for terms, lengths, window_counts in extract_window_terms(
        values, np.concatenate([model.terms for model, _ in models])
    ):
        text_offsets = lengths_to_offsets(window_counts)[:-1]
        for chunks, (model, use_max_pooling) in zip(chunks_by_model, models):
            logits = model.logits(terms, lengths)
            pooled = (
                np.maximum.reduceat(logits, text_offsets)
                if use_max_pooling
                else np.add.reduceat(logits, text_offsets) / window_counts
            )
            chunks.append(pooled)
    return [np.concatenate(chunks) for chunks in chunks_by_model]


def _sigmoid_expr(logit: str) -> str:
    return f"1 / (1 + exp(-({logit})))"


def _sample_labelled(
    views: DataFrame, labels: DataFrame, targets: Sequence[str], max_labelled: int
) -> pa.Table:
    avg_exprs = named(**{target: f"avg({target})" for target in targets})
    valid_labels = (
        labels.select("doc_id", *targets)
        .dropna(subset="doc_id")
        .dropna(how="all", subset=list(targets))
    )
    labels_by_id = materialize(
        valid_labels.groupBy("doc_id").agg(*avg_exprs, lit(True).alias("is_labelled")),
        "labels",
    )
    labelled_views = join_lookups(
        views, Lookup(labels_by_id, ["doc_id"]), spread_by=["text_hash"]
    ).filter("is_labelled")
    labels_by_text = materialize(
        labelled_views.groupBy("text_hash").agg(*avg_exprs), "labels"
    )
    return _with_terms(
        bounded_sample(labels_by_text, max_labelled, "text_hash").toArrow(), views
    )


def _with_terms(rows: pa.Table, views: DataFrame) -> pa.Table:
    """Add the views and content terms to a bounded set of texts, returning the rows in a deterministic order."""
    rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
    text_hashes = views.sparkSession.createDataFrame(rows.select(["text_hash"]))
    matched_views = views.drop("doc_id").join(
        broadcast(text_hashes), "text_hash", "left_semi"
    )
    deduped_views = first_rows(matched_views, ["text_hash"], ["metadata"]).toArrow()
    indices = pc.index_in(rows["text_hash"], deduped_views["text_hash"])
    for view in VIEWS:
        rows = rows.append_column(view, deduped_views[view].take(indices))
    return rows.append_column(
        "content_terms", extract_text_terms(rows["content"].combine_chunks())
    )


def _predict_logits(views: DataFrame, pairs: dict[str, _ClassifierPair]) -> DataFrame:
    """Return each document's calibrated logits ``T_VIEW`` and a ``T_known`` flag for texts already labelled for T."""
    models = {
        view: [(pair.models[view], pair.by_worst_window) for pair in pairs.values()]
        for view in VIEWS
    }
    logit_columns = [f"{target}_{view}" for view in VIEWS for target in pairs]
    labelled_hashes = {
        f"{target}_known": pair.known_texts for target, pair in pairs.items()
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = dict(
                zip(
                    logit_columns,
                    (
                        values
                        for view in VIEWS
                        for values in _predict_view_logits(
                            models[view], view, batch[view]
                        )
                    ),
                )
            )
            flags = {
                name: np.isin(batch["text_hash"].to_numpy(), hashes)
                for name, hashes in labelled_hashes.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    **logits,
                    **flags,
                }
            )

    key_schema = views.select("doc_id", "text_hash").schema.toDDL()
    extra_fields = [
        *(f"{name} double" for name in logit_columns),
        *(f"{name} boolean" for name in labelled_hashes),
    ]
    return views.mapInArrow(score_batches, ", ".join([key_schema, *extra_fields]))


def _select_pseudo_labels(
    views: DataFrame,
    pairs: dict[str, _ClassifierPair],
    per_round: int,
    min_confidence: float,
) -> pa.Table:
    """Select one round's pseudo-labels ``(target, teacher, text_hash, label)`` across all documents."""
    prediction_structs = [
        f"struct('{target}' AS target, '{view}' AS teacher, {target}_{view} AS logit, {target}_known AS known, "
        f"ceil({per_round} * IF({target}_{view} > 0, {pair.positive_share}D, {1 - pair.positive_share}D)) AS quota)"
        for target, pair in pairs.items()
        for view in VIEWS
    ]
    predictions = _predict_logits(views, pairs).selectExpr(
        "text_hash", f"inline(array({', '.join(prediction_structs)}))"
    )
    confident = predictions.filter(
        f"NOT known AND {_sigmoid_expr('abs(logit)')} >= {min_confidence}"
    )
    candidates = with_exprs(
        confident, label="IF(logit > 0, 1D, 0D)", slice=f"pmod(text_hash, {_SLICES})"
    )
    candidates = candidates.groupBy(
        "target", "teacher", "label", "quota", "slice", "text_hash"
    ).agg(*named(certainty="max(abs(logit))"))
    for partition_keys in (
        ["target", "teacher", "label", "slice"],
        ["target", "teacher", "label"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(desc("certainty"), "text_hash")
        )
        candidates = candidates.withColumn("place", rank).filter(
            f"place <= {per_round} AND place <= quota"
        )
    return candidates.select("target", "teacher", "text_hash", "label").toArrow()
