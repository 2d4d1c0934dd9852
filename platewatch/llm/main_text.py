"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A model trained on labelled pages estimates the probability p that a token belongs to the main text. A word scores
-log(1 - p), which is positive, and a tag scores log(p), which is negative. Inside an article, words therefore score
highly and tags are barely penalized, while the reverse holds outside it. A single pass finds the contiguous region
with the highest total score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode

from platewatch.functions.columns import named
from platewatch.llm.logistic import fit_logistic
from platewatch.llm.page_tokens import CONTENT_PROSE_LABELS, Token, tokenize_page
from platewatch.llm.tables import bounded_sample, limit_arrow_batch_size

# Log-odds multiplier. Without it, the small word scores in a long comment would add up to outweigh its tag penalties.
_SHARPNESS = 4
# The score of a word with p = 0.5, used as the threshold that a region's total score must exceed.
_EVEN_ODDS_LOG_LOSS = math.log(2)


@dataclass(frozen=True)
class TokenWeights:
    """Logistic model of whether a token is main text: an intercept and one weight per word or tag feature."""

    intercept: float
    weights: dict[str, float]

    def score(self, features: tuple[str, ...]) -> float:
        """Return the score of a single word or tag."""
        logit = _SHARPNESS * (
            self.intercept
            + sum(self.weights.get(name, 0.0) for name in _feature_names(features))
        )
        return float(
            np.logaddexp(0, logit)
            if features[0] == "word"
            else -np.logaddexp(0, -logit)
        )


def fit_weights(labelled_df: DataFrame, ridge: float = 0.05) -> TokenWeights:
    """Fit token weights on all labelled pages ``(html, text)``, where ``text`` has one main text block per line.

    Token counts are aggregated by feature combination, of which there are at most a few thousand. Each combination is
    weighted by the square root of its count so that one large site does not dominate. Nulls are treated as empty.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for page, text in zip(batch["html"], batch["text"]):
                counts.update(
                    _labelled_features(tokenize_page(page.as_py()), text.as_py() or "")
                )
        if counts:
            rows = [
                {"features": features, "label": label, "tokens": n}
                for (features, label), n in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    counts_df = labelled_df.select("html", "text").mapInArrow(
        count_tokens, "features array<string>, label boolean, tokens bigint"
    )
    rows = sorted(
        counts_df.groupBy("features", "label")
        .agg(*named(tokens="sum(tokens)"))
        .collect()
    )
    row_features = [_feature_names(row.features) for row in rows]
    names = sorted(set().union(*row_features))
    design = np.array(
        [[name in active for name in names] for active in row_features]
    ).reshape(len(rows), len(names))
    labels = np.array([row.label for row in rows], float)
    n_tokens = np.array([row.tokens for row in rows], float)
    intercept, weights = fit_logistic(design, labels, ridge, np.sqrt(n_tokens))
    return TokenWeights(intercept, dict(zip(names, weights.tolist())))


def label_by_markup(pages: DataFrame, max_pages: int = 1000) -> DataFrame:
    """Sample up to ``max_pages`` by URL hash and label them from their article markup, dropping pages without any."""

    @arrow_udf("string")
    def article_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_marked_text(tokenize_page(page.as_py())) for page in htmls],
            pa.string(),
        )

    sample = bounded_sample(
        limit_arrow_batch_size(pages).select("url", "html"), max_pages, "url"
    )
    return sample.select(
        "html", explode(array(article_text("html"))).alias("text")
    ).filter("text <> ''")


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace the ``html`` column with ``text``: the blocks of the highest-scoring region, one per line.

    Null pages and pages without main text produce an empty string. Ties go to the first region. Duplicate rows and
    other columns are preserved, but an existing ``text`` column is overwritten. Empty input returns no rows.
    """

    @arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        score = cache(weights.score)
        return pa.array(
            [_select_main_text(tokenize_page(page.as_py()), score) for page in htmls],
            pa.string(),
        )

    return (
        limit_arrow_batch_size(pages).withColumn("text", main_text("html")).drop("html")
    )


def find_max_subarray(scores: Iterable[float], threshold: float = 0.0) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no sum exceeds ``threshold``."""
    best_slice = slice(0, 0)
    best_sum = threshold
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def _select_main_text(
    tokens: list[Token], score: Callable[[tuple[str, ...]], float]
) -> str:
    """Return the highest-scoring region's text, dropping low-scoring link and doubtful blocks such as adverts."""
    region = find_max_subarray(
        (score(token.features) * max(token.n_words, 1) for token in tokens),
        _EVEN_ODDS_LOG_LOSS,
    )
    boilerplate_features = {"links", "doubtful"}
    content = (
        token
        for token in tokens[region]
        if boilerplate_features.isdisjoint(token.features)
        or score(token.features) > _EVEN_ODDS_LOG_LOSS
    )
    return "\n".join(token.text for token in content if token.text)


def _feature_names(features: tuple[str, ...]) -> list[str]:
    """Return a name for each feature and each adjacent feature pair, prefixed with the token type (word or tag)."""
    return [
        f"{features[0]}: {name}"
        for name in (*features, *map(" & ".join, pairwise(features[1:])))
    ]


def _extract_marked_text(tokens: list[Token]) -> str:
    def is_article_text(features: tuple[str, ...]) -> bool:
        return "article" in features or (
            "in article" in features and features[1] in CONTENT_PROSE_LABELS
        )

    return "\n".join(
        token.text for token in tokens if token.text and is_article_text(token.features)
    )


def _labelled_features(
    tokens: list[Token], text: str
) -> Iterator[tuple[tuple[str, ...], bool]]:
    """Yield ``(features, label)`` for each token.

    A block is labelled as main text if it matches a line of ``text``, and a tag if it lies between two such blocks.
    """
    lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
    match_indices = [
        index for index, token in enumerate(tokens) if token.text in lines
    ] or [0]
    for index, token in enumerate(tokens):
        yield token.features, (
            token.text in lines
            if token.text
            else match_indices[0] < index < match_indices[-1]
        )
