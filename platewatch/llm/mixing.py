"""Mix sources to target weights using Pareto order sampling (Rosén, 1997), in pure Spark SQL.

A source upsampled 1.4 times contributes one full copy of each document. The remaining 0.4 is sampled without
replacement up to a fixed word count. Each document gets an inclusion probability p and a uniform random number u
and is ranked by odds(u) / odds(p). The lowest ranks are selected until the word count is reached.

Longer documents get higher inclusion probabilities, capped at 1. This reduces the variance from the few documents
large enough to make a source miss its target.

The plan has one row per source and is computed from document sizes only, so applying it does not shuffle the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from platewatch.functions.columns import (
    array_of,
    with_exprs,
    named,
    select_exprs,
    map_codes,
)
from platewatch.llm.tables import WORD_PATTERN, row_struct
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.numbering import (
    with_row_numbers,
    with_exclusive_running_total,
)
from platewatch.storage.scratch import materialize

# Non-null join and sort key for the nullable source column. Orders sources by code point, nulls last.
_SOURCE_KEY = "IF(source IS NULL, '1', concat('0', source))"


class SourceMixer:
    """Sampling plan for mixing documents ``(doc_id, text, source)``. Document size is measured in words.

    A budget of ``scale`` times the total word count is split across sources by weight. ``weights`` is either a mapping
    by source (unlisted sources get 0) or a sequence assigned round-robin in code point order, nulls last. Each target
    is capped at ``max_copies`` times the source's size, and any excess is redistributed by weight among the uncapped
    sources. Inclusion probabilities are proportional to ``size ** length_bias``, so 0 samples uniformly.

    Documents are never split, and each source ends up within half a document of its target. Sampling depends only on
    ``seed``, id and text, so it is deterministic regardless of partitioning, and duplicate rows get the same result.
    A null source is treated as a separate source. Texts that are null or have no words are never selected. Empty
    input returns no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Mapping[str, float] | Sequence[float],
        *,
        scale: float = 1.0,
        max_copies: int = 2,
        length_bias: float = 0.5,
        seed: int = 0,
    ) -> None:
        self._documents = documents
        self._appeal = f"pow(size, {float(length_bias)}D)"
        self._measures = named(
            source_key=_SOURCE_KEY,
            size=f"CAST(coalesce(regexp_count(text, r'{WORD_PATTERN}'), 0) AS BIGINT)",
            draw=f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52}D",
        )
        self._sizes = materialize(
            documents.select("doc_id", "source", *self._measures), "sizes"
        )
        histogram = materialize(
            self._sizes.groupBy("source_key", "size").agg(*named(words="sum(size)")),
            "histogram",
        )
        sources = _with_source_weights(
            histogram.groupBy("source_key").agg(*named(source_size="sum(words)")),
            weights,
        )
        targets = _allocate_targets(sources, scale, max_copies)
        rates = materialize(self._with_inclusion_rates(targets, histogram), "rates")
        self.sources = materialize(self._with_last_ranks(rates), "mix")

    def allocation(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target``, ``copies`` and sampled words (``taken``)."""
        copies_df = with_exprs(self._with_copies(self._sizes), taken="copies * size")
        return copies_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "inclusion",
        )

    def mixed(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        copies_df = self._with_copies(
            self._documents.select(row_struct(), *self._measures)
        )
        return copies_df.selectExpr(
            "explode(array_repeat(row, CAST(copies AS INT))) AS row"
        ).select("row.*")

    def _with_inclusion_rates(
        self, targets: DataFrame, histogram: DataFrame
    ) -> DataFrame:
        """Add the ``rate`` at which the expected number of sampled words equals ``sample_size``.

        The inclusion probability is ``min(1, rate * size ** length_bias)``. Each size is tried as the cutoff above
        which documents are always included. Incorrect cutoffs underestimate the rate, so the maximum is the solution.
        """
        size_window = Window.partitionBy("source_key").orderBy("size")
        cutoffs = histogram.filter("size > 0").select(
            "source_key",
            F.sum("words").over(size_window).alias("uncertain_words"),
            F.sum(expr(f"words * {self._appeal}")).over(size_window).alias("appeal"),
        )
        by_source = cutoffs.join(targets, "source_key", "right").groupBy(
            *targets.columns
        )
        return by_source.agg(
            *named(rate="max((sample_size - (source_size - uncertain_words)) / appeal)")
        )

    def _with_last_ranks(self, sources: DataFrame) -> DataFrame:
        """Add ``last_rank``, the highest rank selected from each source.

        Uses a global running total across all sources so that no single task has to sort an entire source.
        """
        ranked_df = self._with_ranks(self._sizes.filter("size > 0"), sources).filter(
            "sample_size > 0"
        )
        words_per_rank = ranked_df.groupBy("source_key", "rank").agg(
            *named(words="sum(size)")
        )
        cumulative_df = with_exclusive_running_total(
            words_per_rank, "words_before", "words", ["source_key", "rank"]
        )
        sampled_sources = sources.filter("sample_size > 0")
        source_offsets = with_exclusive_running_total(
            sampled_sources, "source_start", "source_size", ["source_key"]
        )
        limits = Lookup(
            source_offsets.select("source_key", "source_start", "sample_size"),
            ["source_key"],
        )
        joined_df = join_lookups(cumulative_df, limits, spread_by=["rank"])
        selected_df = joined_df.filter(
            "words_before - source_start + words / 2 <= sample_size"
        )
        return sources.join(
            selected_df.groupBy("source_key").agg(*named(last_rank="max(rank)")),
            "source_key",
            "left",
        )

    def _with_ranks(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        joined_df = join_lookups(
            sizes, Lookup(sources, ["source_key"]), spread_by=["draw"]
        )
        inclusion_df = with_exprs(
            joined_df, inclusion=f"IF(size > 0, least(rate * {self._appeal}, 1), 0)"
        )
        return with_exprs(
            inclusion_df,
            rank="draw / (1 - draw) * try_divide(1 - inclusion, inclusion)",
        )

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        ranked_df = self._with_ranks(sizes, self.sources)
        return with_exprs(
            ranked_df,
            copies="IF(size > 0, whole_copies + IF(rank <= last_rank, 1, 0), 0)",
        )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_key = {
            "1" if source is None else f"0{source}": weight
            for source, weight in weights.items()
        }
        weight = map_codes("source_key", weights_by_key, otherwise="0")
    else:
        sources = with_row_numbers(sources, "place", ["source_key"], start=0)
        weight = f"{array_of(weights)}[CAST(place % {len(weights)} AS INT)]"
    return select_exprs(
        sources, "source_key", "source_size", weight=f"CAST({weight} AS DOUBLE)"
    )


def _allocate_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, split into ``whole_copies`` and a ``sample_size``.

    Sources reach their cap in ascending order of size / weight, so each prefix of that order is tried as the capped
    set. Incorrect prefixes underestimate the words per unit weight for the rest, so the maximum is the solution.
    """
    total_size, total_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    sort_keys = ["fullness", "source_key"]
    weighted_df = with_exprs(
        sources.filter("weight > 0"), fullness="source_size / weight"
    )
    size_totals = with_exclusive_running_total(
        weighted_df, "full_size", "source_size", sort_keys
    )
    totals = with_exclusive_running_total(
        size_totals, "full_weight", "weight", sort_keys
    )
    remaining = lit(float(scale * total_size)) - max_copies * col("full_size")
    shares = totals.select(
        remaining.alias("words"),
        (lit(total_weight) - col("full_weight")).alias("weight"),
    )
    words, weight = shares.selectExpr(
        "max_by(struct(words, weight), try_divide(words, weight))"
    ).first()[0] or (0, 1)
    targets = sources.withColumn(
        "target", least(col("weight") * words / weight, max_copies * col("source_size"))
    )
    copies_df = with_exprs(
        targets, whole_copies="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    return with_exprs(copies_df, sample_size="target - whole_copies * source_size")
