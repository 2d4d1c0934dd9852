"""Near-duplicate detection using SimHash (Charikar, 2002), matching fingerprints within a small Hamming distance.

Identical fingerprints are first deduplicated by an aggregation, so a group of exact duplicates takes one trie entry
regardless of its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.llm.batches import (
    Words,
    parent_indices,
    concat_ranges,
    hash_strings,
    text_slices,
)
from platewatch.llm.hamming_trie import find_hamming_edges
from platewatch.llm.tables import limit_arrow_batch_size, row_struct
from platewatch.operators.components import connected_components
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by a space, including duplicates. A
    shorter text forms a single shingle. A null text, or one without words, has fingerprint zero.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(texts[chunk], shingle_words)
                for chunk in text_slices(texts)
            ]
        )

    return fingerprints(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each ``(doc_id, text)`` row.

    ``component_id`` is the lowest ``doc_id`` in the row's connected component. Texts without words are matched like
    any others, and duplicate rows are all returned. Rows with a null ``doc_id`` take part in matching, but a group
    containing only such rows has a null ``component_id``. Other columns are ignored, and empty input produces empty
    output.
    """
    documents = limit_arrow_batch_size(documents)
    hashed_df = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        "simhash",
    )
    duplicates_df = _cluster_fingerprints(hashed_df, "doc_id", max_distance).filter(
        "members > 1"
    )
    representatives_df = materialize(
        select_exprs(duplicates_df, "fingerprint", "leader"), "groups"
    )
    joined_df = join_lookups(
        hashed_df, Lookup(representatives_df, ["fingerprint"]), spread_by=["doc_id"]
    )
    return select_exprs(
        joined_df, "doc_id", "fingerprint", component_id="coalesce(leader, doc_id)"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties are broken by row hashes, and identical
    rows are deduplicated.
    """
    documents = limit_arrow_batch_size(documents)
    key_cols = named(
        unnamed="doc_id IS NULL", id="coalesce(doc_id, 0)", text_hash="xxhash64(text)"
    )
    hashed_df = documents.select(
        struct(*key_cols).alias("name"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    representatives_df = (
        _cluster_fingerprints(materialize(hashed_df, "simhash"), "name", max_distance)
        .filter("first = leader")
        .select("leader.*")
    )
    keyed_df = documents.select(
        *key_cols,
        row_struct(),
        *named(rest="xxhash64(to_json(struct(* EXCEPT (text))))"),
    )
    # Use an aggregate rather than a window, so duplicate rows are combined map-side before the texts' only shuffle.
    deduplicated_df = keyed_df.groupBy(*representatives_df.columns).agg(
        *named(row="min_by(row, rest)")
    )
    return deduplicated_df.join(
        representatives_df, representatives_df.columns, "left_semi"
    ).select("row.*")


def _cluster_fingerprints(
    hashed_df: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Return each fingerprint's lowest id (``first``) and its group's lowest id (``leader``) and size (``members``)."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            *named(first=f"min({id_col})", copies="count(*)")
        ),
        "distinct",
    )
    # Materialize the edges. Otherwise the trie join and the first contraction would share a stage and double the
    # number of Python workers per executor.
    components_df = connected_components(
        materialize(find_hamming_edges(distinct_df, max_distance), "links")
    )
    linked_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    component_stats_df = materialize(
        linked_df.groupBy("component").agg(
            *named(leader="min(first)", members="sum(copies)")
        ),
        "leaders",
    )
    clustered_df = join_lookups(
        linked_df, Lookup(component_stats_df, ["component"]), spread_by=["fingerprint"]
    )
    joined_df = distinct_df.join(
        clustered_df.select("fingerprint", "leader", "members"), "fingerprint", "left"
    )
    return with_exprs(
        joined_df, leader="coalesce(leader, first)", members="coalesce(members, copies)"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingles = words.joined(
        concat_ranges(words.offsets[:-1], n_shingles), np.repeat(widths, n_shingles)
    )
    hash_bytes = (
        hash_strings(shingles, HASH_SEED).astype("<u8").view(np.uint8).reshape(-1, 8)
    )

    # Deriving bit counts from per-text byte histograms takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = parent_indices(n_shingles) * 256
    histograms = (
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte_values in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
