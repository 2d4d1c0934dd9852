"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.llm.cotraining import compute_cotraining_scores
from platewatch.llm.main_text import extract_main_text, fit_weights, label_by_markup
from platewatch.llm.mixing import SourceMixer
from platewatch.llm.packing import pack_sequences
from platewatch.llm.page_examples import create_synthetic_pages_df
from platewatch.llm.personal_data import (
    BASE_DETECTORS,
    find_personal_data,
    train_tagger,
)
from platewatch.llm.quality_rules import QualityRules
from platewatch.llm.repeated_passages import remove_repeated_passages
from platewatch.llm.simhash import find_near_duplicate_groups
from platewatch.llm.tables import read_corpus
from platewatch.llm.token_matrices import pack_matrices, write_matrices
from platewatch.llm.tokenizing import DocumentEncoder
from platewatch.llm.vector_search import build_index, search_index, quantize_vector
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder

# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus size, capped at two epochs.
TRAINING_MIX = {"weights": (3, 1, 2), "scale": 1.5, "max_copies": 2}


def token_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed matrices of 2048-token rows, by default to scratch space, and return them."""
    matrices = pack_matrices(
        read_corpus(spark, data_dir, "documents"), DocumentEncoder()
    )
    return write_matrices(
        matrices,
        output_dir or files.join_path(make_scratch_folder(spark, "tokens"), "matrices"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality and toxicity scores, flagged ``kept`` unless low-quality or toxic."""
    documents, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    scores = compute_cotraining_scores(documents, labels, ["quality", "toxic"])
    return select_exprs(
        scores,
        "doc_id",
        "quality_score >= 0.5 AND toxic_score <= 0.5 AS kept",
        "* EXCEPT (doc_id)",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word passages; return each document's word counts and the SHA-256 of its remaining words.

    The remaining words are joined by single spaces before hashing.
    """
    deduped_df = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    normalized_text = r"trim(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    return select_exprs(
        deduped_df,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=f"sha2({normalized_text}, 256)",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return with_exprs(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    return pack_sequences(
        read_corpus(spark, data_dir, "documents"), DocumentEncoder()
    ).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier check."""
    results = QualityRules(read_corpus(spark, data_dir, "documents")).verdicts()
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on synthetic pages and pages with article markup."""
    pages = read_corpus(spark, data_dir, "pages")
    weights = fit_weights(
        create_synthetic_pages_df(spark).unionByName(label_by_markup(pages))
    )
    return with_exprs(
        extract_main_text(pages, weights), n_chars="CAST(length(text) AS BIGINT)"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix."""
    return SourceMixer(
        read_corpus(spark, data_dir, "documents"), **TRAINING_MIX
    ).allocation()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th embedding, quantized in steps of 1/64."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    queries = select_exprs(
        vectors.filter("vec_id % 20 = 0"), "vector", query_id="vec_id"
    )
    return search_index(build_index(vectors), queries, k=20)
