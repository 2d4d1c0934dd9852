"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask, mix and pack.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns and drop any
others. Nulls, duplicate rows and other edge cases are handled as documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs
from platewatch.llm.mixing import SourceMixer
from platewatch.llm.packing import pack_sequences
from platewatch.llm.personal_data import mask_personal_data, train_tagger
from platewatch.llm.personal_data_examples import starter_examples
from platewatch.llm.quality_rules import QualityRules
from platewatch.llm.queries import TRAINING_MIX
from platewatch.llm.simhash import drop_near_duplicates
from platewatch.llm.tables import CORPUS_SCHEMAS, read_corpus
from platewatch.llm.tokenizing import DocumentEncoder
from platewatch.storage.scratch import materialize

COLUMNS = list(CORPUS_SCHEMAS["documents"])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return QualityRules(docs.select(COLUMNS)).kept()


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    masked_df = mask_personal_data(
        docs.select(COLUMNS), train_tagger(starter_examples(spark))
    )
    return with_exprs(masked_df, n_chars="CAST(length(text) AS BIGINT)")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix. Each appears zero, one or two times under the same ID."""
    return SourceMixer(docs.select(COLUMNS), **TRAINING_MIX).mixed()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk with its token IDs and position in a 2048-token sequence."""
    return pack_sequences(docs, DocumentEncoder())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("pii", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the cluster's shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
