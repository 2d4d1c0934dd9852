"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from platewatch.llm.tables import CORPUS_SCHEMAS, read_corpus
from platewatch.storage.tables import to_ddl
from tests.feed_files import get_sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS ",
    "no\xa0break spaces\x1cor\x85controls split",
    "İstanbul ÄÖÜ ß 日本語 🙂 é \x00 nul",
    "it's <|endoftext|> spelt\n\n\n  out  ",
    "x" * 30_000,
]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    row size rank count start length block parts fingerprint leader first ids target taken copies weight draw
    n_words kept spans distance statistics stratum text_hash words number score quality toxic
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def table(
    spark: SparkSession, name: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with the named corpus schema, padding missing trailing columns with nulls."""
    schema = CORPUS_SCHEMAS[name]
    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return spark.createDataFrame(padded_rows, to_ddl(schema)).coalesce(partitions)


def make_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, prose(-1, 50)),
        (None, prose(-2, 50)),
        (None, prose(-3, 50)),
        (None, None),
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in rows.columns
    }
    return rows.withColumns({**extra_columns, "a.map": create_map(lit(1), lit(2))})


def sample(spark: SparkSession, name: str, scale_factor: str = "sf0.01") -> DataFrame:
    return read_corpus(spark, str(get_sample_data_dir(scale_factor)), name)
