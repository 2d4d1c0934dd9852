"""Corpus table schemas and helpers shared by several operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from platewatch.functions.columns import select_exprs
from platewatch.storage import files

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` and cast it to its declared schema.

    Missing columns are filled with nulls, and undeclared columns are not read.
    """
    df = spark.read.parquet(files.join_path(data_dir, f"{table}.parquet"))
    fields = CORPUS_SCHEMAS[table].items()
    return select_exprs(
        df,
        **{
            name: f"CAST({name if name in df.columns else 'NULL'} AS {dtype})"
            for name, dtype in fields
        },
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at a few megabytes unless a limit is already set, and return ``df`` unchanged.

    By default a batch holds ten thousand texts. Executors buffer several copies of it off-heap, where Spark does
    not account for them.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    return df


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def bounded_sample(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of ``key_col``, ranking only hashes to find the cutoff."""
    key_hash = xxhash64(key_col)
    cutoff = (
        df.select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(key_hash <= lit(cutoff)).orderBy(key_hash).limit(max_rows)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size once per worker, along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle its class only by reference."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
