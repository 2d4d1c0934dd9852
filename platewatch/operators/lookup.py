"""Many-to-one left joins that handle both large lookup tables and skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from platewatch.functions.columns import collection_literal, with_exprs
from platewatch.functions.numbers import sum_or_zero
from platewatch.storage.scratch import releasing_shuffles

# Number of most frequent keys considered for salting. Any other key holds under 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Each salt bucket of a hot key is about a quarter the size of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4

_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table with at most one row per join key ``on``.

    The table is scanned on construction to measure its size, so it should be stored or checkpointed. Passing a
    known ``row_count`` skips the scan when that many rows cannot fit the broadcast threshold.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], row_count: int | None = None
    ) -> None:
        self.table = table
        self.on = list(on)
        has_too_many_rows = row_count and row_count * _min_row_bytes(
            table
        ) > broadcast_limit(table.sparkSession)
        self.is_small = not has_too_many_rows and fits_broadcast(table)
        self.row_count = row_count


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each lookup table to ``df``. The added columns are null for unmatched rows.

    A table is broadcast if it fits ``spark.sql.autoBroadcastJoinThreshold``. A larger one uses a shuffle join
    in which every hot key (including null) is salted by a hash of the ``spread_by`` columns, which should vary
    among rows with the same key. Detecting hot keys takes one pass over ``df``, or over ``hot_keys_from``, a
    table with the same keys that is cheaper to scan.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    for lookup, salt_buckets in zip(
        large_lookups,
        _hot_key_salt_buckets(
            df if hot_keys_from is None else hot_keys_from, large_lookups
        ),
    ):
        df = _salted_join(df, lookup, salt_buckets, spread_by)
    for lookup in lookups:
        if lookup.is_small:
            df = df.join(broadcast(lookup.table), lookup.on, "left")
    return df


def replace_known_keys(
    df: DataFrame, lookup: Lookup, *, spread_by: Sequence[str]
) -> DataFrame:
    """Replace the key columns of ``df`` with the lookup table's other columns. Every key must have a match.

    Because every key exists in the lookup table, the join can use its hash and avoid shuffling long keys. If the
    lookup table has a hash collision, the join falls back to the original keys.
    """

    def hash_keys(keyed_df: DataFrame) -> DataFrame:
        return with_exprs(keyed_df, _key=_key_hash(lookup)).drop(*lookup.on)

    with releasing_shuffles(df.sparkSession):
        n_collisions = (
            hash_keys(lookup.table)
            .groupBy("_key")
            .count()
            .filter(col("count") > 1)
            .count()
        )
    if n_collisions:
        return join_lookups(df, lookup, spread_by=spread_by).drop(*lookup.on)
    hashed_lookup = Lookup(hash_keys(lookup.table), ["_key"], lookup.row_count)
    return join_lookups(hash_keys(df), hashed_lookup, spread_by=spread_by).drop("_key")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured size, rather than Spark's estimate, is within the broadcast threshold."""
    limit = broadcast_limit(table.sparkSession)
    return limit >= 0 and _uncompressed_bytes(table) <= limit


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")


def _min_row_bytes(table: DataFrame) -> int:
    return _BYTES_PER_FIELD * len(table.columns)


def _uncompressed_bytes(table: DataFrame) -> int:
    string_exprs = [
        f"`{name}`" for name, data_type in table.dtypes if data_type == "string"
    ]
    nested_exprs = [
        f"to_json(`{name}`)" for name, data_type in table.dtypes if "<" in data_type
    ]
    length_exprs = [
        f"coalesce(octet_length({expr}), 0)" for expr in string_exprs + nested_exprs
    ]
    return table.selectExpr(
        sum_or_zero(" + ".join([f"{_min_row_bytes(table)}L", *length_exprs]))
    ).first()[0]


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(lookup: Lookup) -> str:
    return f"xxhash64({', '.join(lookup.on)})"


def _hot_key_salt_buckets(
    df: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, int]]:
    """Map hot key hashes to salt bucket counts for each lookup, using a single approximate top-k pass."""
    if not lookups:
        return []
    sketches = [
        f"approx_top_k({_key_hash(lookup)}, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
        for lookup in lookups
    ]
    row_count, *top_keys = df.selectExpr("count(*)", *sketches).first()
    bucket_rows = max(
        row_count
        // (_shuffle_partitions(df.sparkSession) * SALT_BUCKETS_PER_PARTITION),
        1,
    )
    return [
        {key: count // bucket_rows for key, count in keys if count >= 2 * bucket_rows}
        for keys in top_keys
    ]


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    salt_buckets: dict[int, int],
    spread_by: Sequence[str],
) -> DataFrame:
    if df.select(lookup.on).dtypes != lookup.table.select(lookup.on).dtypes:
        raise TypeError(
            f"the keys {lookup.on} must have the same types on both sides to hash alike"
        )
    bucket_map = map_from_arrays(
        collection_literal(list(salt_buckets), "array<bigint>"),
        collection_literal(list(salt_buckets.values()), "array<bigint>"),
    )
    n_buckets = coalesce(try_element_at(bucket_map, "_hash"), lit(1))
    salted_df = with_exprs(df, _hash=_key_hash(lookup)).withColumn(
        "_slice", pmod(xxhash64(*spread_by), n_buckets)
    )
    replicated_df = with_exprs(lookup.table, _hash=_key_hash(lookup)).withColumn(
        "_slice", explode(sequence(lit(0), n_buckets - 1))
    )
    # Putting the hash first lets the sort-merge join skip most long string comparisons. Numeric keys don't need this.
    has_string_key = any(
        data_type == "string" for _, data_type in df.select(lookup.on).dtypes
    )
    join_keys = (
        ["_hash", "_slice", *lookup.on] if has_string_key else [*lookup.on, "_slice"]
    )
    return salted_df.join(replicated_df.hint("merge"), join_keys, "left").drop(
        "_hash", "_slice"
    )
