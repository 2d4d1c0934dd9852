"""Change detection and upserts for incoming rows against a keyed table.

The incoming batch is usually much smaller than the stored table. Spark cannot broadcast the preserved side of an
anti or outer join, so it would shuffle the whole stored table for a handful of rows. When the incoming side fits
a broadcast, these operators scan the stored table without shuffling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from platewatch.functions.columns import literal, select_exprs, union_all
from platewatch.operators.lookup import fits_broadcast


def filter_by_incoming_keys(
    stored_df: DataFrame, incoming_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the stored rows whose keys appear in ``incoming_df``, which should be materialized."""
    return stored_df.join(_select_join_keys(incoming_df, keys), list(keys), "left_semi")


def upsert_rows(stored_df: DataFrame, incoming_df: DataFrame, *keys: str) -> DataFrame:
    """Return all incoming rows plus the stored rows whose keys are not in ``incoming_df``."""
    return stored_df.join(
        _select_join_keys(incoming_df, keys), list(keys), "left_anti"
    ).unionByName(incoming_df)


def _select_join_keys(incoming_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys_df = incoming_df.select(*keys)
    return broadcast(keys_df) if fits_broadcast(keys_df) else keys_df


def find_new_rows(stored_df: DataFrame, incoming_df: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored_df``. ``incoming_df`` should be materialized."""
    stored_keys_df = stored_df.select(key)
    incoming_keys_df = incoming_df.select(key)
    if fits_broadcast(incoming_keys_df):
        stored_keys_df = stored_keys_df.join(
            broadcast(incoming_keys_df), key, "left_semi"
        )
    return incoming_df.join(stored_keys_df, key, "left_anti")


def diff_by_key(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, *, when_absent: str
) -> DataFrame:
    """Return ``old``, ``new`` and ``change`` for every key in either input. Keys must be unique in each input.

    ``old`` and ``new`` are structs of the non-key columns of ``incoming_df``, or null where that side lacks the key.
    ``change`` is 'inserted', 'updated', 'unchanged' or, for keys only in ``stored_df``, ``when_absent``.
    ``incoming_df`` should be materialized.
    """
    record = struct(*(name for name in incoming_df.columns if name != key))
    old_df = stored_df.select(key, record.alias("old"))
    new_df = incoming_df.select(key, record.alias("new"))
    if fits_broadcast(incoming_df):
        joined_df = union_all(
            [
                old_df.join(broadcast(new_df), key, "left"),
                find_new_rows(old_df, new_df, key),
            ]
        )
    else:
        joined_df = old_df.join(new_df, key, "full")
    change_expr = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN {literal(when_absent)}
        WHEN old <=> new THEN 'unchanged'
        ELSE 'updated' END"""
    return select_exprs(joined_df, key, "old", "new", change=change_expr)
