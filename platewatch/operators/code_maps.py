"""Translate codes using the configurable lookup mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_element_at

from platewatch.functions.columns import collection_literal, named, select_exprs

# Maximum number of entries to inline in the query plan as a map literal. Larger tables are joined.
MAX_INLINED_ENTRIES = 2000


class CodeMaps:
    """Named mappings from an ``(entry_id, map_name, code, mapped)`` table. Duplicate codes use the lowest id."""

    def __init__(
        self, table: DataFrame, max_inlined: int = MAX_INLINED_ENTRIES
    ) -> None:
        self._table = select_exprs(
            table, "entry_id", "map_name", "code", "mapped", lower_code="lower(code)"
        )
        entries = self._table.limit(max_inlined + 1).collect()
        self._entries = sorted(entries) if len(entries) <= max_inlined else None

    def translate(
        self,
        df: DataFrame,
        map_name: str,
        code: str,
        output_col: str,
        *,
        any_case: bool = False,
    ) -> DataFrame:
        """Add ``output_col`` with the mapped value of the SQL expression ``code``, or null if it has no mapping."""
        key_col, lookup_key = (
            ("lower_code", expr(f"lower({code})")) if any_case else ("code", expr(code))
        )
        if self._entries is not None:
            mapping = {
                entry[key_col]: entry.mapped
                for entry in reversed(self._entries)
                if entry.map_name == map_name
            }
            return df.withColumn(
                output_col,
                try_element_at(
                    collection_literal(mapping, "map<string,string>"), lookup_key
                ),
            )
        mapping_df = (
            self._table.filter(col("map_name") == map_name)
            .groupBy(col(key_col).alias("_code"))
            .agg(*named(**{output_col: "min_by(mapped, entry_id)"}))
        )
        return (
            df.withColumn("_code", lookup_key)
            .join(mapping_df, "_code", "left")
            .drop("_code")
        )
