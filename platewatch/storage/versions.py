"""Versioned Parquet tables for persisting job state between runs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewatch.storage import files
from platewatch.storage.tables import Schema, to_ddl, empty_table

_VERSION_PATTERN = re.compile(
    r"v(?P<number>\d{8})-(?P<kind>whole|added)(?:-(?P<label>.+))?"
)
_COMMITTED = "_COMMITTED"


class VersionedTable:
    """A table that writes each version to a new directory and commits it with a marker file.

    Files are never overwritten or renamed, so an interrupted write leaves the previous version readable,
    even on object stores. A version is either a full snapshot (``whole``) or a delta (``added``). Versions
    older than the latest snapshot can be expired. Concurrent writers are not supported.
    """

    most_parts = 200

    def __init__(self, spark: SparkSession, folder: str, schema: Schema) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def parts(self) -> list[str]:
        """Return the paths of the latest committed snapshot and its deltas, oldest first."""
        return [
            files.join_path(self.folder, version.string)
            for version in reversed(self._live())
        ]

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows, or only the given ``paths``. The table is empty before the first commit."""
        paths = self.parts() if paths is None else paths
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def is_due_for_rewrite(
        self, max_delta_ratio: float = 0.25, small_table_bytes: int = 0
    ) -> bool:
        """Return whether to compact: the table is small, or its deltas have reached the size or count limit."""
        snapshot_size, *delta_sizes = [
            files.size(self.spark, path) for path in self.parts()
        ] or [0]
        return (
            snapshot_size + sum(delta_sizes) < small_table_bytes
            or sum(delta_sizes) >= max_delta_ratio * snapshot_size
            or len(delta_sizes) + 1 >= self.most_parts
        )

    def label(self) -> str | None:
        """Return the label of the latest committed version."""
        return next((version["label"] for version in self._live()), None)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Commit ``df`` as a full snapshot. It is safe to derive ``df`` from the current table."""
        self._commit(df, "whole", label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` as a delta, or compact it into a new snapshot if the table has reached ``most_parts``."""
        if len(self.parts()) < self.most_parts:
            self._commit(df, "added", label)
        else:
            self.replace(self.read().union(df.select(*self.schema)), label)

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> None:
        next_version = 1 + max(
            (int(version["number"]) for version in self._versions()), default=0
        )
        path = files.join_path(
            self.folder, f"v{next_version:08d}-{kind}" + (f"-{label}" if label else "")
        )
        df.select(*self.schema).write.parquet(path)
        files.touch(self.spark, files.join_path(path, _COMMITTED))

    def _versions(self) -> list[re.Match]:
        """List all versions, including uncommitted ones, newest first."""
        names = reversed(files.list_folder(self.spark, self.folder))
        return [
            version for version in map(_VERSION_PATTERN.fullmatch, names) if version
        ]

    def _live(self) -> list[re.Match]:
        active_versions = []
        for version in self._versions():
            if files.exists(
                self.spark, files.join_path(self.folder, version.string, _COMMITTED)
            ):
                active_versions.append(version)
                if version["kind"] == "whole":
                    break
        return active_versions
