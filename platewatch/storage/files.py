"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Opening files in remote storage is I/O-bound, so open several concurrently.
_MAX_OPEN_FILES = 16


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way in every session."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_lines(spark: SparkSession, addresses: Iterable[str]) -> dict[str, str]:
    """Return the first non-empty line of each file that has one. Only the start is read, even if compressed.

    ``addresses`` are URIs from ``DataFrame.inputFiles``. Result keys use the ``_metadata.file_path`` format.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_cls = getattr(spark._jvm, "java.net.URI")
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    stream_reader_cls = getattr(spark._jvm, "java.io.InputStreamReader")
    buffered_reader_cls = getattr(spark._jvm, "java.io.BufferedReader")
    create_input_stream = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    ).createInputStream

    def read_first_line(file_uri: str) -> tuple[str, str | None]:
        hadoop_path = path_cls(path_cls(uri_cls(file_uri)).toString())
        # Skip zero-byte files as Spark does; a decompressor would fail on them.
        if (
            not hadoop_path.getFileSystem(hadoop_conf)
            .getFileStatus(hadoop_path)
            .getLen()
        ):
            return file_uri, None
        with closing(
            buffered_reader_cls(
                stream_reader_cls(
                    create_input_stream(hadoop_conf, hadoop_path), "UTF-8"
                )
            )
        ) as reader:
            line = (reader.readLine() or "").removeprefix("\ufeff")
            while line == "":
                line = reader.readLine()
        return hadoop_path.toUri().toString(), line

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return {
            path: line for path, line in pool.map(read_first_line, addresses) if line
        }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the context exits."""
    path = join_path(parent, f"platewatch-work-{uuid.uuid4().hex}")
    make_temporary_folder(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
