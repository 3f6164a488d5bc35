"""Helpers for small control files (markers, manifests, reports) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_PARALLEL_REQUESTS = 8
_log = logging.getLogger("adloom")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_file_headers(
    spark: SparkSession, paths: Sequence[str], n_bytes: int
) -> list[bytes]:
    """Read the first ``n_bytes`` of each file. All paths must be on the same file system."""
    if not paths:
        return []
    file_system = resolve_hadoop_path(spark, paths[0])[0]
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def read_header(path: str) -> bytes:
        with closing(file_system.open(path_class(path))) as stream:
            return bytes(stream.readNBytes(n_bytes))

    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(read_header, paths))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically, so readers never see a partial write."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(
            f"{path} could not be created; is another run writing to the same folder?"
        )


def write_success_markers(spark: SparkSession, folders: Iterable[str]) -> None:
    """Write a success marker to each folder."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        list(
            pool.map(
                lambda folder: write_text(spark, f"{folder}/{SUCCESS_MARKER}", ""),
                folders,
            )
        )


def write_report(spark: SparkSession, folder: str, name: str, content: object) -> None:
    """Log a job's metrics and write them to ``reports/<name>.json`` in its output folder."""
    text = json.dumps(content, default=str)
    _log.info("%s: %s", name, text)
    write_text(spark, f"{folder}/reports/{name}.json", text + "\n")
