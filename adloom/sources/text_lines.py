"""Read text lines verbatim, preserving a leading U+FEFF."""

from __future__ import annotations

import codecs
import zlib
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.sources import files

# Large enough to cover a gzip header and the first few characters of content.
_HEADER_BYTES = 1024


def read_exact_lines(
    load: Callable[[list[str]], DataFrame], paths: list[str]
) -> DataFrame:
    """Read ``paths`` with ``load``, a text reader that returns a ``line`` column, preserving a file's leading U+FEFF.

    Spark strips that character as a byte order mark (BOM). These files have no BOM, and an id can legitimately start
    with U+FEFF. The few affected files are detected from their first bytes and read individually.
    """
    lines = load(paths)
    input_paths = [unquote(uri) for uri in lines.inputFiles()]
    headers = files.read_file_headers(lines.sparkSession, input_paths, _HEADER_BYTES)
    bom_paths = [
        path
        for path, header in zip(input_paths, headers)
        if _decompress_header(path, header).startswith(codecs.BOM_UTF8)
    ]
    if not bom_paths:
        return lines
    restored_line = F.concat(
        F.when(F.monotonically_increasing_id() == 0, "\ufeff").otherwise(""), "line"
    )
    restored_dfs = [
        load([path]).withColumn("line", restored_line) for path in bom_paths
    ]
    other_paths = sorted(set(input_paths).difference(bom_paths))
    return reduce(
        DataFrame.unionByName,
        [*restored_dfs, load(other_paths)] if other_paths else restored_dfs,
    )


def _decompress_header(path: str, header: bytes) -> bytes:
    return (
        zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(header, 8)
        if path.endswith(".gz")
        else header
    )
