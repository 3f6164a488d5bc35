"""Synthetic text generators and DataFrame builders for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit für".split(),
}
# Synthetic edge-case texts that the operators must handle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É\u00a0é İ 😀 广告\u2028x \x00\x1c",
    "A  b\r\n\r\nA  b\r\n",
    "x" * 3000,
)

_SYLLABLES = (
    "an ble ed en er es ha he in ing ly nd nt on or ou re sh st th ti tion wh".split()
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with about a third drawn from the common words of ``lang``."""
    words = []
    for i in range(n_words):
        is_common = rng.random() < 1 / 3
        word = (
            rng.choice(COMMON_WORDS[lang])
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(
            word.title() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted trailing columns with null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Create a ``documents`` DataFrame, adding the space-separated ``extra_columns`` to test for name collisions."""
    return table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(extra_columns.split(), F.lit("extra"))
    )
