"""64-bit hash signatures of feature values and their 48-bit XOR-folded variants.

A signature has a high and a low 32-bit word, each a weighted sum of the string's code points. For strings of up to
eight characters, the weights pack four characters into each word. Longer strings use two cycles of 256 weights.
The expressions are SQL strings so that the DataFrame API and the registered SQL functions share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UINT32_MASK = 0xFFFFFFFF
_SHORT_HIGH_WEIGHTS = (1, 1 << 8, 1 << 16, 1 << 24, 0, 0, 0, 0)
_SHORT_LOW_WEIGHTS = (0, 0, 0, 0, 1, 1 << 8, 1 << 16, 1 << 24)
# Weights for long strings: start * 256^i modulo a prime.
_LONG_HIGH_WEIGHTS = tuple(256 * pow(256, i, 16777213) % 16777213 for i in range(256))
_LONG_LOW_WEIGHTS = tuple(
    15824477 * pow(256, i, 16777199) % 16777199 for i in range(256)
)

# Code points above 255 can overflow a short string's 32-bit words; the overflow carries into the other word.
_HIGH_WORD_SQL = "(words.high + shiftright(words.low, 32))"
_COMBINED_WORDS_SQL = f"shiftleft({_HIGH_WORD_SQL}, 32) | (words.low & {_UINT32_MASK})"
_SWAPPED_WORDS_SQL = f"(shiftleft(words.low + shiftright({_HIGH_WORD_SQL}, 32), 32) | ({_HIGH_WORD_SQL} & {_UINT32_MASK}))"
_TOP_16_BITS_SQL = f"shiftrightunsigned({_SWAPPED_WORDS_SQL}, 48)"
# The two multiplications replicate the top 16 bits at bit offsets 0, 16 and 32, and at offsets 8 and 24.
_XOR_FOLD_SQL = f"({_SWAPPED_WORDS_SQL} & {(1 << 48) - 1}) ^ ({_TOP_16_BITS_SQL} * {0x1_0001_0001}) ^ ({_TOP_16_BITS_SQL} * {0x100_0100})"


def sign64(column_name: str) -> Column:
    """Compute the 64-bit signature of a string column as a signed integer."""
    return F.expr(_sign64_sql(f"`{column_name}`"))


def sign48(column_name: str) -> Column:
    """Compute the 48-bit signature by swapping the 64-bit signature's words and XOR-folding the top 16 bits."""
    return F.expr(_sign48_sql(f"`{column_name}`"))


def feature_sign(column_name: str) -> Column:
    """Encode each field k of a packed row as k * 2^48 plus its 48-bit signature, and join them with spaces."""
    return F.expr(_feature_sign_sql(f"`{column_name}`"))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``sign64``, ``sign48`` and ``feature_sign`` as temporary SQL functions in this session."""
    for name, return_type, build_sql in (
        ("sign64", "BIGINT", _sign64_sql),
        ("sign48", "BIGINT", _sign48_sql),
        ("feature_sign", "STRING", _feature_sign_sql),
    ):
        declaration = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS {return_type}"
        spark.sql(f"{declaration} RETURN {build_sql('text')}")


def _sign64_sql(text: str) -> str:
    return _hash_words_sql(text, _COMBINED_WORDS_SQL)


def _sign48_sql(text: str) -> str:
    """Build the SQL for the 48-bit signature.

    Most fields are bucket ids, so strings of up to four characters take a fast path: their signature is the high word.
    """
    high_sql = " + ".join(
        f"ascii(substr({text}, {i + 1}, 1)) * {_SHORT_HIGH_WEIGHTS[i]}L"
        for i in range(4)
    )
    return f"""CASE
        WHEN octet_length({text}) <= 1 THEN bigint(ascii({text}))
        WHEN length({text}) <= 4 THEN {high_sql}
        ELSE {_hash_words_sql(text, _XOR_FOLD_SQL)} END"""


def _feature_sign_sql(packed: str) -> str:
    signature_sql = f"string(shiftleft(bigint(k), 48) | {_sign48_sql('field')})"
    return f"array_join(transform(split({packed}, '\\u0002'), (field, k) -> {signature_sql}), ' ')"


def _hash_words_sql(text: str, finish_sql: str) -> str:
    def build_aggregate_sql(high: Sequence[int], low: Sequence[int], mask: int) -> str:
        def step_sql(word: str, weights: Sequence[int]) -> str:
            weight_sql = (
                f"array({', '.join(map(str, weights))})[words.i % {len(weights)}]"
            )
            return f"(words.{word} + bigint(ascii(letter)) * {weight_sql}) & {mask}L"

        return f"""aggregate(
            split({text}, ''),
            named_struct('i', 0, 'high', 0L, 'low', 0L),
            (words, letter) ->
                named_struct('i', words.i + 1, 'high', {step_sql("high", high)}, 'low', {step_sql("low", low)}),
            words -> {finish_sql})"""

    short_sql = build_aggregate_sql(_SHORT_HIGH_WEIGHTS, _SHORT_LOW_WEIGHTS, mask=-1)
    long_sql = build_aggregate_sql(
        _LONG_HIGH_WEIGHTS, _LONG_LOW_WEIGHTS, mask=_UINT32_MASK
    )
    return f"IF(length({text}) <= {len(_SHORT_HIGH_WEIGHTS)}, {short_sql}, {long_sql})"
