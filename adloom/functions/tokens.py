"""Expressions for packed feature rows and the model input tokens derived from them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.text import filled

FIELD_SEPARATOR = "\x02"
TOKEN_SEPARATOR = "\x01\x01"
VECTOR_SIZE = 9


def to_packed_field(value: Column) -> Column:
    """Cast a value to a string and remove field separators. Null or empty results become the placeholder."""
    return filled(F.replace(value.cast("string"), F.lit(FIELD_SEPARATOR)))


def split_fields(packed: Column) -> Column:
    """Split a packed row into fields, preserving empty fields, including trailing ones."""
    return F.split(packed, FIELD_SEPARATOR)


def count_fields(packed: Column) -> Column:
    """Count the fields in a packed row without splitting it."""
    return (
        F.octet_length(packed)
        - F.octet_length(F.replace(packed, F.lit(FIELD_SEPARATOR)))
        + 1
    )


def token(slot: Column, field: Column) -> Column:
    """Prefix a field with its slot name so that equal values in different slots do not collide."""
    return F.concat(slot, F.lit(TOKEN_SEPARATOR), field)


def token_slot(text: Column) -> Column:
    """Extract the slot name from a token, or return null if the string is not a token."""
    return F.when(
        text.contains(TOKEN_SEPARATOR), F.substring_index(text, TOKEN_SEPARATOR, 1)
    )


def token_field(text: Column) -> Column:
    """Extract the field value from a token."""
    return F.substr(text, F.instr(text, TOKEN_SEPARATOR) + len(TOKEN_SEPARATOR))


def token_id(text: Column) -> Column:
    """Hash a token to a stable id from 0 to 2^63 - 2: the XXH64 (seed 42) of its UTF-8 bytes, modulo 2^63 - 1."""
    return F.pmod(F.xxhash64(text), F.lit(2**63 - 1))


def random_vector(text: Column, mean: float, stddev: float, seed: int = 0) -> Column:
    """Generate a vector of independent normal samples, deterministic per token across reruns and task retries.

    Hashes of the token provide the uniform inputs to a Box-Muller transform.
    """

    def uniform(stream_id: Column) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), stream_id, text), 12) + 0.5
        ) / float(2**52)

    def sample_normal(index: Column) -> Column:
        normal = F.sqrt(-2 * F.log(uniform(2 * index))) * F.cos(
            2 * math.pi * uniform(2 * index + 1)
        )
        return (mean + stddev * normal).cast("float")

    return F.transform(F.sequence(F.lit(0), F.lit(VECTOR_SIZE - 1)), sample_normal)
