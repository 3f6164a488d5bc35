from __future__ import annotations

import gzip
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tests.support import day, key, write_table

FEATURE_SPEC = {"name": ("STRING", None), "ids": ("LONG", 2), "label": ("FLOAT", None)}
ARROW_SCHEMA = pa.schema(
    {"name": pa.string(), "ids": pa.list_(pa.int64()), "label": pa.float32()}
)
ROWS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "name": st.text(max_size=80)
            | st.integers(0, 20_000).map(lambda n: "é" * n),
            "ids": st.lists(st.integers(-(2**63), 2**63 - 1), min_size=2, max_size=2),
            "label": st.floats(width=32, allow_nan=False),
        }
    ),
    min_size=1,
    max_size=6,
)


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def frame_record(data: bytes) -> bytes:
    def encode_masked_crc(chunk: bytes) -> bytes:
        crc = crc32c(chunk)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)

    length = struct.pack("<Q", len(data))
    return length + encode_masked_crc(length) + data + encode_masked_crc(data)


def varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + varint(number >> 7)
    )


def field(number: int, payload: bytes) -> bytes:
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def example(**features: bytes) -> bytes:
    return frame_record(
        field(
            1,
            b"".join(
                field(1, field(1, k.encode()) + field(2, v))
                for k, v in features.items()
            ),
        )
    )


def encode_reference_record(row: dict) -> bytes:
    """Encode a row as a TFRecord ``Example``, byte by byte, following the format specification."""
    return example(
        name=field(1, field(1, row["name"].encode())),
        ids=field(3, field(1, b"".join(map(varint, row["ids"])))),
        label=field(2, field(1, struct.pack("<f", row["label"]))),
    )


def test_reference_crc32c_matches_published_check_value():
    assert crc32c(b"123456789") == 0xE3069283
