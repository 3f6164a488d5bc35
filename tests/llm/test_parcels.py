from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm import language_model
from adloom.llm.parcels import pack_payload, unpack_payloads


def test_all_zero_byte_planes_are_dropped_before_compression(monkeypatch):
    original_compress, input_sizes = pa.compress, []

    def compress_spy(data, *args, **kwargs):
        input_sizes.append(len(data))
        return original_compress(data, *args, **kwargs)

    monkeypatch.setattr(pa, "compress", compress_spy)
    pack_payload(np.arange(1000), np.arange(1000) % 200 + (1 << 33))
    assert input_sizes == [3000]


@pytest.mark.parametrize(
    "values", [[], [0, 0], [7], [5, -1, 1 << 40, -(1 << 63), (1 << 63) - 1]]
)
def test_payloads_round_trip_full_int64_range(values):
    column = np.array(values, np.int64)
    unpacked, lengths = unpack_payloads(
        pa.array([pack_payload(column, column[::-1])] * 2), 2
    )
    assert unpacked.tolist() == [values * 2, values[::-1] * 2]
    assert lengths.tolist() == [len(values)] * 2


@pytest.mark.parametrize("largest", [9, (1 << 60) - 1, 1 << 60, (1 << 63) - 1])
def test_dense_ranks_are_exact_with_and_without_spare_index_bits(largest):
    assert language_model._dense_ranks(
        np.array([largest, 0, largest - 1, largest, 3])
    ).tolist() == [3, 0, 2, 3, 1]
