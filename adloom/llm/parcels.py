"""Serialize integer columns into compressed binary payloads to avoid shuffling one row per value."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from adloom.llm.batches import lengths_to_offsets, run_start_mask

_HEADER_BYTES = 8


def pack_payload(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns into one compressed payload.

    Values are split into byte planes (bytes of equal significance) for better compression. All-zero planes are
    omitted; the header holds the row count followed by a bitmask of the planes present. With multiple columns, the
    first is delta-encoded, which gives small values if it is sorted ascending.
    """
    values = np.array(columns, "<i8")
    if len(columns) > 1:
        values[0, 1:] -= columns[0][:-1]
    plane_mask = np.bitwise_or.reduce(values, axis=1).view(np.uint8).reshape(-1, 8) > 0
    planes = (
        values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)[plane_mask]
    )
    header = len(columns[0]).to_bytes(_HEADER_BYTES) + np.packbits(plane_mask).tobytes()
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack_payloads(
    payloads: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``payloads`` and return their concatenated columns and the row count of each payload."""
    payload_list = payloads.to_pylist()
    lengths = np.array(
        [int.from_bytes(payload[:_HEADER_BYTES]) for payload in payload_list], np.int64
    )
    value_bytes = np.zeros((n_columns, lengths.sum(), 8), np.uint8)
    values = value_bytes.view("<i8")[:, :, 0]
    for payload, (start, end) in zip(
        payload_list, pairwise(lengths_to_offsets(lengths).tolist())
    ):
        plane_ids = np.flatnonzero(
            np.unpackbits(np.frombuffer(payload, np.uint8, n_columns, _HEADER_BYTES))
        )
        planes = pa.decompress(
            payload[_HEADER_BYTES + n_columns :], len(plane_ids) * (end - start), "zstd"
        )
        value_bytes[plane_ids // 8, start:end, plane_ids % 8] = np.frombuffer(
            planes, np.uint8
        ).reshape(len(plane_ids), end - start)
        if n_columns > 1:
            values[0, start:end] = values[0, start:end].cumsum()
    return values, lengths


def pack_by_key(key_col: str, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Return one row per distinct key, with the key in ``key_col`` and its packed values in ``parcel``."""
    order = np.argsort(keys, kind="stable")
    return pack_grouped(key_col, keys[order], *(column[order] for column in columns))


def pack_grouped(key_col: str, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Like :func:`pack_by_key`, for input in which equal keys are already contiguous."""
    starts = np.flatnonzero(run_start_mask(keys))
    runs = pairwise([*starts.tolist(), len(keys)])
    payloads = [
        pack_payload(*(column[start:end] for column in columns)) for start, end in runs
    ]
    return pa.table(
        {
            key_col: pa.array(keys[starts], pa.int64()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )
