"""Batch small records into fewer shuffle rows, with one packet per (sender, receiver) pair.

As the number of receivers grows, packets shrink to as little as one record, so only sufficiently large packets
are compressed, field by field. Smaller ones store uncompressed records in `plain`. This avoids a compression
call and frame header per packet, and keeps the per-record cost constant regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

from yardstar.llm.arrays import (
    sizes_to_offsets,
    changes,
    to_binary_array,
    to_list_array,
    flatten_bytes,
)

PACKET_SCHEMA = (
    "receiver long, sender long, records long, fields array<binary>, plain binary"
)
MIN_RECORDS_TO_COMPRESS = 16


def pack(
    sender: int, receivers: np.ndarray, dtypes: Sequence[DTypeLike], *fields: np.ndarray
) -> pa.Table:
    """Serialize records into one packet per receiver. `dtypes` gives the serialized type of each field."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int64)
    starts = np.flatnonzero(changes(receivers))
    sizes = np.diff(starts, append=len(order))
    is_compressed = sizes >= MIN_RECORDS_TO_COMPRESS
    compressed_indices = order[np.repeat(is_compressed, sizes)]
    plain_indices = order[np.repeat(~is_compressed, sizes)]

    plain_records = np.empty(len(plain_indices), _build_record_dtype(dtypes))
    columns = []
    for name, field in zip(plain_records.dtype.names, fields, strict=True):
        plain_records[name] = field[plain_indices]
        columns.append(
            field[compressed_indices].astype(plain_records.dtype[name].base, copy=False)
        )
    compress = zstandard.ZstdCompressor(level=1).compress
    ranges = pairwise(sizes_to_offsets(sizes[is_compressed]).tolist())
    frames = [
        compress(column[start:stop]) for start, stop in ranges for column in columns
    ]
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender),
            "records": sizes,
            "fields": to_list_array(
                pa.array(frames, pa.binary()),
                sizes_to_offsets(len(columns) * is_compressed),
            ),
            "plain": to_binary_array(
                plain_records.view(np.uint8),
                sizes_to_offsets(plain_records.itemsize * sizes * ~is_compressed),
            ),
        }
    )


def unpack(packets: pa.Table, dtypes: Sequence[DTypeLike]) -> list[np.ndarray]:
    """Deserialize packets into an array holding each record's sender, followed by one array per field."""
    senders = packets["sender"].to_numpy()
    sizes = packets["records"].to_numpy()
    is_compressed = sizes >= MIN_RECORDS_TO_COMPRESS
    compressed_fields = packets["fields"].combine_chunks().filter(is_compressed)
    plain_records = flatten_bytes(packets["plain"].combine_chunks())[0].view(
        _build_record_dtype(dtypes)
    )
    columns = [
        np.concatenate(
            [
                np.repeat(senders, sizes * is_compressed),
                np.repeat(senders, sizes * ~is_compressed),
            ]
        )
    ]
    for index, (name, dtype) in enumerate(zip(plain_records.dtype.names, dtypes)):
        frames, _ = flatten_bytes(pc.list_element(compressed_fields, index))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(frames, read_across_frames=True)
            .readall()
        )
        columns.append(
            np.concatenate([np.frombuffer(decompressed, dtype), plain_records[name]])
        )
    return columns


def _build_record_dtype(dtypes: Sequence[DTypeLike]) -> np.dtype:
    return np.dtype([(f"field_{index}", dtype) for index, dtype in enumerate(dtypes)])
