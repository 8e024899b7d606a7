"""Shuffling records of a few bytes, many to a row, where a row each would cost ten times more.

Records are NumPy structs with an integer field ``to``. A sender packs all that it has for one
address into a row. With millions of addresses that would again be a row per record, so records then
take two shuffles, each of which fans out only to the square root of that number.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flaresight.llm.arrays import counts_to_offsets, run_offsets, mix64

PACKED_SCHEMA = "address bigint, n_records bigint, content binary"
# The most addresses that a sender packs rows for directly.
MAX_FAN_OUT = 8_192


def _pack_records(addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """A row per address. It holds all first bytes, then all second ones, which compresses well."""
    order = np.argsort(addresses, kind="stable")
    codec = pa.Codec("zstd")
    rows = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    offsets = run_offsets(addresses[order])
    contents = [
        codec.compress(rows[start:end].T.tobytes(), asbytes=True)
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "address": addresses[order[offsets[:-1]]].astype(np.int64),
            "n_records": np.diff(offsets),
            "content": pa.array(contents, pa.binary()),
        }
    )


def unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """The records in packed rows."""
    counts = rows["n_records"].to_numpy()
    width = dtype.itemsize
    codec = pa.Codec("zstd")
    records = np.empty((counts.sum(), width), dtype=np.uint8)
    for content, start, count in zip(
        rows["content"].to_pylist(), counts_to_offsets(counts), counts
    ):
        by_byte = np.frombuffer(codec.decompress(content, count * width), np.uint8)
        records[start : start + count] = by_byte.reshape(width, count).T
    return records.view(dtype).ravel()


@dataclass(frozen=True)
class PackedShuffle:
    """A shuffle among about ``parties`` senders and as many addresses."""

    parties: int

    def send(self, records: np.ndarray, sender: int) -> pa.Table:
        """One sender's records as rows of :data:`PACKED_SCHEMA`. Runs inside a task."""
        if self.parties <= MAX_FAN_OUT:
            return _pack_records(records["to"], records)
        side = math.isqrt(self.parties) + 1
        relays = mix64(records["to"]) % side * side + mix64(np.array([sender])) % side
        return _pack_records(relays, records)

    def deliver(self, sent: DataFrame, dtype: np.dtype) -> DataFrame:
        """The rows of :meth:`send`, repacked if need be so that ``address`` is their ``to``."""

        def relay(rows: pa.Table) -> pa.Table:
            records = unpack_records(rows, dtype)
            return _pack_records(records["to"], records)

        if self.parties <= MAX_FAN_OUT:
            return sent
        return sent.groupBy("address").applyInArrow(relay, PACKED_SCHEMA)
