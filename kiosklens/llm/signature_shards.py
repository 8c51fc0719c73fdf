"""Hash-partition signatures into packed shards and find those shared by multiple rows.

A signature's shard depends only on the signature and its row, never on the rest of the batch. A
task retried on differently ordered input therefore writes to the same shards and loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kiosklens.llm import arrays
from kiosklens.llm.partenum import BAND_MASK

PACKED_SIGNATURES_SCHEMA = "shard long, common boolean, signatures binary, rows binary"


def partition_signatures(
    signatures: np.ndarray, row_hashes: np.ndarray, common: pa.Array, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``PACKED_SIGNATURES_SCHEMA`` batches of signatures and row hashes, grouped by shard.

    The ``common`` signatures are already known to be shared, so they need not be co-located. They
    are salted with their row hash to spread them across all shards.
    """
    is_common = pc.is_in(pa.array(signatures), common).to_numpy(zero_copy_only=False)
    yield _pack_signatures(
        signatures[~is_common], row_hashes[~is_common], num_shards, common=False
    )
    row_hashes = row_hashes[is_common]
    salted, first_indices = np.unique(
        signatures[is_common] ^ (row_hashes & ~BAND_MASK), return_index=True
    )
    yield _pack_signatures(salted, row_hashes[first_indices], num_shards, common=True)


def find_shared_signatures(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row hash and band of each common or duplicated signature in a shard."""
    signatures, offsets = arrays.flatten_bytes(shard["signatures"].combine_chunks())
    row_hashes, _ = arrays.flatten_bytes(shard["rows"].combine_chunks())
    signatures = signatures.view(np.int64)
    row_hashes = row_hashes.view(np.int64)
    is_shared = np.repeat(
        shard["common"].to_numpy(), np.diff(offsets) // signatures.itemsize
    )
    order = np.argsort(signatures)
    is_run_start = arrays.mark_run_starts(signatures[order])
    is_shared[order[~(is_run_start & np.roll(is_run_start, -1))]] = True
    return row_hashes[is_shared], signatures[is_shared] & BAND_MASK


def _pack_signatures(
    signatures: np.ndarray, row_hashes: np.ndarray, num_shards: int, common: bool
) -> pa.RecordBatch:
    shard_ids = (signatures >> BAND_MASK.bit_length()) % num_shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    shard_starts = np.flatnonzero(arrays.mark_run_starts(shard_ids[order]))
    offsets = signatures.itemsize * np.append(shard_starts, len(order))
    return pa.record_batch(
        {
            "shard": shard_ids[order[shard_starts]],
            "common": np.full(len(shard_starts), common),
            "signatures": arrays.to_binary_array(signatures[order], offsets).cast(
                pa.binary()
            ),
            "rows": arrays.to_binary_array(row_hashes[order], offsets).cast(
                pa.binary()
            ),
        }
    )
