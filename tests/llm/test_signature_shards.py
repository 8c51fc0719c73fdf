"""Test that signature shards are balanced and matches are found regardless of batch boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from kiosklens.llm.partenum import BAND_MASK
from kiosklens.llm.signature_shards import partition_signatures, find_shared_signatures

NUM_SHARDS = 8
ROWS, VALUES = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 3000))
# A third of the rows share one signature, a third match in pairs, and a third are unique.
SIGNATURES = np.concatenate(
    [np.full(1000, VALUES[0]), np.repeat(VALUES[1:501], 2), VALUES[2000:]]
)


def route_to_shards(seed: int, hot_signatures: pa.Array) -> list[pa.Table]:
    """Return one task attempt's output per shard, with row order and batching set by ``seed``."""
    batch_indices = np.array_split(
        np.random.default_rng(seed).permutation(len(ROWS)), 3 + seed
    )
    partitioned = pa.Table.from_batches(
        batch
        for indices in batch_indices
        for batch in partition_signatures(
            SIGNATURES[indices], ROWS[indices], hot_signatures, NUM_SHARDS
        )
    )
    return [
        partitioned.filter(pc.field("shard") == shard) for shard in range(NUM_SHARDS)
    ]


@pytest.mark.parametrize("known", [0, 1, 100])
def test_finds_all_matches_when_shards_come_from_different_task_attempts(known):
    shards = [
        route_to_shards(shard, pa.array(VALUES[:known]))[shard]
        for shard in range(NUM_SHARDS)
    ]
    actual = [
        entry for shard in shards for entry in zip(*find_shared_signatures(shard))
    ]
    assert sorted(actual) == sorted(zip(ROWS[:2000], SIGNATURES[:2000] & BAND_MASK))


def test_hot_signature_does_not_skew_shards():
    shards = route_to_shards(0, pa.array(VALUES[:1]))
    sizes = [pc.sum(pc.binary_length(shard["rows"])).as_py() for shard in shards]
    assert max(sizes) < 1.5 * min(sizes)
