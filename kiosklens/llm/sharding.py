"""Partition documents into shards of nearly equal byte size using sampled splitters.

Keys are sampled in proportion to document size, and quantiles of the sample split the key space
into ranges much smaller than a shard. The exact size of each range is then computed, and oversized
ranges are resampled and split again. Each shard consists of consecutive ranges, so no task ever
sorts more than one small range, regardless of shard count or key skew.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, row_number

from kiosklens.llm.arrays import lengths_to_offsets
from kiosklens.llm.frames import TEXT_KEY, materialize, unique_column_name

DOCUMENT_SIZE = "bigint(coalesce(octet_length(text), 0)) + 1"

_RANGES_PER_SHARD = 100
_SAMPLES_PER_RANGE = 16
_KEY_DIGITS = 16
# Sorts after every hex digit, so `key + _MAX_KEY_SENTINEL` follows all positions prefixed by `key`.
_MAX_KEY_SENTINEL = "~"


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = TEXT_KEY,
    boundary_tolerance: float = 0.05,
    max_range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (contiguous from 0 within each shard).

    A document's size is the UTF-8 byte length of its text plus 1; null text has size 1. Shards and
    slots are ordered by ``key``, a SQL expression of type long, and then by ``doc_id``; nulls sort
    first and duplicate rows get adjacent slots. The default key shuffles the corpus and keeps
    identical texts adjacent. Rows with the same key share a shard, unless that would move the shard
    boundary by more than ``boundary_tolerance`` times the target shard size. Documents are never
    split, so shards can be uneven or empty with few or very long documents. Empty input returns an
    empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    position_col = unique_column_name(docs, "position")
    range_info_col = unique_column_name(docs, "place")
    # Row IDs break ties between duplicates. Materialize the rows so the IDs are stable across reads.
    hex_exprs = ", ".join(
        map(_to_sortable_hex, [key, "doc_id", "monotonically_increasing_id()"])
    )
    keyed_df = docs.withColumns(
        {position_col: expr(f"concat({hex_exprs})"), "size": expr(DOCUMENT_SIZE)}
    )
    keyed_df = materialize(keyed_df, "unsharded")

    records = keyed_df.select(col(position_col).alias("position"), "size")
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    max_bytes = min(
        max_range_bytes, max(1, total_bytes // (shards * _RANGES_PER_SHARD))
    )
    ranges = _split_oversized_ranges(records, max_bytes)
    shard_ids, first_slots = _assign_ranges_to_shards(
        ranges, shards, boundary_tolerance
    )

    range_info = _lookup_range(
        ranges.splitters, position_col, shard=shard_ids, first_slot=first_slots
    )
    range_window = Window.partitionBy(f"{range_info_col}.range").orderBy(position_col)
    columns = {
        "shard": col(f"{range_info_col}.shard").cast("int"),
        "slot": col(f"{range_info_col}.first_slot")
        + row_number().over(range_window)
        - 1,
    }
    return (
        keyed_df.withColumn(range_info_col, range_info)
        .withColumns(columns)
        .drop(position_col, range_info_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _RangePartitions:
    """Range ``i`` holds the positions in the half-open interval ``[splitters[i - 1], splitters[i])``."""

    splitters: list[str]
    sizes: np.ndarray
    counts: np.ndarray


def _to_sortable_hex(number: str) -> str:
    """Return a SQL expression that encodes the long ``number`` as order-preserving hex."""
    return f"lpad(coalesce(hex(bigint({number}) ^ shiftleft(1L, 63)), ''), {_KEY_DIGITS}, '0')"


def _lookup_range(
    splitters: list[str], position_col: str, **per_range: np.ndarray
) -> Column:
    """Return a struct of each position's ``range`` index and that range's value in each given array."""
    bounds = np.array(splitters, dtype="S")
    field_names = ["range", *per_range]

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def find_range(positions: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            bounds, np.array(positions.to_pylist(), dtype="S"), "right"
        )
        values = [column[range_ids].astype(np.int64) for column in per_range.values()]
        return pa.StructArray.from_arrays([range_ids, *values], field_names)

    return find_range(position_col)


def _split_oversized_ranges(records: DataFrame, max_bytes: int) -> _RangePartitions:
    """Split ranges until each holds at most ``max_bytes`` bytes or a single record."""
    splitters, records_to_split = [], records
    for attempt in itertools.count():
        # The first pass splits on key boundaries. Only oversized ranges are split within a key.
        prefix_length = None if attempt else _KEY_DIGITS
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(records_to_split, max_bytes, attempt, prefix_length),
            }
        )
        ranges = _compute_range_stats(records, splitters)
        is_oversized = (ranges.sizes > max_bytes) & (ranges.counts > 1)
        if not is_oversized.any():
            return ranges
        records_to_split = records.where(
            _lookup_range(splitters, "position", flag=is_oversized)["flag"] == 1
        )


def _sample_splitters(
    records: DataFrame, max_bytes: int, seed: int, prefix_length: int | None
) -> list[str]:
    """Return splitters at quantiles of a size-weighted sample, spaced ``max_bytes / 3`` apart.

    A sampled record that is larger than this step gets a splitter on both sides.
    """
    bytes_per_sample = max_bytes / _SAMPLES_PER_RANGE
    step_bytes = max_bytes / 3
    uniform_expr = f"pmod(xxhash64(position, {seed}), {1 << 40}) / {1 << 40}"
    sample = (
        records.where(f"{uniform_expr} * double({bytes_per_sample}) < size")
        .toArrow()
        .sort_by("position")
    )
    positions = [
        position[:prefix_length] for position in sample["position"].to_pylist()
    ]
    weights = np.maximum(sample["size"].to_numpy(), bytes_per_sample)
    quantile_indices = np.flatnonzero(
        np.diff(np.cumsum(weights) // step_bytes, prepend=0)
    )
    large_record_upper_bounds = [
        positions[i] + _MAX_KEY_SENTINEL for i in np.flatnonzero(weights >= step_bytes)
    ]
    return [positions[i] for i in quantile_indices] + large_record_upper_bounds


def _compute_range_stats(records: DataFrame, splitters: list[str]) -> _RangePartitions:
    bucketed_df = records.select(
        _lookup_range(splitters, "position")["range"].alias("range"), "size"
    )
    totals = bucketed_df.groupBy("range").agg(F.sum("size"), count("*")).toArrow()
    sizes, counts = np.zeros((2, len(splitters) + 1), dtype=np.int64)
    range_ids, range_sizes, range_counts = (
        column.to_numpy() for column in totals.columns
    )
    sizes[range_ids], counts[range_ids] = range_sizes, range_counts
    return _RangePartitions(splitters, sizes, counts)


def _assign_ranges_to_shards(
    ranges: _RangePartitions, shards: int, boundary_tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's shard ID and the slot of its first record."""
    byte_offsets = lengths_to_offsets(ranges.sizes)
    row_offsets = lengths_to_offsets(ranges.counts)
    target_shard_bytes = byte_offsets[-1] / shards
    is_key_boundary = [
        len(splitter.rstrip(_MAX_KEY_SENTINEL)) == _KEY_DIGITS
        for splitter in ranges.splitters
    ]
    key_boundaries = np.flatnonzero([True, *is_key_boundary, True])
    target_offsets = target_shard_bytes * np.arange(1, shards)

    def find_nearest(candidates: np.ndarray) -> np.ndarray:
        midpoints = (byte_offsets[candidates[1:]] + byte_offsets[candidates[:-1]]) / 2
        return candidates[np.searchsorted(midpoints, target_offsets)]

    key_splits = find_nearest(key_boundaries)
    range_splits = find_nearest(np.arange(len(byte_offsets)))
    splits = np.where(
        np.abs(byte_offsets[key_splits] - target_offsets)
        <= boundary_tolerance * target_shard_bytes,
        key_splits,
        range_splits,
    )
    first_ranges = np.concatenate([[0], np.sort(splits)])
    shard_ids = np.searchsorted(first_ranges, np.arange(len(ranges.sizes)), "right") - 1
    return shard_ids, row_offsets[:-1] - row_offsets[first_ranges[shard_ids]]
