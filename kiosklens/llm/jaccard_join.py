"""Group near-duplicate documents by an exact Jaccard self-join on PartEnum signatures.

1. *Filter.* Only signatures are shuffled. A document that shares fewer than a quorum of them with
   the rest of the corpus cannot have a match, which eliminates most documents.
2. *Cluster.* The remaining distinct texts are clustered by shared signatures.
3. *Verify.* Each cluster is hash-partitioned into blocks of bounded size. A task compares sets that
   share signatures and are not yet connected, and returns a spanning forest instead of all pairs.
4. *Merge.* Large near-duplicate groups are connected by now, so their texts are not compared with
   each other again. Blocks are paired only where texts in different components share a signature.

No step introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, desc, expr, md5, unhex

from kiosklens.llm import arrays
from kiosklens.llm.components import connected_components
from kiosklens.llm.frames import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    TEXT_KEY,
    join_on_document_key,
    broadcast_object,
    materialize,
    unique_column_name,
)
from kiosklens.llm.partenum import BAND_MASK, PartEnum
from kiosklens.llm.signature_shards import (
    PACKED_SIGNATURES_SCHEMA,
    partition_signatures,
    find_shared_signatures,
)
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.runtime import get_parallelism

_ROW_HASH = "xxhash64(doc_id, text)"
_SIGNATURE_BATCH_BYTES = 8 << 20
# Sampling detects hot signatures that would skew a shard. It only affects load balancing.
_SAMPLE_RATE = 0.001
_MIN_SAMPLE_BYTES = 1 << 20
_MAX_COMMON = 1 << 18
# One in N texts is replicated to a second block to connect the blocks of a large group.
_CROSS_BLOCK_SAMPLE_INTERVAL = 16
_MIN_BLOCK_TEXTS = 4 * _CROSS_BLOCK_SAMPLE_INTERVAL


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Each document is a set of ``width``-word shingles, tokenised on ASCII whitespace with A-Z
    lowercased; a shorter text is one shingle. Two documents match when their Jaccard similarity is
    at least ``percent`` percent. A null or wordless text has no shingles and matches nothing.
    IDs only label components: a duplicate ID is not a match, and a component with only null IDs
    gets a null label. Duplicate rows match like any other copies. Empty input gives an empty
    result. A task verifies about one to two times ``block_bytes`` of text at a time, or less if
    other tasks would otherwise be idle; this setting does not affect the result.
    """
    scheme = PartEnum(width, percent)

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, scheme.shingle_sets(texts)), pa.int64())

    groups = _find_linked_documents(docs, scheme, block_bytes).select(
        *DOCUMENT_KEY, "component_id"
    )
    with_counts = docs.withColumn("n_shingles", count_shingles(expr(TEXT_BYTES)))
    return join_on_document_key(with_counts, groups).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = 4 << 20
) -> DataFrame:
    """Keep the row with the smallest ID in each ``group_near_duplicates`` component.

    Null IDs sort last and ties are broken by text hash. Among rows with the same ID and text, an
    arbitrary one is kept. Documents without words are singleton components and are all kept.
    """
    linked = _find_linked_documents(docs, PartEnum(width, percent), block_bytes)
    linked = materialize(linked.where("NOT is_first OR rows > 1"), "duplicates")
    unique_docs = join_on_document_key(docs, linked.select(*DOCUMENT_KEY), "left_anti")
    duplicate_keys = linked.where("is_first").select(*DOCUMENT_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "text_key")
    exact_duplicates = join_on_document_key(
        docs, duplicate_keys, "left_semi"
    ).withColumn(key_col, expr(TEXT_KEY))
    return unique_docs.union(
        exact_duplicates.dropDuplicates(["doc_id", key_col]).drop(key_col)
    )


def _find_linked_documents(
    docs: DataFrame, scheme: PartEnum, block_bytes: int
) -> DataFrame:
    """Return each candidate document's key with its ``rows``, ``component_id`` and ``is_first``."""
    candidates = docs.selectExpr(
        "doc_id",
        f"{TEXT_KEY} AS text_key",
        f"{_ROW_HASH} AS row_hash",
        f"{TEXT_BYTES} AS text",
    ).join(_find_candidate_rows(docs, scheme), "row_hash", "left_semi")
    candidates = materialize(
        candidates.withColumn("digest", unhex(md5("text"))), "candidates"
    )
    texts = candidates.select("digest", "text").distinct()
    texts = materialize(
        texts.selectExpr("*", "monotonically_increasing_id() AS node"), "distinct-texts"
    )

    components = _cluster_texts(texts.select("node", "text"), scheme, block_bytes)
    labels = texts.join(components, "node", "left")
    labels = labels.selectExpr("digest", "coalesce(component, node) AS component")
    members = aggregate(candidates, [*DOCUMENT_KEY, "digest"], "count(*) AS rows")
    members = skew_safe_join(members, labels, ["digest"], "inner")
    members = members.selectExpr(
        "*", "(isnull(doc_id) AS no_id, doc_id, digest) AS place"
    )
    members = materialize(members, "members")
    representatives = aggregate(members, ["component"], "min(place) AS first")
    return skew_safe_join(members, representatives, ["component"], "inner").selectExpr(
        *DOCUMENT_KEY,
        "rows",
        "first.doc_id AS component_id",
        "place = first AS is_first",
    )


def _find_candidate_rows(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the ``row_hash`` of each document that shares a quorum of signatures with other rows.

    Signatures are packed for the shuffle and partitioned by value, about a million per shard.
    """
    total_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 1
    num_shards = 1 + total_bytes * (101 - scheme.percent) // (
        scheme.percent * 2_000_000
    )
    quorums = np.array([scheme.quorum(band) for band in range(BAND_MASK - 8)])
    texts = docs.selectExpr(f"{_ROW_HASH} AS node", f"{TEXT_BYTES} AS text")
    sample = texts.sample(
        min(1.0, max(_SAMPLE_RATE, _MIN_SAMPLE_BYTES / total_bytes)), seed=0
    )
    common_signatures = broadcast_object(
        docs.sparkSession, _find_common_signatures(sample, scheme)
    )

    def generate_packed_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for signatures, row_hashes in _iter_signature_batches(batches, scheme):
            yield from partition_signatures(
                signatures, row_hashes, common_signatures.value, num_shards
            )

    def find_shared_entries(shard: pa.Table) -> pa.Table:
        row_hashes, bands = find_shared_signatures(shard)
        return pa.table(
            {"row_hash": row_hashes, "band": bands, "quorum": quorums[bands]}
        )

    shards = texts.mapInArrow(
        generate_packed_signatures, PACKED_SIGNATURES_SCHEMA
    ).groupBy("shard")
    shared = shards.applyInArrow(
        find_shared_entries, "row_hash long, band long, quorum long"
    )
    return (
        shared.groupBy(*shared.columns)
        .count()
        .where("count >= quorum")
        .select("row_hash")
    )


def _find_common_signatures(texts: DataFrame, scheme: PartEnum) -> pa.Array:
    """Return up to 2 MB of the most frequent signatures that occur in at least four ``texts``."""
    counts = (
        _compute_signatures(texts, scheme)
        .groupBy("signature")
        .count()
        .where("count >= 4")
    )
    most_common = counts.orderBy(desc("count")).limit(_MAX_COMMON).select("signature")
    return most_common.toArrow()["signature"].combine_chunks()


def _compute_signatures(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return one ``(signature, node)`` row per signature of each text."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for signatures, nodes in _iter_signature_batches(batches, scheme):
            yield pa.record_batch({"signature": signatures, "node": nodes})

    return texts.mapInArrow(generate_signatures, "signature long, node long")


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of signatures and ``node`` IDs for each slice of the input batches."""
    for batch in batches:
        for batch_slice in arrays.iter_text_batch_slices(
            batch["text"], _SIGNATURE_BATCH_BYTES
        ):
            shingle_sets = scheme.shingle_sets(batch["text"][batch_slice])
            signatures, counts = _concat_with_lengths(
                [scheme.signatures(s) for s in shingle_sets]
            )
            yield signatures, np.repeat(batch["node"][batch_slice].to_numpy(), counts)


def _concat_with_lengths(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(parts), np.fromiter(map(len, parts), np.int64)


def _cluster_texts(texts: DataFrame, scheme: PartEnum, block_bytes: int) -> DataFrame:
    """Return the ``component`` of each ``node`` whose text has a near duplicate."""
    signatures = materialize(_compute_signatures(texts, scheme), "signatures")
    min_nodes = aggregate(
        signatures, ["signature"], "min(node) AS a", "count(*) AS n"
    ).where("n > 1")
    star_edges = skew_safe_join(
        signatures, min_nodes, ["signature"], "inner"
    ).selectExpr("a", "node AS b")
    clustered = texts.join(connected_components(star_edges), "node")
    clustered = clustered.selectExpr(
        "node", "length(text) AS size", "component AS pool"
    )
    clustered = materialize(clustered, "clusters")
    parallelism = get_parallelism(texts.sparkSession)
    block_assignments = _assign_blocks(
        clustered, _block_count_expr(block_bytes, clustered.count() // parallelism)
    )

    tile_assignments = block_assignments.selectExpr(
        "node", "explode(array_distinct(array(block, visited))) AS tile"
    )
    edges = _verify_candidates(tile_assignments, texts, scheme)
    components = connected_components(edges)
    multi_block_nodes = block_assignments.where("blocks > 1")
    if not (multi_block_count := multi_block_nodes.count()):
        return components
    # Blocks are now compared pairwise, so fewer are needed to keep all tasks busy.
    num_blocks_expr = _block_count_expr(
        block_bytes, multi_block_count // math.isqrt(2 * parallelism)
    )
    pooled = _pool_by_component(multi_block_nodes, components, num_blocks_expr)
    regrouped = _assign_blocks(materialize(pooled, "pools"), num_blocks_expr)
    tile_assignments = materialize(
        _assign_candidate_tiles(
            _build_signature_buckets(regrouped.join(texts, "node"), scheme)
        ),
        "meetings",
    )
    if tile_assignments.isEmpty():
        return components
    return connected_components(
        edges.union(_verify_candidates(tile_assignments, texts, scheme))
    )


def _block_count_expr(block_bytes: int, texts_per_task: int) -> str:
    """Build SQL for a group's block count, sizing blocks by ``block_bytes`` or texts per task."""
    texts_per_block = max(texts_per_task, _MIN_BLOCK_TEXTS)
    return f"greatest(ceil(sum(size) / {block_bytes}), count(*) div {texts_per_block})"


def _assign_blocks(nodes: DataFrame, num_blocks_expr: str) -> DataFrame:
    """Add each node's ``block``, replica block (``visited``) and pool block count (``blocks``)."""
    block_counts = aggregate(nodes, ["pool"], f"{num_blocks_expr} AS blocks")

    def block_expr(salt: int) -> str:
        return f"xxhash64(pool, pmod(xxhash64(node, {salt}), blocks))"

    replica_expr = f"if(pmod(xxhash64(node), {_CROSS_BLOCK_SAMPLE_INTERVAL}) = 0, {block_expr(1)}, {block_expr(0)})"
    joined = skew_safe_join(nodes, block_counts, ["pool"], "inner")
    return materialize(
        joined.selectExpr(
            "*", f"{block_expr(0)} AS block", f"{replica_expr} AS visited"
        ),
        "blocks",
    )


def _pool_by_component(
    nodes: DataFrame, components: DataFrame, num_blocks_expr: str
) -> DataFrame:
    """Isolate each large ``component`` in its own pool, so the remaining texts need few blocks."""
    nodes = nodes.join(components, "node", "left")
    nodes = nodes.selectExpr(
        "node", "size", "pool", "coalesce(component, node) AS component"
    )
    size_flags = aggregate(nodes, ["component"], f"{num_blocks_expr} > 1 AS is_large")
    return skew_safe_join(nodes, size_flags, ["component"], "inner").selectExpr(
        "node",
        "size",
        "component",
        "xxhash64(pool, if(is_large, component, NULL)) AS pool",
    )


def _build_signature_buckets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Build an inverted index from ``(signature, block, component)`` to ``nodes``."""

    def index_block(block: pa.Table) -> pa.Table:
        shingle_sets = scheme.shingle_sets(block["text"].combine_chunks())
        signatures, counts = _concat_with_lengths(
            [scheme.signatures(s) for s in shingle_sets]
        )
        node_rows = block.drop_columns("text").take(
            np.repeat(np.arange(len(block)), counts)
        )
        entries = node_rows.append_column("signature", pa.array(signatures))
        buckets = entries.group_by(
            ["signature", "block", "component"], use_threads=False
        )
        return buckets.aggregate([("node", "list")]).rename_columns(
            {"node_list": "nodes"}
        )

    blocks = texts.select("node", "block", "component", "text").groupBy("block")
    bucket_schema = "signature long, block long, component long, nodes array<long>"
    return materialize(blocks.applyInArrow(index_block, bucket_schema), "buckets")


def _assign_candidate_tiles(buckets: DataFrame) -> DataFrame:
    """Assign each ``node`` to every ``tile`` (block pair) containing its remaining candidates.

    If two nodes in a bucket are in different components, at least one is outside the bucket's
    largest component. Only blocks with such a node are paired with the bucket's blocks, including
    themselves.
    """
    component_sizes = aggregate(
        buckets, ["signature", "component"], "sum(size(nodes)) AS size"
    )
    largest_components = aggregate(
        component_sizes, ["signature"], "max(struct(size, component)).component AS main"
    )
    signature_blocks = aggregate(
        buckets,
        ["signature", "block"],
        "min(component) AS low",
        "max(component) AS high",
    ).selectExpr("signature", "block", "if(low = high, low, NULL) AS only")
    unresolved_blocks = skew_safe_join(
        signature_blocks, largest_components, ["signature"], "inner"
    ).where("NOT only <=> main")
    other_blocks = signature_blocks.toDF("signature", "other", "other_only")
    block_pairs = skew_safe_join(
        unresolved_blocks, other_blocks, ["signature"], "inner"
    )
    tile_blocks = block_pairs.where("coalesce(only != other_only, true)").selectExpr(
        "signature",
        "xxhash64(least(block, other), greatest(block, other)) AS tile",
        "explode(array(block, other)) AS side",
    )
    tile_blocks = tile_blocks.withColumnRenamed("side", "block").distinct()
    tile_buckets = skew_safe_join(buckets, tile_blocks, ["signature", "block"], "inner")
    tile_nodes = aggregate(
        tile_buckets, ["tile", "block"], "flatten(collect_set(nodes)) AS nodes"
    )
    return tile_nodes.selectExpr("explode(array_distinct(nodes)) AS node", "tile")


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all similar texts within each tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = _find_local_components(
            list(scheme.shingle_sets(tile["text"].combine_chunks())), scheme
        )
        return pa.table({"a": nodes[roots], "b": nodes})

    tiles = tile_assignments.join(texts, "node").groupBy("tile")
    return materialize(
        tiles.applyInArrow(build_spanning_forest, "a long, b long"), "links"
    )


def _find_local_components(
    shingle_sets: list[np.ndarray], scheme: PartEnum
) -> np.ndarray:
    """Return the smallest index in each shingle set's connected component.

    A set is compared only with unvisited sets that share a quorum of its signatures.
    """
    shingles, sizes = _concat_with_lengths(shingle_sets)
    shingles = pa.array(shingles).dictionary_encode().indices.to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    in_probe = np.zeros(len(shingles), dtype=bool)
    signatures = [scheme.signatures(s) for s in shingle_sets]
    index, counts = _concat_with_lengths(signatures)
    order = np.argsort(index)
    index, set_ids = (
        index[order],
        np.repeat(np.arange(len(shingle_sets)), counts)[order],
    )

    def find_matches(probe_id: int) -> np.ndarray:
        low, high = (
            np.searchsorted(index, signatures[probe_id], side)
            for side in ("left", "right")
        )
        candidates = set_ids[arrays.concat_ranges(low, high - low)]
        candidates, shared_counts = np.unique(
            candidates[roots[candidates] < 0], return_counts=True
        )
        candidates = candidates[
            shared_counts >= scheme.quorum(int(sizes[probe_id]).bit_length())
        ]
        probe_shingles = shingles[offsets[probe_id] : offsets[probe_id + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[
            shingles[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlaps = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[scheme.similar(overlaps, sizes[candidates], sizes[probe_id])]

    roots = np.full(len(shingle_sets), -1)
    stale_count = 0
    for root in range(len(shingle_sets)):
        if roots[root] < 0:
            roots[root], frontier = root, [root]
            while frontier:
                matches = find_matches(frontier.pop())
                roots[matches] = root
                frontier += matches.tolist()
                stale_count += counts[matches].sum()
                # Compact the index: visited sets are no longer candidates and slow down lookups.
                if 2 * stale_count > len(index):
                    unvisited = roots[set_ids] < 0
                    index, set_ids, stale_count = (
                        index[unvisited],
                        set_ids[unvisited],
                        0,
                    )
    return roots
