"""Corpus operators with their production settings, exposed as ``query(spark, tables)`` functions.

``tables`` is a directory of Parquet tables: ``documents``, ``labels``, ``benchmark`` and
``embeddings``. Each query processes full tables and untruncated texts. Queries expressible in plain
SQL have a DuckDB reference implementation named ``<QUERY>_SQL``, which the tests compare against.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from kiosklens.llm.additive_model import AdditiveModel
from kiosklens.llm.decontamination import find_contamination
from kiosklens.llm.frames import TEXT_BYTES
from kiosklens.llm.jaccard_join import group_near_duplicates
from kiosklens.llm.license_scan import scan_licenses
from kiosklens.llm.line_dedup import remove_repeated_lines
from kiosklens.llm.neighbours import find_nearest_neighbours
from kiosklens.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from kiosklens.llm.quality import score_quality, train_quality_model
from kiosklens.llm.secret_scan import PATTERNS, find_secrets
from kiosklens.llm.sharding import assign_shards
from kiosklens.llm.spans import total_span_length
from kiosklens.llm.substring_dedup import remove_repeated_substrings

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2

# Hold out 25% of the ids from training to evaluate accuracy.
_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the table at ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path to the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def train_excluding_holdout(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality model on the labels outside the holdout set."""
    return train_quality_model(docs, labels.where(f"NOT {_HOLDOUT_CONDITION}"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove long or frequent runs of previously seen lines from each document."""
    return remove_repeated_lines(_read_texts(spark, tables), min_chars=50).selectExpr(
        "doc_id", "clean_text AS text", "n_lines", "n_removed_lines", "removed_runs"
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards, balanced by byte size."""
    return assign_shards(_read_texts(spark, tables), shards=16).selectExpr(
        "doc_id",
        "size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality and flag whether it is in the holdout set."""
    docs = _read_texts(spark, tables)
    model = train_excluding_holdout(docs, read_corpus_table(spark, tables, "labels"))
    scored = score_quality(docs, model, threshold=0.7)
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Scan each document for secrets; return all spans, plus counts and a digest of pattern matches."""

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_matches = format_spans("filter(secrets, s -> s.kind != 'random')")
    return find_secrets(_read_texts(spark, tables)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({pattern_matches}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document statistics from removing repeated substrings of at least 400 bytes."""
    return remove_repeated_substrings(
        _read_texts(spark, tables), window=400
    ).selectExpr(
        "doc_id",
        f"bigint(length({TEXT_BYTES})) AS n_bytes",
        f"{total_span_length('removed_spans')} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram overlap with a benchmark item."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return find_contamination(
        _read_texts(spark, tables), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item, n,
            unnest(list_transform(range(len(words) - n + 1), lambda i: words[i + 1:i + n])) phrase
        FROM items WHERE n > 0
    ),
    phrases AS (
        SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
            unnest(list_transform(range(len(words) - n + 1), lambda i: words[i + 1:i + n])) phrase
        FROM docs, (SELECT DISTINCT n FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (
            SELECT doc_id, item, unnest(range(start, start + n)) AS word
            FROM phrases JOIN windows USING (phrase)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    grouped = group_near_duplicates(_read_texts(spark, tables), width=3, percent=90)
    return grouped.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one with an id divisible by 50."""
    embeddings = read_corpus_table(spark, tables, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def packed_pieces(
    spark: SparkSession, tables: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's sequence id and offset."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = tokenize_and_split(
        _read_texts(spark, tables), tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    piece_checksums = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return assign_pieces_to_sequences(piece_checksums, SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licences detected in each document and the sentences that declare them."""
    scanned = scan_licenses(_read_texts(spark, tables))
    return scanned.select(
        "doc_id", "license", "license_family", "licenses", "license_sentences"
    )


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents").select("doc_id", "text")
