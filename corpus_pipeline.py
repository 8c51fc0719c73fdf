"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``,
``labels`` and ``benchmark`` Parquet tables, and processes the previous stage's full output. All but
the last preserve the columns of ``docs``, including extra ones. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from kiosklens.llm import queries
from kiosklens.llm.decontamination import find_contamination
from kiosklens.llm.frames import materialize
from kiosklens.llm.jaccard_join import drop_near_duplicates
from kiosklens.llm.line_dedup import remove_repeated_lines
from kiosklens.llm.packing import pack_documents
from kiosklens.llm.quality import score_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. Null text is scored as an empty string."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    scored = score_quality(
        _wrap_documents(docs), queries.train_excluding_holdout(docs, labels)
    )
    return scored.where("predicted = 1").select("document.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed when lines are removed. Documents with null or empty input text are kept.
    """
    # Clear the nested text to avoid shuffling it, since it is replaced below.
    wrapped = _wrap_documents(docs).withColumn(
        "document", col("document").withField("text", lit(""))
    )
    deduplicated = remove_repeated_lines(wrapped, min_chars=50)
    deduplicated = deduplicated.where(r"n_removed_lines = 0 OR clean_text RLIKE r'\S'")
    document = col("document").withField("text", col("clean_text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length_expr = f"if(n_removed_lines = 0, document.n_chars, cast(length(clean_text) AS {n_chars_type}))"
        document = document.withField("n_chars", expr(length_expr))
    return deduplicated.select(document.alias("document")).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard threshold 0.8 on five-word shingles).

    Identical rows also count as duplicates. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    The whole document is dropped because nearby text often leaks the answer. Null texts are kept.
    """
    contamination = find_contamination(
        _wrap_documents(docs), queries.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination.where("n_hit = 0").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4096-token sequence.

    Every row is packed. Null or empty text produces only the end-of-document token.
    """
    tokenizer_file = queries.default_tokenizer_file()
    return pack_documents(
        docs, tokenizer_file, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the full row in ``document`` to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
