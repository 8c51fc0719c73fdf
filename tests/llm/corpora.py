"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kiosklens.runtime import run_concurrently

Document = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "size shard slot position place score predicted key _key text_key fact_id fact_key hits wanted"
    " record copies rows line lines spans kept clean_text removed_runs removed_spans component_id"
    " n_shingles n_hit license licenses sentence document start end s e i _data _spans _text a.b"
).split()


def make_random_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_documents() -> list[Document]:
    """Build documents that cover the edge cases.

    Includes null, empty, blank and very long texts; null, duplicate and extreme ids; and
    duplicate rows.
    """
    duplicate_text = make_random_text("twice", 150)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n "),
        (None, make_random_text("no id", 120)),
        (None, None),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, make_random_text("one id", 100)),
        (9005, make_random_text("same id", 100)),
        (-(2**63), "Größe 😀 naïve \x00 İstanbul é"),
        (
            2**63 - 1,
            "\n".join(make_random_text(("long", line), 50) for line in range(1500)),
        ),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], clashing: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, adding ``CLASHING_COLUMNS`` by default."""
    rows = list(rows)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([None] * len(rows), pa.string()),
    }
    for name in CLASHING_COLUMNS if clashing else ():
        arrays[name] = pa.array(["untouched"] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def read_sample_documents(tables_dir: str) -> list[Document]:
    """Read ``(doc_id, text)`` pairs from the ``documents`` table in ``tables_dir``."""
    table = pq.read_table(f"{tables_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_results(
    spark: SparkSession, **jobs: Callable[[], DataFrame]
) -> dict[str, list[dict]]:
    """Collect each job's rows, keyed by job name. Jobs run concurrently as the inputs are tiny."""
    actions = [lambda job=job: job().toArrow().to_pylist() for job in jobs.values()]
    return dict(zip(jobs, run_concurrently(spark, *actions)))


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert ``rows`` to sorted tuples, for comparing results with nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)


def columns(rows: Iterable[dict], *names: str) -> list[tuple]:
    """Select the named columns and return the rows as sorted tuples."""
    return to_sorted_tuples([row[name] for name in names] for row in rows)


def assert_other_columns_untouched(rows: list[dict], *output_columns: str) -> None:
    """Assert that all ``CLASHING_COLUMNS`` except ``output_columns`` pass through unchanged."""
    assert rows
    for name in set(CLASHING_COLUMNS) - set(output_columns):
        assert {row[name] for row in rows} == {"untouched"}, name


def mask_to_spans(mask: Sequence[bool]) -> list[dict]:
    """Convert each run of true values in ``mask`` to a half-open span."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *mask], [*mask, False])) if a != b
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
