"""Run one corpus query over a folder of tables and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kiosklens.llm import queries
from kiosklens.runtime import build_session

_QUERIES = (
    queries.deduplicated_lines,
    queries.document_shards,
    queries.quality_scores,
    queries.secret_findings,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.document_licenses,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="kiosklens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--tables", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
