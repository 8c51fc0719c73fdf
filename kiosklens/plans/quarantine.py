"""Quarantine invalid input with its failure reasons, so that it can be inspected and replayed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from kiosklens import schemas
from kiosklens.operators.validation import ValidationResult, apply_checks
from kiosklens.runtime import cached, run_concurrently
from kiosklens.sources.responses import parse_responses, get_invalid_responses
from kiosklens.sources.tables import write_sparse_table, write_table


def validate_feed(
    df: DataFrame, checks: Mapping[str, str], output: str
) -> ValidationResult:
    """Write the rows that pass all ``checks`` to ``clean`` and the others to ``quarantine``."""
    result = apply_checks(df, checks)
    written_tables = run_concurrently(
        df.sparkSession,
        partial(write_table, result.clean, f"{output}/clean"),
        partial(write_sparse_table, result.failing, f"{output}/quarantine"),
    )
    return ValidationResult(*written_tables)


def quarantine_responses(
    responses: DataFrame, pages: DataFrame, path: str
) -> DataFrame:
    """Write and return the invalid responses from both services, including their bodies."""
    with (
        cached(
            parse_responses(responses, schemas.SESSION_BODY, read=False)
        ) as checked_responses,
        cached(parse_responses(pages, schemas.PAGE_BODY, read=False)) as checked_pages,
    ):
        invalid_responses = get_invalid_responses(
            checked_responses, "sessions", ["pull_id"]
        )
        invalid_pages = get_invalid_responses(
            checked_pages, "images", ["pull_id", "request_cursor"]
        )
        return write_sparse_table(invalid_responses.union(invalid_pages), path)
