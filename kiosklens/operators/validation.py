"""Row-level data quality checks for feed records that would be silently excluded from metrics."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from kiosklens.functions.text import CODE_LENGTH, literal
from kiosklens.functions.times import parse_timestamp
from kiosklens.operators.feeds import END_TEXT, START_TEXT, UPLOAD_TEXT
from kiosklens.operators.sessions import IS_COMPLETED

_START_TIMESTAMP = parse_timestamp(START_TEXT)
_END_TIMESTAMP = parse_timestamp(END_TEXT)

# Each check maps a failure reason to a SQL predicate that is true for invalid rows.
_PAID_SESSION_CHECKS = {
    "no_section": "progress IS NULL OR options IS NULL OR result IS NULL",
    "bad_code": f"length(id) IS DISTINCT FROM {CODE_LENGTH}",
    "bad_start": f"{_START_TIMESTAMP} IS NULL",
    "bad_end": f"{_END_TIMESTAMP} IS NULL",
    "negative_duration": f"{_END_TIMESTAMP} < {_START_TIMESTAMP}",
    "no_amount": "payment.amount IS NULL",
}
SESSION_CHECKS = {
    "no_payment": "payment IS NULL",
    **{
        reason: f"{IS_COMPLETED} AND ({predicate})"
        for reason, predicate in _PAID_SESSION_CHECKS.items()
    },
}
IMAGE_CHECKS = {
    "no_public_id": "public_id IS NULL",
    "short_public_id": f"length(public_id) < {CODE_LENGTH}",
    "no_bytes": "bytes IS NULL",
    "no_pixels": "pixels IS NULL",
    "bad_created_at": f"{parse_timestamp(UPLOAD_TEXT)} IS NULL",
}


class ValidationResult(NamedTuple):
    """Valid rows, unchanged, and invalid rows with an array of failure ``reasons``."""

    clean: DataFrame
    failing: DataFrame


def apply_checks(df: DataFrame, checks: Mapping[str, str]) -> ValidationResult:
    """Split ``df`` into valid and invalid rows by independent ``checks``. Null predicates pass."""
    is_invalid = (
        f"({' OR '.join(f'({predicate})' for predicate in checks.values())}) IS TRUE"
    )
    reasons_sql = ", ".join(
        f"IF({predicate}, {literal(reason)}, NULL)"
        for reason, predicate in checks.items()
    )
    invalid_df = df.where(is_invalid).selectExpr(
        "*", f"array_compact(array({reasons_sql})) AS reasons"
    )
    return ValidationResult(df.where(f"NOT {is_invalid}"), invalid_df)
