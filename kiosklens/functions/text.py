"""SQL helpers for quoting, image names, progress maps and report formatting."""

from __future__ import annotations

CODE_LENGTH = 6


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(column: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def session_key(image_name: str, length: int = CODE_LENGTH) -> str:
    """Extract the prefix of ``image_name``, normally the code of the session that created it."""
    return f"substring({image_name}, 1, {length})"


def urls_to_json(urls: str) -> str:
    """Serialise an array of URLs to a JSON string, the format stored in the warehouse."""
    return f"to_json({urls})"


def drop_error_keys(progress_map: str) -> str:
    """Drop map entries whose key contains ``error`` (case-sensitive)."""
    return f"map_filter({progress_map}, (name, _) -> NOT contains(name, 'error'))"


def format_measure(
    value: str,
    *,
    grouping: bool = True,
    null_text: str = "N/A",
    prefix: str = "",
    suffix: str = "",
) -> str:
    """Format ``value`` to two decimal places, between ``prefix`` and ``suffix``.

    Uses half-even rounding. Nulls are rendered as ``null_text``.
    """
    formatted = f"format_number({value}, 2)"
    if not grouping:
        formatted = f"replace({formatted}, ',', '')"
    return f"coalesce({literal(prefix)} || {formatted} || {literal(suffix)}, {literal(null_text)})"
