"""Load JSON Lines files into the warehouse and deduplicate rows from repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.operators.relational import aggregate, skew_safe_join
from kiosklens.runtime import cached
from kiosklens.sources.json_bodies import parse_json_column
from kiosklens.sources.tables import write_sparse_table, write_table
from kiosklens.sources.warehouse import Warehouse


def parse_lines(lines: DataFrame, *, read: bool = True) -> DataFrame:
    """Parse each non-blank line into a warehouse row (``content``) or an error (``fault``)."""
    non_blank_lines = lines.where(r"line_text RLIKE r'(?U)\S'")
    return parse_json_column(
        non_blank_lines,
        "line_text",
        schemas.WAREHOUSE_ROW,
        allow_unknown_fields=False,
        read=read,
    )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write and return the invalid lines with their ``reason``, text and file's line count."""
    invalid_lines = parse_lines(lines, read=False).where("fault IS NOT NULL")
    line_counts = aggregate(lines, ["file_id"], "count(*) AS file_lines")
    rejects = skew_safe_join(
        invalid_lines, line_counts, ["file_id"], "inner"
    ).selectExpr("line_id", "file_id", "fault AS reason", "file_lines", "line_text")
    return write_sparse_table(rejects, path)


def load_files(lines: DataFrame, warehouse_path: str, output: str) -> DataFrame:
    """Append every file with no invalid lines and return the full warehouse.

    Other files are rejected entirely and listed in ``refused_files`` under ``output``.
    """
    warehouse = Warehouse(lines.sparkSession, warehouse_path)
    with cached(parse_lines(lines)) as parsed:
        file_errors = aggregate(
            parsed.where("fault IS NOT NULL"),
            ["file_id"],
            "count(*) AS bad_lines",
            "min(line_id) AS first_bad_line",
            "min_by(fault, line_id) AS first_reason",
        )
        rejected_files = write_table(file_errors, f"{output}/refused_files")
        records = parsed.selectExpr("line_id", "file_id", "written_at", "content.*")
        warehouse.load(
            skew_safe_join(records, rejected_files, ["file_id"], "left_anti")
        )
    return warehouse.sessions("line_id", "file_id")


def deduplicate_warehouse(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Keep the most recently written row for each ``id`` and return the rewritten warehouse.

    ``times_loaded`` is summed across duplicates. Rows with a null ``id`` are all kept. The
    warehouse contents are replaced atomically.
    """
    warehouse = Warehouse(spark, warehouse_path)
    records = warehouse.read()
    # Structs compare field by field, so max() orders by written_at, then line_id.
    struct_fields = ", ".join(
        name for name in records.columns if name not in ("id", "times_loaded")
    )
    deduplicated = aggregate(
        records.where("id IS NOT NULL"),
        ["id"],
        f"max(struct({struct_fields})) AS last_written",
        "sum(times_loaded) AS times_loaded",
    ).selectExpr("id", "last_written.*", "times_loaded")
    warehouse.replace(deduplicated.unionByName(records.where("id IS NULL")))
    return warehouse.read()
