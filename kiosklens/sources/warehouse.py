"""The warehouse: paid sessions under the declared 21-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosklens import schemas
from kiosklens.schemas import TIMESTAMP, LONG
from kiosklens.sources.batch_tables import BatchTable

# Lineage metadata stored with each row. Each loader populates the columns it has values for.
_LINEAGE_SCHEMA = schemas.build_struct(
    written_at=TIMESTAMP,
    line_id=LONG,
    file_id=LONG,
    pull_id=LONG,
    snapshot_id=LONG,
    times_loaded=LONG,
)
_LINEAGE_DEFAULTS = {"written_at": "current_timestamp()", "times_loaded": "1"}


class Warehouse(BatchTable):
    """A table that all loaders can share. Loads are append-only, so a rerun duplicates rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schemas.build_struct(_LINEAGE_SCHEMA, schemas.WAREHOUSE_ROW)
        )

    def load(self, df: DataFrame) -> int:
        """Append ``df``, which must have all 21 columns, and return the batch ID."""
        return self.append(_with_lineage_columns(df))

    def load_once(self, df: DataFrame, token: str) -> None:
        """Load ``df`` idempotently: repeated calls with the same ``token`` append nothing."""
        self.append_once(_with_lineage_columns(df), token)

    def sessions(self, *lineage_cols: str) -> DataFrame:
        """Return all rows with ``lineage_cols`` followed by the 21 warehouse columns."""
        return self.read().selectExpr(*lineage_cols, *schemas.WAREHOUSE_ROW.names)


def _with_lineage_columns(df: DataFrame) -> DataFrame:
    missing_cols = [name for name in _LINEAGE_SCHEMA.names if name not in df.columns]
    default_exprs = [
        f"{_LINEAGE_DEFAULTS.get(name, 'NULL')} AS {name}" for name in missing_cols
    ]
    return df.selectExpr("*", *default_exprs)
