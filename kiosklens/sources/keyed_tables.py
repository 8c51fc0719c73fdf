"""Batch tables for keyed state, where the cost of a batch scales with the rows it changes.

Files are sorted by a hash bucket of the key and written in small Parquet pages. A lookup filters on
the buckets of its keys, and Parquet's page index lets the scan skip all other pages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegerType, StructType

from kiosklens import schemas
from kiosklens.operators.relational import get_latest_records, skew_safe_join
from kiosklens.sources.batch_tables import BatchTable

COMPACTION_THRESHOLD = 16

_NUM_BUCKETS = 4096
_PAGE_ROWS = 256
# Broadcasting this many key hashes takes a few megabytes, regardless of key length.
_MAX_BROADCAST_KEYS = 1 << 17


class BucketedTable(BatchTable):
    """An append-only table that supports lookups by ``keys`` without a full scan.

    Disable ``rebalance`` if a join or aggregation has already distributed the rows evenly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        rebalance: bool = True,
    ) -> None:
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._rebalance = rebalance
        self._hash = f"xxhash64({', '.join(keys)})"
        self._bucket = f"int(pmod({self._hash}, {_NUM_BUCKETS}))"

    def buckets_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, which should be cheap to evaluate.

        Rows with other keys are pruned as far as possible without a shuffle.
        """
        parts = self._live(before)
        df = self._scan(parts, schemas.build_struct(self.schema, _bucket=IntegerType()))
        if parts:
            buckets, key_count = keys_df.selectExpr(
                f"collect_set({self._bucket})", "count(*)"
            ).first()
            if len(buckets) < _NUM_BUCKETS // 4:
                df = df.where(f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
            elif key_count <= _MAX_BROADCAST_KEYS:
                hashes_df = broadcast(keys_df.selectExpr(f"{self._hash} AS _wanted"))
                df = df.join(hashes_df, expr(f"{self._hash} = _wanted"), "left_semi")
        return df.drop("_bucket")

    def rows_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return only the rows whose keys appear in ``keys_df``."""
        distinct_keys_df = keys_df.select(self.keys).distinct()
        return skew_safe_join(
            self.buckets_of(keys_df, before), distinct_keys_df, self.keys, "left_semi"
        )

    def base_and_rest(self) -> tuple[DataFrame, DataFrame]:
        """Split the table into the rows in its oldest folder and the rows in all later folders."""
        parts = self._live()
        return self._scan(parts[:1]), self._scan(parts[1:])

    def compact(
        self, batch_id: int, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Run tiered compaction when due, applying ``merge_fn`` to the compacted rows.

        By default, every 16th batch compacts the last 16, every 256th the last 256, and so on.
        This keeps the folder count low and rewrites a row only once per power of ``compact_after``.
        """
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.compact_after) == 0:
            num_batches *= self.compact_after
        if num_batches > 1 and batch_id + 1 == self.next_batch():
            first_batch_id = batch_id + 1 - num_batches
            self.replace(
                merge_fn(self.read(since=first_batch_id)), batch_id, first_batch_id
            )

    def _write(self, df: DataFrame, path: str) -> None:
        bucketed_df = df.selectExpr("*", f"{self._bucket} AS _bucket")
        if self._rebalance:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
        options = {"compression": "zstd", "parquet.page.row.count.limit": _PAGE_ROWS}
        bucketed_df.sortWithinPartitions("_bucket").write.options(**options).parquet(
            path
        )


class KeyedTable:
    """A merge-on-read table with one current row per ``keys``. Batches store only changed rows.

    Reads return the latest version of each key. Lookups use the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *keys: str,
        compact_after: int = COMPACTION_THRESHOLD,
        rebalance: bool = True,
    ) -> None:
        self.keys = list(keys)
        versioned_schema = schemas.build_struct(
            schema, _batch=schemas.LONG, _deleted=schemas.BOOLEAN
        )
        self.versions = BucketedTable(
            spark, path, versioned_schema, keys[:1], compact_after, rebalance
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return self.versions.next_batch()

    def merge(
        self, changes_df: DataFrame, batch_id: int, delete_where: str = "false"
    ) -> None:
        """Upsert one row per key, or delete the key if its row matches ``delete_where``."""
        metadata_exprs = (
            f"{batch_id} AS _batch",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        self.versions.append(changes_df.selectExpr("*", *metadata_exprs), batch_id)
        self.versions.compact(batch_id, self._newest)

    def read(self) -> DataFrame:
        """Return the current rows. The oldest folder holds most data and needs no aggregation."""
        base_df, changes_df = self.versions.base_and_rest()
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return _drop_tombstones(unchanged_df.unionByName(self._newest(changes_df)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the first key column."""
        return _drop_tombstones(self._newest(self.versions.rows_of(keys_df)))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_records(versions_df, self.keys, "_batch")


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.where("NOT _deleted").drop("_batch", "_deleted")
