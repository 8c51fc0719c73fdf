"""Incrementally apply corrections, refunds and late-arriving images to a current-state warehouse.

A batch reads and writes only the keys it changes. A record is applied only if it is newer than the
stored one, so batches may overlap, be replayed or arrive out of order. Each stage consumes all
upstream changes committed since its own last batch, so an interrupted run loses no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kiosklens import schemas
from kiosklens.functions.measures import total
from kiosklens.operators.prefix_join import PREFIX, join_image_stats
from kiosklens.operators.relational import aggregate
from kiosklens.operators.sessions import IS_COMPLETED, flatten_sessions
from kiosklens.runtime import cached, run_concurrently
from kiosklens.schemas import BOOLEAN, TIMESTAMP, STRING, LONG
from kiosklens.sources.keyed_tables import BucketedTable, KeyedTable

_ASSET_SCHEMA = schemas.build_struct(
    asset_id=STRING, session_id=STRING, bytes=LONG, pixels=LONG, fetched_at=TIMESTAMP
)
_DOCUMENT_SCHEMA = schemas.build_struct(
    schemas.FLAT_SESSION, completed=BOOLEAN, fetched_at=TIMESTAMP
)
_CODE_INDEX_SCHEMA = schemas.build_struct(session_id=STRING, id=STRING)

# Each asset's contribution to the running totals for its prefix.
_CONTRIBUTION_EXPRS = {
    "total_images": "1",
    "total_bytes": "bytes",
    "with_bytes": "int(bytes IS NOT NULL)",
    "total_pixels": "pixels",
    "with_pixels": "int(pixels IS NOT NULL)",
}
_PREFIX_TOTALS_SCHEMA = schemas.build_struct(
    session_id=STRING, **dict.fromkeys(_CONTRIBUTION_EXPRS, LONG)
)


class LatestRecords(KeyedTable):
    """Table of the latest record per key by ``fetched_at``, regardless of arrival order.

    Each row's ``replaced`` struct holds the previous version's values for ``preimage_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        record_schema: StructType,
        key: str,
        preimage_columns: Sequence[str],
    ) -> None:
        preimage_schema = StructType([record_schema[name] for name in preimage_columns])
        table_schema = schemas.build_struct(record_schema, replaced=preimage_schema)
        super().__init__(spark, path, table_schema, key, rebalance=False)
        self._values = [name for name in record_schema.names if name != key]
        self._remembered = preimage_columns

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Upsert the latest record per key if it is new or newer than the stored version."""
        incoming_df = records.selectExpr(
            *self.keys, f"struct({', '.join(self._values)}) AS record"
        )
        stored_versions = self.versions.buckets_of(records).dropna(subset=self.keys)
        existing_df = stored_versions.selectExpr(
            *self.keys,
            "fetched_at AS known_at",
            f"struct({', '.join(self._remembered)}) AS known",
        )
        candidates = aggregate(
            incoming_df.unionByName(existing_df, allowMissingColumns=True),
            self.keys,
            "max_by(record, record.fetched_at) AS newest",
            "max(known_at) AS known_at",
            "max_by(known, known_at) AS replaced",
        ).where("newest IS NOT NULL")
        upserts = candidates.where("known_at IS NULL OR newest.fetched_at > known_at")
        self.merge(upserts.selectExpr(*self.keys, "newest.*", "replaced"), batch_id)


class CurrentImageStats:
    """Incremental image statistics per name prefix, based on each asset's latest record.

    A changed asset is subtracted from its old prefix's totals and added to its new prefix's totals,
    without reprocessing the other assets under either prefix.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        preimage_columns = ("session_id", "bytes", "pixels")
        self.assets = LatestRecords(
            spark, f"{folder}/assets", _ASSET_SCHEMA, "asset_id", preimage_columns
        )
        self.totals = KeyedTable(
            spark,
            f"{folder}/image_stats",
            _PREFIX_TOTALS_SCHEMA,
            "session_id",
            rebalance=False,
        )

    def apply(self, images: DataFrame, batch_id: int) -> None:
        """Update the statistics with one batch of image records."""
        self.assets.apply(images.selectExpr("*", f"{PREFIX} AS session_id"), batch_id)
        signed_changes = self.assets.versions.added_since(
            self.totals.next_batch()
        ).selectExpr(
            "stack(2, 1, session_id, bytes, pixels,"
            " -1, replaced.session_id, replaced.bytes, replaced.pixels)"
            " AS (sign, session_id, bytes, pixels)"
        )
        deltas = signed_changes.where("session_id IS NOT NULL").selectExpr(
            "session_id",
            *[f"sign * {expr} AS {name}" for name, expr in _CONTRIBUTION_EXPRS.items()],
        )
        updated_totals = aggregate(
            self.totals.lookup(deltas).unionByName(deltas),
            ["session_id"],
            *[f"{total(name)} AS {name}" for name in _CONTRIBUTION_EXPRS],
        )
        self.totals.merge(updated_totals, batch_id, delete_where="total_images = 0")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read current statistics for all prefixes, or the ``session_id`` values in ``keys_df``."""
        totals = self.totals.read() if keys_df is None else self.totals.lookup(keys_df)
        return totals.selectExpr(
            "session_id",
            "total_images",
            "total_bytes",
            "try_divide(total_bytes, with_bytes) AS avg_bytes",
            "total_pixels",
            "try_divide(total_pixels, with_pixels) AS avg_pixels",
        )


class CurrentWarehouse:
    """Warehouse with one row per document whose latest state is paid and completed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.image_stats = CurrentImageStats(spark, folder)
        self.documents = LatestRecords(
            spark, f"{folder}/documents", _DOCUMENT_SCHEMA, "id", ["completed"]
        )
        self.code_uses = BucketedTable(
            spark, f"{folder}/code_uses", _CODE_INDEX_SCHEMA, ["session_id"]
        )
        self.rows = KeyedTable(
            spark, f"{folder}/warehouse", schemas.WAREHOUSE_ROW, "id", rebalance=False
        )

    def apply(
        self, sessions: DataFrame, images: DataFrame, batch_id: int | None = None
    ) -> None:
        """Upsert and delete the warehouse rows affected by one batch of sessions and images.

        Pass ``batch_id`` to skip committed work. A given ID must always refer to the same input.
        """
        next_batch_id = self.rows.next_batch()
        if batch_id is None:
            batch_id = max(
                self.documents.next_batch(), self.image_stats.assets.next_batch()
            )
        elif batch_id < next_batch_id:
            return
        flat_sessions = flatten_sessions(
            sessions, [f"{IS_COMPLETED} AS completed", "fetched_at"]
        )
        run_concurrently(
            self.spark,
            partial(self._store_documents, flat_sessions, batch_id),
            partial(self.image_stats.apply, images, batch_id),
        )
        # Documents in the latest batch are current and unique by id. Only older ones need a lookup.
        latest_batch_id = self.documents.next_batch() - 1
        latest_changes = self._paid_changes(latest_batch_id).select(
            _DOCUMENT_SCHEMA.names
        )
        backlog = self._paid_changes(next_batch_id).where(f"_batch < {latest_batch_id}")
        changed_stats = self.image_stats.totals.versions.added_since(next_batch_id)
        stale_documents = self.code_uses.rows_of(changed_stats, before=next_batch_id)
        lookup_ids = (
            backlog.select("id")
            .union(stale_documents.select("id"))
            .join(latest_changes, "id", "left_anti")
        )
        with (
            cached(lookup_ids) as lookup_ids,
            cached(self.documents.lookup(lookup_ids)) as older_documents,
        ):
            affected_documents = latest_changes.unionByName(
                older_documents.select(_DOCUMENT_SCHEMA.names).hint("rebalance")
            )
            joined_df = join_image_stats(
                affected_documents, self.image_stats.read(affected_documents)
            )
            self.rows.merge(joined_df, batch_id, delete_where="NOT completed")

    def apply_all(self, batches: Iterable[Sequence[DataFrame]]) -> None:
        """Apply ``(sessions, images)`` batches, numbered from 0, skipping committed batches."""
        for batch_id, (sessions, images) in enumerate(batches):
            self.apply(sessions, images, batch_id)

    def read(self) -> DataFrame:
        """Read the warehouse as of the last committed batch."""
        return self.rows.read()

    def _paid_changes(self, start_batch_id: int) -> DataFrame:
        """Return versions from ``start_batch_id`` onward that are paid or replaced a paid one."""
        new_versions = self.documents.versions.added_since(start_batch_id)
        return new_versions.where(
            "id IS NOT NULL AND (completed OR replaced.completed)"
        )

    def _store_documents(self, flat_sessions: DataFrame, batch_id: int) -> None:
        """Upsert newer documents and index paid ones by code to match late-arriving images."""
        self.documents.apply(flat_sessions, batch_id)
        new_versions = self.documents.versions.added_since(self.code_uses.next_batch())
        self.code_uses.append(
            new_versions.where("completed AND session_id IS NOT NULL"), batch_id
        )
        self.code_uses.compact(batch_id, lambda df: df.distinct())
