"""The file source, exactly-once sink and historical replay shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kiosklens import schemas
from kiosklens.operators.feeds import build_landing_time_filters
from kiosklens.runtime import get_parallelism, run_concurrently
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.sources.files import Folder
from kiosklens.sources.keyed_tables import KeyedTable

MAX_BATCH_BYTES = 256 * 1024**3

# Starting a stream temporarily changes the session config, so streams must start one at a time.
_STREAM_START_LOCK = Lock()


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    max_file_age_days: int = 36_500,
) -> DataFrame:
    """Stream the Parquet files under ``<inbox>/<table>`` in size-limited micro-batches.

    Spark tracks the names of all files up to ``max_file_age_days`` older than the newest, and
    skips older ones. Lower it only if file modification times always reflect arrival time.
    """
    return (
        spark.readStream.schema(schemas.TABLES[table])
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .option("maxFileAge", f"{max_file_age_days}d")
        .parquet(f"{inbox}/{table}")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches by batch ID to tables in ``folder``.

    After a restart, Spark replays the uncommitted batch with the same rows and ID. Tables ignore
    batch IDs they have already committed, so each batch is applied exactly once.
    """

    inputs: ClassVar[tuple[str, ...]]
    """The input table names, in the order their streams are passed to ``transform``."""

    landing_time: ClassVar[str] = "fetched_at"
    output_mode: ClassVar[str] = "append"

    table: BatchTable | KeyedTable
    """The table that ``store`` writes last, used to check whether a batch is committed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the query's output to the job's tables."""

    def is_stored(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is already committed and must not be stored again."""
        return batch_id < self.table.next_batch()

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, until it has caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._store_once)
        )
        with _STREAM_START_LOCK, _use_default_stream_settings(self.spark):
            return writer.start()

    def follow(self, inbox: str, interval: str | None = None) -> None:
        """Process the files in ``inbox``; without an ``interval``, return once caught up."""
        streams = [read_inbox_stream(self.spark, inbox, table) for table in self.inputs]
        self.start(*streams, interval=interval).awaitTermination()

    def replay(
        self, history_dfs: Sequence[DataFrame], num_deliveries: int = 3
    ) -> DataFrame:
        """Backfill a new job's tables by replaying historical inputs in landing-time order.

        The stream stops after each delivery and resumes from its checkpoint for the next.
        """
        time_filters = build_landing_time_filters(
            history_dfs, num_deliveries, self.landing_time
        )
        when_clauses = " ".join(
            f"WHEN {condition} THEN {delivery_id}"
            for delivery_id, condition in enumerate(time_filters)
        )

        def stage_deliveries(table: str, df: DataFrame) -> None:
            deliveries_df = df.selectExpr("*", f"CASE {when_clauses} END AS delivery")
            deliveries_df.write.partitionBy("delivery").parquet(
                f"{self.folder}/queued/{table}"
            )

        inputs = zip(self.inputs, history_dfs, strict=True)
        run_concurrently(
            self.spark, *[partial(stage_deliveries, table, df) for table, df in inputs]
        )

        folder = Folder(self.spark, self.folder)
        for table in self.inputs:
            folder.make(f"inbox/{table}")
        for delivery_id in range(num_deliveries):
            for partition_path in (
                f"{table}/delivery={delivery_id}" for table in self.inputs
            ):
                if folder.has(f"queued/{partition_path}"):
                    folder.move(f"queued/{partition_path}", f"inbox/{partition_path}")
            self.follow(f"{self.folder}/inbox")
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stored(batch_id):
            # Spark commits a batch's streaming state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


@contextmanager
def _use_default_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for off-heap RocksDB state and shuffle partitions where unset."""
    state_store_prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{state_store_prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{state_store_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
