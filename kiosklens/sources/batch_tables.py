"""Parquet tables updated through atomic, numbered batch commits.

Each batch is written to its own directory and then committed by a marker file that points to it.
Readers see only committed directories, so a job that fails mid-write leaves the table unchanged.
Marker names are deterministic, so retries are idempotent, and if two writers race to commit the
same batch, one fails. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kiosklens.functions.times import is_date_in_list
from kiosklens.operators.relational import require_columns
from kiosklens.sources.files import Folder
from kiosklens.sources.tables import create_empty_df

_DELTA_KIND = "added"
_SNAPSHOT_KIND = "whole"
_COMMIT_MARKER_PATTERN = re.compile(r"_published/(\d+)-(added|whole)")


class _TableSegment(NamedTuple):
    """A batch's delta (``added``), or a snapshot (``whole``) of a range of batches ending at it."""

    batch: int
    kind: str

    def __str__(self) -> str:
        return f"{self.batch:010d}-{self.kind}"


class BatchTable:
    """A table with atomic appends and replacements, each applied at most once per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._markers = Folder(spark, f"{path}/_published")
        self._marker = cache(
            lambda segment: json.loads(self._markers.read(str(segment)))
        )

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max((segment.batch for segment in self._published()), default=-1) + 1

    def append(
        self, rows: DataFrame, batch: int | None = None, days: Collection[date] = ()
    ) -> int:
        """Append ``rows`` as ``batch`` (by default the next one) and return the batch number.

        Rows are cast to the table schema. Passing the ``days`` they cover lets ``read_days`` skip
        the batch when reading other days.
        """
        return self._publish(rows, batch, _DELTA_KIND, days=[str(day) for day in days])

    def append_once(self, rows: DataFrame, token: str) -> None:
        """Append ``rows`` as the next batch, unless the idempotency ``token`` is already committed.

        Use this when several writers append in turn and so cannot choose their own batch numbers.
        """
        if all(
            self._marker(segment).get("token") != token for segment in self._published()
        ):
            self._publish(rows, None, _DELTA_KIND, token=token)

    def replace(
        self, rows: DataFrame, batch: int | None = None, since: int = 0
    ) -> None:
        """Replace batches from ``since`` onward with ``rows``, which may derive from this table."""
        self._publish(rows, batch, _SNAPSHOT_KIND, since=since)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read from batch ``since`` onward, as of the last commit or prior to batch ``before``."""
        return self._scan(
            [segment for segment in self._live(before) if segment.batch >= since]
        )

    def read_days(self, date_col: str, days: Collection[date]) -> DataFrame:
        """Read rows with ``date_col`` in ``days``, pruning other batches before file listing."""
        target_days = set(map(str, days))
        segments = [
            s
            for s in self._live()
            if target_days & set(self._marker(s).get("days") or target_days)
        ]
        return self._scan(segments).where(is_date_in_list(date_col, days))

    def added_since(self, batch: int) -> DataFrame:
        """Return the rows appended by ``batch`` and all later batches."""
        segments = [
            s for s in self._published() if s.batch >= batch and s.kind == _DELTA_KIND
        ]
        return self._scan(segments)

    def superseded_paths(self) -> list[str]:
        """List markers and directories to clean up, as no reader or resumed batch needs them."""
        last_batch = self.next_batch() - 1
        retained = self._live(before=last_batch)
        superseded = [
            s for s in self._published() if s.batch < last_batch and s not in retained
        ]
        markers = [
            f"_published/{s}" for s in superseded if "token" not in self._marker(s)
        ]
        data_dirs = [self._marker(s)["folder"] for s in superseded]
        return [f"{self.path}/{name}" for name in markers + data_dirs]

    def _published(self) -> list[_TableSegment]:
        markers = _COMMIT_MARKER_PATTERN.findall(self._markers.listing())
        return sorted(_TableSegment(int(batch), kind) for batch, kind in markers)

    def _live(self, before: int | None = None) -> list[_TableSegment]:
        live_segments = []
        for segment in reversed(self._published()):
            if before is None or segment.batch < before:
                live_segments.append(segment)
                before = self._marker(segment).get("since", segment.batch)
        return live_segments[::-1]

    def _scan(
        self, segments: list[_TableSegment], schema: StructType | None = None
    ) -> DataFrame:
        if not segments:
            return create_empty_df(self.spark, schema or self.schema)
        paths = [
            f"{self.path}/{self._marker(segment)['folder']}" for segment in segments
        ]
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _publish(
        self, rows: DataFrame, batch: int | None, kind: str, **metadata: object
    ) -> int:
        require_columns(rows, self.schema.names, f"the input for {self.path}")
        committed = self._published()
        last_batch = committed[-1].batch if committed else -1
        segment = _TableSegment(last_batch + 1 if batch is None else batch, kind)
        if segment in committed:
            return segment.batch
        if committed and segment < committed[-1]:
            raise ValueError(
                f"batch {segment.batch} comes too late: {self.path} is at batch {last_batch}"
            )
        data_dir = f"{segment}-{uuid.uuid4().hex}"
        self._write(rows.to(self.schema), f"{self.path}/{data_dir}")
        if self._published()[-1:] != committed[-1:]:
            raise RuntimeError(
                f"another writer changed {self.path}; this batch is not published"
            )
        self._markers.publish(
            str(segment), json.dumps({"folder": data_dir, **metadata})
        )
        return segment.batch
