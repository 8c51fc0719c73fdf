"""Read a cursor-paginated search API in parallel.

A cursor can only be followed sequentially, so the date range is split into non-overlapping time
slices and each task paginates through its own slice. Tasks keep no external state: a retried task
restarts its slice, and Spark discards the failed attempt's rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime, time, timedelta
from itertools import batched, chain
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kiosklens import schemas
from kiosklens.periods import DayRange
from kiosklens.runtime import get_parallelism

PAGE_SIZE = 50
_RECORDS_PER_BATCH = 5000


class PageRequest(NamedTuple):
    """A request for records from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime
    page_size: int
    cursor: str | None = None


class Page(NamedTuple):
    """One page of API results. On the last page, ``next_cursor`` is None or empty.

    Records in an Arrow batch are passed to Spark without conversion to Python objects.
    """

    records: pa.RecordBatch | Sequence[Mapping[str, Any]]
    next_cursor: str | None = None


Fetcher = Callable[[PageRequest], Page]


def read_paged(
    spark: SparkSession,
    fetch: Fetcher,
    days: DayRange,
    *,
    page_size: int = PAGE_SIZE,
    slices_per_day: int | None = None,
    on_error: Literal["raise", "stop"] = "raise",
    schema: StructType = schemas.IMAGE_RECORD,
) -> DataFrame:
    """Read all records for ``days`` by calling ``fetch``, which must be picklable, on executors.

    ``fetch`` signals a failed request by raising. This fails the read unless ``on_error`` is
    ``"stop"``, which ends the slice with the pages fetched so far. A repeated cursor also counts as
    a failure. By default, each day has enough slices to saturate the cluster; lower
    ``slices_per_day`` if the API only accepts whole days or throttles clients.
    """
    if on_error not in ("raise", "stop"):
        raise ValueError(f"on_error must be 'raise' or 'stop', not {on_error!r}")
    slices_per_day = (
        get_parallelism(spark) if slices_per_day is None else slices_per_day
    )
    if page_size < 1 or slices_per_day < 1:
        raise ValueError("page_size and slices_per_day must be at least 1")
    range_start = datetime.combine(days.start, time(), UTC)
    num_slices = len(days) * slices_per_day
    arrow_schema = to_arrow_schema(schema)

    def get_slice_start(slice_id: int) -> datetime:
        return range_start + timedelta(days=slice_id) / slices_per_day

    def read_slices(id_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id in chain.from_iterable(
            batch.column(0).to_pylist() for batch in id_batches
        ):
            request = PageRequest(
                get_slice_start(slice_id), get_slice_start(slice_id + 1), page_size
            )
            pages = (
                _to_record_batch(page, arrow_schema)
                for page in _paginate(fetch, request, on_error)
            )
            yield from map(
                pa.concat_batches, batched(pages, 1 + _RECORDS_PER_BATCH // page_size)
            )

    return spark.range(num_slices, numPartitions=num_slices).mapInArrow(
        read_slices, schema
    )


def _to_record_batch(page: Page, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(page.records, pa.RecordBatch):
        return page.records.select(schema.names).cast(schema)
    return pa.RecordBatch.from_pylist(list(page.records), schema)


def _paginate(fetch: Fetcher, request: PageRequest, on_error: str) -> Iterator[Page]:
    """Yield the pages of one time slice."""
    seen_cursors = set()
    try:
        while request.cursor not in seen_cursors:
            seen_cursors.add(request.cursor)
            page = fetch(request)
            yield page
            if not page.next_cursor:
                return
            request = request._replace(cursor=page.next_cursor)
        raise RuntimeError(f"the cursor {request.cursor!r} came again")
    except Exception as error:
        if on_error == "raise":
            raise
        logging.getLogger(__name__).warning("stopped reading at %s: %s", request, error)
