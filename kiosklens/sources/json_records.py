"""Read and write the JSON record files exchanged between stages and external consumers.

Null fields are written and timestamps keep microsecond precision, so round trips are lossless.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

ARRAY_FILE_BYTES = 32 * 1024 * 1024

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_json_records(
    rows: DataFrame,
    path: str,
    *,
    lines: bool = True,
    array_file_bytes: int = ARRAY_FILE_BYTES,
) -> DataFrame:
    """Write ``rows`` as JSON to ``path``, which must not exist, and return the data read back.

    Files use JSON Lines, or hold one JSON array each if ``lines`` is false. Readers must load an
    array in full, so each task rolls over to a new file at about ``array_file_bytes``.
    """
    if lines:
        rows.write.options(**_WRITE_OPTIONS).json(path)
    else:
        json_df = rows.select(to_json(struct("*"), _WRITE_OPTIONS))
        arrays_df = json_df.mapInArrow(
            lambda batches: _pack_json_arrays(batches, array_file_bytes), "value string"
        )
        arrays_df.write.option("maxRecordsPerFile", 1).text(path)
    return read_json_records(rows.sparkSession, path, rows.schema, lines=lines)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType, *, lines: bool = True
) -> DataFrame:
    """Read JSON Lines or JSON array files, failing on any record that does not match ``schema``."""
    reader = spark.read.schema(schema).options(mode="FAILFAST", timeZone="UTC")
    return reader.option("multiLine", not lines).json(path)


def _pack_json_arrays(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer JSON objects into arrays, flushing each once it reaches ``target_bytes``."""

    def build_array_batch(records: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"value": [f"[{','.join(records)}]"]})

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer += batch.column(0).to_pylist()
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield build_array_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_array_batch(buffer)
