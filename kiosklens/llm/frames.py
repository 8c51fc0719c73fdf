"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from kiosklens.runtime import make_scratch_path

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ("doc_id", "text_key")
TEXT_KEY = "xxhash64(text)"
TEXT_BYTES = "binary(coalesce(text, ''))"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    path = make_scratch_path(df.sparkSession, label)
    df.write.options(**{"compression": "zstd", "parquet.block.size": 32 << 20}).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    Spark estimates table size from file size. IDs and ranks compress so well that millions of rows
    can fall below the broadcast threshold, forcing the driver to build a large hash table.
    """
    return df.hint("merge")


def broadcast_object[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast ``value`` with its class definitions, so executors do not need to import them."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_on_document_key(
    docs: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``right_df`` on ``DOCUMENT_KEY``, which must be unique in ``right_df``.

    The ID comparison is null-safe. The text is hashed before the join, so it is shuffled only if a
    downstream step reads it.
    """
    docs = docs.drop(
        *(column for column in right_df.columns if column not in DOCUMENT_KEY)
    )
    left_key, right_id, right_key = (
        unique_column_name(docs, name) for name in ("key", "fact_id", "fact_key")
    )
    right_df = right_df.withColumnsRenamed({"doc_id": right_id, "text_key": right_key})
    join_condition = expr(f"doc_id <=> {right_id} AND {left_key} = {right_key}")
    joined = docs.withColumn(left_key, expr(TEXT_KEY)).join(
        right_df, join_condition, how
    )
    return joined.drop(left_key, right_id, right_key)


def long_array_literal(values: Iterable[int]) -> str:
    """Build a SQL array of ``values`` that is a single query plan node regardless of length."""
    return f"from_json('{[int(value) for value in values]}', 'array<long>')"


def add_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based index by the unique key ``order_by``, and its row count.

    Rows are range-partitioned and sorted; only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(index_col, monotonically_increasing_id()), index_col
    )
    partition_id = f"int(shiftright({index_col}, 33))"
    local_index = f"{index_col} % {1 << 33}"
    sizes = dict(with_ids.groupBy(expr(partition_id)).count().collect())
    partitions = range(max(sizes, default=0))
    offsets = long_array_literal(
        itertools.accumulate((sizes.get(p, 0) for p in partitions), initial=0)
    )
    row_index = expr(f"{offsets}[{partition_id}] + {local_index}")
    return with_ids.withColumn(index_col, row_index), sum(sizes.values())


def iter_bounded_blocks(
    df: DataFrame, size_expr: str, max_size: int
) -> Iterator[pa.Table]:
    """Collect ``df`` as Arrow tables in which ``size_expr`` sums to at most ``max_size``.

    Rows must be distinct. An oversized row gets its own block; empty input yields one empty block.
    """
    pending = [(1, 0)]
    while pending:
        modulus, remainder = pending.pop()
        block = df.where(f"pmod(xxhash64(*), {modulus}) = {remainder}")
        row_count, total_size = block.selectExpr(
            "count(*)", f"sum({size_expr})"
        ).first()
        if row_count > 1 and total_size > max_size:
            pending += [(2 * modulus, remainder), (2 * modulus, remainder + modulus)]
        elif row_count or modulus == 1:
            yield block.toArrow()


class _PickledByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
