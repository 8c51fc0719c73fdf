"""Read raw Parquet input tables and write unpartitioned or date-partitioned outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kiosklens import schemas
from kiosklens.operators.feeds import Feeds

_JSON_TABLES = ("session_responses", "image_pages", "feed_snapshots", "load_lines")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the input table ``<folder>/<table_name>.parquet`` with its declared schema.

    JSON text is small on disk but expensive to parse, so a JSON table with too few input splits for
    the available cores is repartitioned by its unique ID. Large inputs are never shuffled.
    """
    df = spark.read.schema(schemas.TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
    num_cores = spark.sparkContext.defaultParallelism
    if table_name in _JSON_TABLES and df.rdd.getNumPartitions() * 2 <= num_cores:
        return df.repartition(num_cores, df.columns[0])
    return df


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the session and image feeds from ``folder``."""
    return Feeds(
        read_table(spark, folder, "app_states"),
        read_table(spark, folder, "image_assets"),
    )


def read_responses(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw session responses and image pages from ``folder``."""
    return read_table(spark, folder, "session_responses"), read_table(
        spark, folder, "image_pages"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that lets the optimizer eliminate joins with it."""
    return spark.sql("SELECT NULL LIMIT 0").to(schema)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, which must not exist, and return the data read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sparse_table(rows: DataFrame, path: str) -> DataFrame:
    """Rebalance heavily filtered rows before ``write_table`` to avoid a tiny file per split."""
    return write_table(rows.hint("rebalance"), path)


def replace_days(rows: DataFrame, path: str, day: str = "date") -> DataFrame:
    """Overwrite only the ``day`` partitions present in ``rows`` and return the whole table.

    Rebalancing writes a small partition as a single file and splits a large one across tasks.
    """
    (
        rows.hint("rebalance", day)
        .write.partitionBy(day)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )
