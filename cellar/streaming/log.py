"""Append-only batch logs: the exactly-once sink of the streaming jobs.

Each micro-batch writes its rows to ``<log>/batch=<id>``: first into a
hidden staging folder, then published with a single rename, and only if that
batch folder does not exist yet. A batch that is replayed after a failure
(same id, same rows, as Structured Streaming guarantees with a checkpoint)
finds its folder already there and writes nothing, so no row is lost and
none is written twice.

Readers see the log as one table with a ``batch`` column. Jobs that keep a
latest value per key resolve it on read (the newest batch wins, or a
commutative rule such as the greatest timestamp), which is how a wide-column
store itself works: appends plus resolution on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellar.sources import storage


def batch_path(log: str, batch_id: int) -> str:
    return storage.join(log, f"batch={batch_id}")


def append_batch(df: DataFrame, log: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch to the log; returns whether it was written now."""
    spark = df.sparkSession
    target = batch_path(log, batch_id)
    if storage.exists(spark, target):
        return False
    staging = storage.staging_path(target)
    try:
        df.write.partitionBy(*partition_by).parquet(staging)
    except Exception:
        storage.discard(spark, staging)
        raise
    return storage.publish_once(spark, staging, target)


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All published batches as one DataFrame with a ``batch`` column (empty if none).

    ``schema`` is the DDL of the logged rows, without ``batch``. The log is
    read as one table partitioned by ``batch``: Spark discovers the batch
    folders itself (hidden staging folders are skipped), and a filter on
    ``batch`` prunes folders instead of reading them.
    """
    full = f"{schema}, batch bigint"
    if not storage.exists(spark, log):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log)
