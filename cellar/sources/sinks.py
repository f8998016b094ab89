"""Sinks: findings tables, key-value export files and whole-table replacement.

Every sink writes into a fresh staging folder and publishes it with
``storage.publish`` only after the write succeeded, so a failed job leaves the
earlier output in place and readers never see a half-written folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources import storage, versioned


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a table at ``path``, replacing an earlier table only on success.

    ``sort_within`` orders rows inside each output file (for example by
    ``row_key``), which keeps Parquet min/max statistics tight so later key
    range scans skip most row groups.
    """
    spark = df.sparkSession
    staging = storage.staging_path(path)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(staging)
    except Exception:
        storage.discard(spark, staging)
        raise
    storage.publish(spark, staging, path)
    return path


# Order of a stored cell table: by family folder, then row key; qualifier and
# ts only break ties so that one hot row can span several range partitions.
CELL_LAYOUT = ("family", "row_key", "qualifier", "ts")


def write_cell_table(cells: DataFrame, path: str, arranged: bool = False) -> str:
    """Store cells as the new version of the table at ``path``; returns the version's folder.

    The layout lets family and key-range scans prune: cells are range-partitioned on
    ``(family, row_key, qualifier, ts)``, written in one folder per family and sorted by key
    within each file, so Parquet min/max statistics of ``row_key`` stay tight and a key
    range reads few row groups. Because qualifier and ts are part of the range key, a row
    holding a large share of all cells is split over several tasks instead of one.
    ``arranged`` cells are range-partitioned that way already. The sort begins with the family, as
    the writer needs it for the folders, so cells that come in this order are not sorted again.

    ``read_cells`` reads the current version; what was read from an earlier one stays readable.
    """
    laid_out = cells if arranged else cells.repartitionByRange(*CELL_LAYOUT)
    laid_out = laid_out.sortWithinPartitions(*CELL_LAYOUT)
    return versioned.publish(cells.sparkSession, path, laid_out.write.partitionBy("family").parquet)


def write_findings(findings: DataFrame, path: str) -> str:
    """Write locate findings ``(row_key, constant_value)`` as a Parquet table."""
    return write_table(findings, path)


def save_key_value_file(records: DataFrame, path: str, record: str = "record") -> None:
    """Write ``("", record)`` pairs as a Hadoop SequenceFile of ``(Text, Text)``.

    Records may hold newlines and separators, so a line-based text file could
    not be read back; a SequenceFile frames each record. The DataFrame writer has
    no such format, so the pairs go through Spark's Scala API, which writes them
    where they are computed: no record passes through a Python worker.
    """
    jvm = records.sparkSession.sparkContext._jvm
    text = jvm.org.apache.spark.sql.Encoders.STRING()
    pairs = records.select(F.lit("").alias("_1"), F.col(record).alias("_2"))._jdf
    typed = getattr(pairs, "as")(jvm.org.apache.spark.sql.Encoders.tuple(text, text))
    of_text = jvm.scala.reflect.ClassTag.apply(jvm.java.lang.Class.forName("java.lang.String"))
    to_text = jvm.org.apache.spark.WritableFactory.stringWritableFactory()
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(typed.rdd(), of_text, of_text, to_text, to_text)
    writer.saveAsSequenceFile(path, jvm.scala.Option.empty())


#: File in an export folder that says who wrote it; readers of the records skip it.
NOTE = "_written_by"


def write_key_value_file(records: DataFrame, path: str, record: str = "record", note: str | None = None) -> str:
    """``save_key_value_file`` into staging, with an optional ``note`` on it, then publish over ``path``."""
    spark = records.sparkSession
    staging = storage.staging_path(path)
    try:
        save_key_value_file(records, staging, record)
        if note is not None:
            storage.write_marker(spark, storage.join(staging, NOTE), note)
    except Exception:
        storage.discard(spark, staging)
        raise
    storage.publish(spark, staging, path)
    return path


# Folder writes submitted to Spark at the same time. Each is its own Spark job;
# running several at once keeps the cluster busy while one job's last tasks
# or its rename finish.
CONCURRENT_FOLDER_WRITES = 8


def write_key_value_files(
    jobs: Sequence[tuple[DataFrame, str]],
    notes: Sequence[str] | None = None,
    parallelism: int = CONCURRENT_FOLDER_WRITES,
) -> list[str]:
    """Write many ``(records, path)`` pairs, each with its note, replacing its folder only on success.

    The writes are independent Spark jobs submitted from a small thread pool.
    The first failure is raised after the writes already running have finished;
    folders written before it stay published.
    """

    def one(i: int) -> str:
        records, path = jobs[i]
        return write_key_value_file(records, path, note=notes[i] if notes else None)

    if len(jobs) <= 1 or parallelism <= 1:
        return [one(i) for i in range(len(jobs))]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        futures = [pool.submit(one, i) for i in range(len(jobs))]
        return [f.result() for f in futures]


def read_key_value_file(spark: SparkSession, path: str) -> DataFrame:
    """Read back a key-value export as ``(key, record)`` strings.

    Like the writer it goes through Spark's Scala API: no record passes through a Python worker.
    """
    context, jvm = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm
    text = jvm.org.apache.spark.sql.Encoders.STRING()
    of_text = jvm.scala.reflect.ClassTag.apply(jvm.java.lang.Class.forName("java.lang.String"))
    from_text = jvm.org.apache.spark.WritableConverter.stringWritableConverterFn()
    pairs = context.sequenceFile(path, context.defaultMinPartitions(), of_text, of_text, from_text, from_text)
    typed = spark._jsparkSession.createDataset(pairs, jvm.org.apache.spark.sql.Encoders.tuple(text, text))
    return DataFrame(typed.toDF(), spark).toDF("key", "record")
