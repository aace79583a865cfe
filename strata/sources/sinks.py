"""Writers for tables, delimited text and stored documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "quoteAll": "false"}
# NULL is written as nothing and an empty string as "", so no text that is read may count as NULL.
CSV_READ_OPTIONS = {"nullValue": "\u0000", "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table; a rerun rewrites the same folder and never appends."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage behind it."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def sink_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Delimited text with a header; fields with commas, quotes, newlines or outer spaces are quoted, not trimmed."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read delimited text written by ``sink_csv`` (or any RFC 4180 file with a header) with a declared schema.

    A leading byte-order mark is dropped from the first column name by the UTF-8 reader's header handling.
    """
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def store_texts(df: DataFrame, path: str, key: str, text: str, extra: Sequence[str] = ()) -> None:
    """Store one document per key, byte for byte, in a key-range-partitioned Parquet table.

    Range partitioning and sorting by key keep row-group statistics tight, so reading one document back
    by key prunes to a single row group instead of a folder per key.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.select(key, *extra, text).repartitionByRange(parts, key).sortWithinPartitions(key)
     .write.mode("overwrite").parquet(path))


def sink_text_by_key(df: DataFrame, path: str, key: str, text: str) -> None:
    """Plain-text lines grouped into one folder per value of ``key`` (``key=<value>/part-*.txt``).

    Meant for low-cardinality keys such as cities or tasks; each key's rows are shuffled together first so
    every folder holds few files. High-cardinality keys belong in ``store_texts``.
    """
    (df.select(key, text).repartition(key).write.mode("overwrite").partitionBy(key).text(path))
