"""Small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of ids or keys that may be broadcast: some tens of megabytes in each executor.
BROADCAST_ROWS = 500_000
#: Rows of a few columns that one task takes at least, where there are more of them than cores.
TASK_ROWS = 10_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    # Python workers on this machine find the package also if the session was started in another folder.
    root, paths = str(Path(__file__).parents[2]), spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{root}:{paths}".rstrip(":")
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised table of narrow rows for broadcast if it was counted to be small.

    A larger one is returned as it is, and the join then shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys


def in_few_tasks(table: DataFrame, rows: int | None = None) -> DataFrame:
    """A table of narrow rows in no more partitions than so many rows are worth, and at least one for each core.

    Without ``rows``, the table is counted; it should be materialised then. A shuffle leaves three files for each partition that it
    reads, so passes over a small table in hundreds of partitions fill the disks with files that are nearly empty.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    if rows is None:
        rows = table.coalesce(cores).count()
    return table.coalesce(max(cores, -(-rows // TASK_ROWS)))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices of ``rows``, so that a Python worker's arrays stay small beside the executor's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bound_batches(rows: DataFrame) -> None:
    """Let the session hand rows to Python in batches of few rows and some megabytes, since a single text can be long.

    Spark reads these settings when a query runs, so they stay lowered for the session.
    """
    conf = rows.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
