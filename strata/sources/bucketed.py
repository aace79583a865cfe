"""A stored table that batches of a stream change in place, each batch exactly once.

Rows lie in buckets by a hash of their key. A batch rewrites only the buckets whose keys it holds. Every bucket has two
slots: the new rows go to the one that is not in use, and the batch's own small list of buckets and slots, written last,
puts them in use. So readers never see half a batch, a batch that fails is simply run again, one that was already applied is
skipped, and the table never takes more than twice its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SLOTS = "bucket int, slot int, batch long"


class BucketedTable:
    """The table in the folder ``path``; ``schema`` names its columns, ``key`` those that decide a row's bucket.

    The number of buckets is fixed when a table gets its first rows. Keys never leave the table: a merge must return at least
    one row for each key that it was given.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int = 32):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, list(key), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _in_use(self) -> list[tuple[int, int, int]]:
        """Each bucket's slot in use, and the batch that wrote it; one row for each bucket."""
        try:
            written = self.spark.read.schema(_SLOTS).json(f"{self.path}/slots")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        latest = written.groupBy("bucket").agg(F.max(F.struct("batch", "slot")).alias("last"))
        return [tuple(row) for row in latest.select("bucket", "last.slot", "last.batch").collect()]

    def _stored(self, in_use: list[tuple[int, int, int]]) -> DataFrame:
        if not in_use:
            return self.spark.createDataFrame([], self.schema)
        rows = [self.spark.read.schema(f"{self.schema}, bucket int").option("basePath", f"{self.path}/slot={slot}").parquet(
            *(f"{self.path}/slot={slot}/bucket={bucket}" for bucket, used, _ in in_use if used == slot))
            for slot in sorted({slot for _, slot, _ in in_use})]
        return (rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])).drop("bucket")

    def read(self) -> DataFrame:
        """The current rows."""
        return self._stored(self._in_use())

    def apply(self, changes: DataFrame, batch: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put ``merge(stored rows of the buckets touched, changes)`` in place of those rows.

        ``changes`` has the key columns. Batches are numbered upwards; a number that was applied before does nothing.
        """
        in_use = self._in_use()
        if batch <= max((last for _, _, last in in_use), default=-1):
            return
        changes = changes.persist()
        try:
            touched = {row[0] for row in changes.select(self._bucket()).distinct().collect()}
            slots = {bucket: slot for bucket, slot, _ in in_use if bucket in touched}
            for slot in (0, 1):
                # Rows in slot 0 move to slot 1 and the other way round; new buckets begin in slot 0.
                moved = [bucket for bucket in touched if slots.get(bucket, 1) != slot]
                if moved:
                    stored = self._stored([entry for entry in in_use if entry[0] in moved])
                    merged = merge(stored, changes.where(self._bucket().isin(moved))).withColumn("bucket", self._bucket())
                    merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                        "bucket").parquet(f"{self.path}/slot={slot}")
            if touched:
                entries = [(bucket, 1 - slots.get(bucket, 1), batch) for bucket in sorted(touched)]
                self.spark.createDataFrame(entries, _SLOTS).coalesce(1).write.mode("overwrite").json(f"{self.path}/slots/applied={batch}")
        finally:
            changes.unpersist()
