"""Versioned tables for micro-batch and day-batch upserts.

Each batch writes a complete new version of a table into a fresh folder,
derived only from the previous committed version and the batch itself, and
then appends (batch number, folder) to a small commit log.  A batch replayed
after a failure writes another fresh folder from the same inputs, so restarts
neither lose nor double-count rows, and nothing is ever overwritten; readers
take the newest committed version.  All versions live in the shared folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_commits"


class VersionedTable:
    """A table stored as numbered versions below ``path`` with a commit log."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("number long, path string").parquet(f"{self.path}/{LOG}")
        except AnalysisException:
            return None

    def _latest_entry(self, before: int | None = None):
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("number") < before)
        # The newest number wins, and of that number the last version written.
        return log.orderBy(F.col("number").desc(), F.col("path").desc()).first()

    def latest_number(self, before: int | None = None) -> int | None:
        """The newest committed version number (below ``before`` when given)."""
        entry = self._latest_entry(before)
        return None if entry is None else int(entry["number"])

    def read(self, number: int | None) -> DataFrame:
        if number is None:
            return self.spark.createDataFrame([], self.schema)
        entry = self._latest_entry(number + 1)
        if entry is None or int(entry["number"]) != number:
            raise ValueError(f"version {number} of {self.path} was never committed")
        return self.spark.read.schema(self.schema).parquet(entry["path"])

    def latest(self, before: int | None = None) -> DataFrame:
        return self.read(self.latest_number(before))

    def read_folder(self, folder: str) -> DataFrame:
        """A version by the folder :meth:`commit` returned, without a look at the log."""
        return self.spark.read.schema(self.schema).parquet(folder)

    def commit(self, df: DataFrame, number: int) -> str:
        """Write version ``number`` to a fresh folder, then log it; returns the folder.

        A number may be written again; readers then take the last version of it.
        """
        log = self._log()
        before = 0 if log is None else log.where(F.col("number") == number).count()
        folder = f"{self.path}/v={number:012d}-{before:06d}-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(folder)
        self.spark.createDataFrame([(int(number), folder)], "number long, path string").write.mode("append").parquet(
            f"{self.path}/{LOG}"
        )
        return folder


class PartitionedVersionedTable:
    """A table split by the values of one column, versioned partition by partition.

    A batch rewrites only the partitions it touches, into a fresh folder, and logs
    (batch number, folder, partition value) for each of them; the current table
    takes every partition from the newest batch that wrote it.  The cost of a
    batch therefore follows the partitions it changes, not the whole table, and
    nothing is ever overwritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.column = column

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("number long, path string, value string").parquet(f"{self.path}/{LOG}")
        except AnalysisException:
            return None

    def latest_number(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("number").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def _current_parts(self, before: int | None) -> list:
        """(value, path) of the newest version of every partition, a list bounded by the partitions."""
        log = self._log()
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("number") < before)
        newest = log.groupBy("value").agg(F.max(F.struct("number", "path")).alias("v"))
        return newest.select("value", "v.path").collect()

    def _partition_filter(self, values: list):
        c = F.col(self.column)
        present = [v for v in values if v is not None]
        cond = c.cast("string").isin(present) if present else F.lit(False)
        return cond | c.isNull() if any(v is None for v in values) else cond

    def read(self, before: int | None = None, only: list | None = None) -> DataFrame:
        """The current table (as of versions below ``before``), optionally only some partitions."""
        parts = self._current_parts(before)
        if only is not None:
            wanted = {None if v is None else str(v) for v in only}
            parts = [p for p in parts if p["value"] in wanted]
        by_path: dict[str, list] = {}
        for p in parts:
            by_path.setdefault(p["path"], []).append(p["value"])
        tables = [
            self.spark.read.schema(self.schema).parquet(path).where(self._partition_filter(values)).select(*self.schema.names)
            for path, values in sorted(by_path.items())
        ]
        # Spark leaves out joins and unions with a table that is known to be empty.
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], self.schema).where(F.lit(False))

    def commit(self, df: DataFrame, number: int, values: list, together: bool = False) -> None:
        """Write the rows of partitions ``values`` as version ``number``, then log each partition.

        Say ``together`` if the rows of one partition lie in few tasks already.
        """
        folder = f"{self.path}/v={number:012d}-{uuid.uuid4().hex}"
        rows_together = df.select(*self.schema.names)
        if not together:
            # Rows of one partition meet in few tasks, and so in few files; Spark splits large partitions.
            rows_together = rows_together.hint("rebalance", F.col(self.column))
        rows_together.write.mode("errorifexists").partitionBy(self.column).parquet(folder)
        rows = [(int(number), folder, None if v is None else str(v)) for v in values]
        self.spark.createDataFrame(rows, "number long, path string, value string").write.mode("append").parquet(
            f"{self.path}/{LOG}"
        )
