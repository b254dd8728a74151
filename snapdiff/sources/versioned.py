"""Tables that change as a whole: readers see the old or the new version, never a mixture.

Every version is written to its own folder first. What makes it current is one line in the
table's log, a single small file that Spark's writer puts in place at the end. A job that
stops before that leaves the old version current; the unused folder does no harm.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, folder string"


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``path``, which one job at a time may change."""

    spark: SparkSession
    path: str

    def current(self) -> tuple[int, str | None]:
        """The number of the current version and its folder; 0 and None before the first."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        last = log.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
        return (last["version"], last["folder"]) if last else (0, None)

    def read(self) -> DataFrame:
        """The current version."""
        _, folder = self.current()
        if folder is None:
            raise ValueError(f"the table at {self.path} has no version yet")
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def stage(self, rows: DataFrame) -> str:
        """Write the rows of a coming version; returns the folder to publish."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def staged(self, folder: str) -> DataFrame:
        """The rows written to a folder that need not be current."""
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def publish(self, folder: str) -> int:
        """Make a staged folder the current version and return its number."""
        version = self.current()[0] + 1
        self.spark.createDataFrame([(version, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return version
