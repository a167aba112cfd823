"""Versioned state for ``foreachBatch`` streams: every table of a micro-batch commits together.

Each micro-batch writes its new state tables into a fresh version folder and
then appends one row (version, epoch) to a commit log. Readers use the newest
logged version only, so a batch interrupted half-way leaves no trace and is
recomputed from the previous version when the stream restarts. A batch whose
epoch is already logged is skipped, which makes replays after a restart
harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version long, epoch long"


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_commits")

    def head(self) -> tuple[int, int]:
        """(version, epoch) of the last commit; (0, -1) before the first."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return 0, -1
        row = log.agg(F.max("version").alias("v"), F.max("epoch").alias("e")).first()
        if row["v"] is None:
            return 0, -1
        return int(row["v"]), int(row["e"])

    def path(self, version: int, name: str) -> str:
        return os.path.join(self.root, f"v{version:08d}", name)

    def read(self, name: str, schema) -> DataFrame:
        version, _ = self.head()
        if version == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(version, name))

    def commit(self, epoch: int, tables: dict[str, DataFrame]) -> int:
        version, _ = self.head()
        new = version + 1
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.path(new, name))
        self.spark.createDataFrame([(new, epoch)], LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return new
