"""A ledger table kept current by merging landed batches by ``transaction_id``.

Without a table format that supports MERGE, the table is an append-only log
of winning versions: a merge looks up the stored versions of *its own* trades
(a semi-join on the batch's ids, broadcast when small), keeps the incoming
records with a strictly later ``loaded_at``, writes them as one new log folder
and then appends one row to a commit log. The table is the newest committed
log row per trade. A merge therefore writes in proportion to its batch, a
merge that stops half-way leaves no trace (its folder is not committed), and
replaying a batch adds nothing: an equal ``loaded_at`` never wins.
:meth:`LedgerTable.compact` rewrites the table as one new base version, after
which reads skip the older log folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerguard.functions.joins import broadcast_if_small
from ledgerguard.sources.ledger import LANDED_COLUMNS, LANDED_SCHEMA, conform, latest_records

COMMIT_SCHEMA = "version long, batch string, base boolean"
LOG_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("version", T.LongType())])


def winners_against(stored_log: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winners, replaced): the batch's latest records that beat the stored ones, and those stored ones.

    Only the stored versions of the batch's own trade ids are read back.
    """
    incoming = latest_records(conform(batch)).select(*LANDED_COLUMNS)
    ids = incoming.select("transaction_id")
    stored = latest_records(
        stored_log.join(broadcast_if_small(ids), on="transaction_id", how="left_semi")
    ).select(*LANDED_COLUMNS)
    stamps = stored.select("transaction_id", F.col("loaded_at").alias("_stored_at"))
    winners = (
        incoming.join(stamps, on="transaction_id", how="left")
        .where(F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at")))
        .drop("_stored_at")
    )
    replaced = stored.join(winners.select("transaction_id"), on="transaction_id", how="left_semi")
    return winners, replaced


class LedgerTable:
    """The latest record per trade under ``root``, as a committed append-only log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "log")
        self.commit_path = os.path.join(root, "_commits")

    def _commits(self, as_of: int | None = None) -> tuple[int, int]:
        """(last version, last base version) of the commit log up to ``as_of``; (0, 0) before the first merge."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path)
        except AnalysisException:
            return 0, 0
        if as_of is not None:
            log = log.where(F.col("version") <= as_of)
        row = log.agg(F.max("version").alias("v"), F.max(F.when(F.col("base"), F.col("version"))).alias("b")).first()
        return (0 if row["v"] is None else int(row["v"])), (0 if row["b"] is None else int(row["b"]))

    def head(self) -> int:
        return self._commits()[0]

    def committed_log(self, as_of: int | None = None) -> DataFrame:
        version, base = self._commits(as_of)
        if version == 0:
            return self.spark.createDataFrame([], LANDED_SCHEMA)
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return log.where((F.col("version") <= version) & (F.col("version") >= base)).select(*LANDED_COLUMNS)

    def read(self, as_of: int | None = None) -> DataFrame:
        """The latest record per trade, now or as it was after the merge that made version ``as_of``."""
        return latest_records(self.committed_log(as_of)).select(*LANDED_COLUMNS)

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Records that version ``until`` (default: the newest) holds and version ``since`` did not."""
        return self.read(until).exceptAll(self.read(since))

    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Merge one landed batch; the newest load of each trade wins, ties keep the stored row."""
        version = self.head() + 1
        winners, _ = winners_against(self.committed_log(), batch)
        winners.write.mode("overwrite").parquet(os.path.join(self.log_path, f"version={version}"))
        self._commit(version, batch_id, base=False)
        return self.read()

    def compact(self) -> DataFrame:
        """Write the current table as a new base version; later reads start from it."""
        version = self.head() + 1
        self.read().write.mode("overwrite").parquet(os.path.join(self.log_path, f"version={version}"))
        self._commit(version, "compaction", base=True)
        return self.read()

    def _commit(self, version: int, batch_id: str, base: bool) -> None:
        self.spark.createDataFrame([(version, batch_id, base)], COMMIT_SCHEMA).write.mode("append").parquet(
            self.commit_path
        )
