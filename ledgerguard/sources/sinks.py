"""Writers for reports and tables, each read back so callers see what landed.

Outputs go under a caller-given root. Writes use ``mode('overwrite')`` so a
re-run replaces the earlier output instead of appending to it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_OUTPUT_SUBDIR = "ledgerguard"


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Where jobs write when the caller names no folder: under the session's warehouse."""
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, DEFAULT_OUTPUT_SUBDIR)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a new temporary folder; on a
    cluster that would be invisible to other machines, so it is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        master = context.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set on this session")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerguard-"))  # the setting itself is fixed by now
        path = context.getCheckpointDir()
    return path.rstrip("/")


CSV_OPTIONS = {
    "header": True,
    # Quotes and line breaks within a value read back as they were.
    "multiLine": True,
    "escape": '"',
    # Keep text exactly as stored and timestamps to the microsecond.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Headed CSV folder, replacing earlier contents; returns the rows read back."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Parquet table, replacing earlier contents; returns the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once, as Parquet in a new folder under ``checkpoint_root``, and return it read back.

    Later passes read only the columns they need instead of recomputing the
    plan, and losing an executor loses nothing.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
