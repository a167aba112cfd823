"""Ledger loading, validation and maintenance jobs over one data folder.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame; jobs that write take an output folder and default to one
under the session's warehouse directory.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerguard.functions.columns import month_key, ntz_literal
from ledgerguard.operators import harmonise, ledger_quality
from ledgerguard.plans import inputs
from ledgerguard.sources import sinks, tables
from ledgerguard.sources.ledger import (
    LANDED_COLUMNS,
    LEDGER_COLUMNS,
    current_ledger,
    latest_records,
    ledger_scan as scan_landed,
    quarantine,
)
from ledgerguard.sources.ledger_table import LedgerTable


def ledger_scan(spark: SparkSession, data_dir: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Every landed ledger row in the fixed schema: repeats and versions kept, text untouched."""
    inputs.prepare(spark)
    return scan_landed(spark, path or tables.table_path(data_dir, "trade_ledger"), fmt)


def ledger_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the key, required-field and one-country-per-vendor rules, one row per rule."""
    return ledger_quality.ledger_constraints(tables.landed_ledger(inputs.prepare(spark), data_dir))


def ledger_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades delivered in more than one distinct version."""
    return ledger_quality.ledger_correction_audit(tables.landed_ledger(inputs.prepare(spark), data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = 14) -> DataFrame:
    """Late-loaded records per load month."""
    return ledger_quality.late_arrival_report(tables.landed_ledger(inputs.prepare(spark), data_dir), late_days)


def approx_vendors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct-vendor counts per vendor country."""
    return ledger_quality.approx_vendors_by_country(inputs.ledger(spark, data_dir))


def attach_labels_to(frame: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join is_fraud and fraud_type by transaction_id, only for columns ``frame`` lacks."""
    missing = [c for c in ("is_fraud", "fraud_type") if c not in frame.columns]
    if not missing:
        return frame
    out = frame.join(labels.select("transaction_id", *missing), on="transaction_id", how="left")
    order = [c for c in LEDGER_COLUMNS if c in out.columns] + [c for c in out.columns if c not in LEDGER_COLUMNS]
    return out.select(*order)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ledger with its labels removed and attached again from the ledger."""
    L = inputs.ledger(spark, data_dir)
    return attach_labels_to(L.drop("is_fraud", "fraud_type"), L)


def scored_or_raw_scan(spark: SparkSession, data_dir: str, scored_path: str | None = None) -> DataFrame:
    """The scored ledger at ``scored_path`` if a table is there, else the current ledger; plus month."""
    source = None
    if scored_path:
        try:
            source = spark.read.parquet(scored_path)
        except AnalysisException:
            source = None
    if source is None:
        source = inputs.ledger(spark, data_dir)
    if "month" in source.columns:
        source = source.drop("month")
    return source.withColumn("month", month_key("date"))


def ledger_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate landed records, quarantine failures and write the current clean ledger.

    Writes under ``out_dir``: ``constraints`` (the rule report), ``quarantine``
    (current records failing a required field, with the rule) and ``ledger``
    (the clean current ledger with ``loaded_at``, replacing its contents).
    Returns the clean ledger as read back.
    """
    inputs.prepare(spark)
    root = os.path.join(sinks.output_root(spark, out_dir), "ledger_ingest")
    landed = tables.landed_ledger(spark, data_dir)
    sinks.write_parquet(ledger_quality.ledger_constraints(landed), os.path.join(root, "constraints"))
    sinks.write_parquet(quarantine(landed), os.path.join(root, "quarantine"))
    return sinks.write_parquet(current_ledger(landed, keep_loaded_at=True), os.path.join(root, "ledger"))


def ledger_harmonise_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current ledger written with countries, commodities and payment methods in their standard spelling.

    Values that no standard spelling covers are written beside it, with their trade counts.
    """
    root = os.path.join(sinks.output_root(spark, out_dir), "ledger_harmonise")
    spellings = harmonise.standard_spellings(tables.country_codes(inputs.prepare(spark), data_dir), tables.commodity_codes(spark, data_dir))
    ledger = sinks.write_parquet(harmonise.harmonise_ledger(inputs.ledger(spark, data_dir), spellings), os.path.join(root, "ledger"))
    sinks.write_parquet(harmonise.without_standard(ledger, spellings), os.path.join(root, "without_standard"))
    return ledger


def latest_records_frame(landed: DataFrame) -> DataFrame:
    """The latest delivery of every trade (required-field failures included)."""
    return latest_records(landed).select(*LANDED_COLUMNS)


def default_cuts(landed: DataFrame) -> list[dt.datetime]:
    """Yearly cut times ending at the last load, so the merged table covers every record."""
    last = landed.agg(F.max("loaded_at").alias("m")).first()["m"]
    if last is None:
        return []
    cuts = [dt.datetime(y, 1, 1) for y in range(2023, last.year + 1)]
    return [c for c in cuts if c < last] + [last]


def ledger_incremental_upsert(spark: SparkSession, data_dir: str, cuts: list | None = None,
                              out_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Merge successive load-time batches into the ledger table; the newest load of each trade wins.

    Batch i holds the records with ``loaded_at`` in (cut[i-1], cut[i]]. With
    ``table_dir`` the batches merge into that existing table; otherwise a new
    table starts empty under ``out_dir``. A quarantine list of stored records
    failing a required field is written beside the table after the last merge.
    """
    inputs.prepare(spark)
    landed = tables.landed_ledger(spark, data_dir)
    cuts = default_cuts(landed) if cuts is None else sorted(cuts)
    root = os.path.join(sinks.output_root(spark, out_dir), "ledger_upsert", f"run-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    table = LedgerTable(spark, table_dir or os.path.join(root, "table"))
    previous = None
    for cut in cuts:
        batch = landed.where(F.col("loaded_at") <= ntz_literal(cut))
        if previous is not None:
            batch = batch.where(F.col("loaded_at") > ntz_literal(previous))
        table.merge(batch, batch_id=str(cut))
        previous = cut
    result = table.read()
    sinks.write_parquet(quarantine(result), os.path.join(root, "quarantine"))
    return result.select(*LANDED_COLUMNS)
