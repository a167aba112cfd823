"""Alert reports and their export jobs over one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, ScreenConfig
from ledgerguard.functions.columns import ntz_literal
from ledgerguard.operators import alerts, restatement
from ledgerguard.operators.ledger_quality import ledger_constraints as constraint_report
from ledgerguard.plans import enrichment, inputs
from ledgerguard.sources import sinks, tables
from ledgerguard.sources.ledger import current_ledger


def tbml_vendor_alerts(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Vendors flagged for trade-based money laundering, most severe first."""
    return alerts.tbml_vendor_alerts(inputs.ledger(spark, data_dir), cfg)


def structuring_alerts(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Near-threshold trades of vendors with two or more of them."""
    return alerts.structuring_alerts(inputs.ledger(spark, data_dir, persist=True), cfg)


def country_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor country: activity, value, fraud rate, deviation and running value."""
    return alerts.country_risk_summary(inputs.ledger(spark, data_dir))


def commodity_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades priced more than two standard deviations from their commodity's mean."""
    return alerts.commodity_price_anomalies(inputs.ledger(spark, data_dir, persist=True))


def worst_price_anomalies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k trades priced furthest from their commodity's mean."""
    return alerts.worst_price_anomalies(commodity_price_anomalies(spark, data_dir), k)


def vendor_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 vendor-days by trade count relative to the vendor's mean active day."""
    return alerts.vendor_daily_spikes(inputs.ledger(spark, data_dir))


def vendor_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and value of each vendor over the seven days that end on a trading day."""
    return alerts.vendor_weekly_volume(inputs.ledger(spark, data_dir))


def alert_restatement_job(spark: SparkSession, data_dir: str, cut: str = "2024-07-01 00:00:00", out_dir: str | None = None,
                          cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Vendors whose alert, issued on what was loaded before ``cut``, rests on trades that have changed since.

    The added, changed and withdrawn trades behind it are written as ``ledger_changes``.
    """
    landed = tables.landed_ledger(inputs.prepare(spark), data_dir)
    then = sinks.materialize(current_ledger(landed.where(F.col("loaded_at") < ntz_literal(cut))), "earlier-ledger")
    now = sinks.materialize(current_ledger(landed), "current-ledger")
    path = os.path.join(sinks.output_root(spark, out_dir), "alert_restatement", "ledger_changes")
    changes = sinks.write_parquet(restatement.ledger_changes(then, now), path)
    return restatement.alert_restatements(then, now, changes, cfg)


def vendor_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """The vendor table, written as Parquet and returned as read back."""
    path = os.path.join(sinks.output_root(spark, out_dir), "vendors")
    return sinks.write_parquet(alerts.vendor_dimension(inputs.ledger(spark, data_dir), cfg), path)


def _written(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output string, row_count bigint")


def alert_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alert workload: constraint report, vendor table and four headed CSV reports.

    Returns one row per written output with the number of rows written.
    """
    root = os.path.join(sinks.output_root(spark, out_dir), "alert_reports")
    landed = tables.landed_ledger(inputs.prepare(spark), data_dir)
    sinks.write_parquet(constraint_report(landed), os.path.join(root, "ledger_constraints"))
    L = inputs.ledger(spark, data_dir, persist=True)
    counts = [("vendor_dimension", sinks.write_parquet(alerts.vendor_dimension(L), os.path.join(root, "vendor_dimension")).count())]
    for name, report in (
        ("tbml_vendor_alerts", alerts.tbml_vendor_alerts(L)),
        ("structuring_alerts", alerts.structuring_alerts(L)),
        ("country_risk_summary", alerts.country_risk_summary(L)),
        ("commodity_price_anomalies", alerts.commodity_price_anomalies(L)),
    ):
        counts.append((name, sinks.write_csv(report, os.path.join(root, name)).count()))
    L.unpersist()
    return _written(spark, counts)


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seven standard reports as headed CSV folders; one row per report with its row count."""
    root = os.path.join(sinks.output_root(spark, out_dir), "reports")
    L = inputs.ledger(spark, data_dir, persist=True)
    grid = enrichment.grid_frame(spark, data_dir)
    reports = (
        ("tbml_alerts", alerts.tbml_vendor_alerts(L)),
        ("structuring_alerts", alerts.structuring_alerts(L)),
        ("country_risk_summary", alerts.country_risk_summary(L)),
        ("commodity_anomalies", alerts.commodity_price_anomalies(L)),
        ("comtrade_comparison", enrichment.reconciliation_frame(spark, data_dir, L, grid)),
        ("comtrade_flows", grid),
        ("worldbank_risk_indicators", enrichment.country_indicator_composite(spark, data_dir)),
    )
    counts = [(name, sinks.write_csv(df, os.path.join(root, name)).count()) for name, df in reports]
    L.unpersist()
    return _written(spark, counts)
