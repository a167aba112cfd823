"""How well each alert rule and risk score finds labelled fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, SCORE_COLUMNS, ScreenConfig
from ledgerguard.functions.joins import join_dimension

RULES = ("structuring_alerts", "commodity_price_anomalies", "tbml_vendor_alerts")
DETECTORS = (*SCORE_COLUMNS, *RULES)


def flagged_trades(scored: DataFrame, outlier: Column, structuring: DataFrame, anomalies: DataFrame, vendors: DataFrame,
                   cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Every labelled trade with its label and one true or false column per detector.

    A score flags trades at or above the HIGH cut-off, the distance score those
    that ``outlier`` marks; the structuring and price rules flag the trades they
    list, the vendor rule all trades of vendors it rates HIGH or MEDIUM.
    """
    cut = dict(cfg.tier_cuts)["HIGH"]
    listed = structuring.select("transaction_id", F.lit(True).alias("_structuring")).join(
        anomalies.select("transaction_id", F.lit(True).alias("_anomaly")), "transaction_id", "full")
    rated = vendors.where(F.col("tbml_risk_tier").isin("HIGH", "MEDIUM")).select("vendor_id", F.lit(True).alias("_vendor"))
    flags = {name: F.col(name) >= cut for name in SCORE_COLUMNS} | {
        "mahalanobis_risk_score": outlier, "structuring_alerts": F.col("_structuring"),
        "commodity_price_anomalies": F.col("_anomaly"), "tbml_vendor_alerts": F.col("_vendor")}
    labelled = scored.where("is_fraud IS NOT NULL")
    return join_dimension(labelled.join(listed, "transaction_id", "left"), rated, on="vendor_id").select(
        "transaction_id", "is_fraud", *(F.coalesce(flags[name], F.lit(False)).alias(name) for name in DETECTORS))


def detector_effectiveness(flagged: DataFrame) -> DataFrame:
    """One row per detector: trades flagged, frauds among them, precision, recall, and frauds that it alone finds."""
    fraud = F.col("is_fraud") == 1
    alone = sum((F.col(name).cast("int") for name in DETECTORS), F.lit(0)) == 1
    counts = flagged.agg(F.count_if(fraud).alias("frauds"), *(
        F.struct(F.count_if(F.col(name)).alias("flagged"), F.count_if(F.col(name) & fraud).alias("caught"),
                 F.count_if(F.col(name) & fraud & alone).alias("sole")).alias(name) for name in DETECTORS))
    rows = counts.select("frauds", F.explode(F.array(*(
        F.struct(F.lit(name).alias("detector"), F.col(name).alias("n")) for name in DETECTORS))).alias("row"))
    return rows.select(
        "row.detector", F.col("row.n.flagged").alias("flagged_txns"), F.col("row.n.caught").alias("fraud_txns"),
        F.try_divide(F.col("row.n.caught") * 100.0, F.col("row.n.flagged")).alias("precision_pct"),
        F.try_divide(F.col("row.n.caught") * 100.0, F.col("frauds")).alias("recall_pct"),
        F.col("row.n.sole").alias("sole_fraud_txns"))
