"""What changed between two states of the ledger, trade by trade, and what that does to the vendors' alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, ScreenConfig
from ledgerguard.operators.alerts import tbml_vendor_alerts
from ledgerguard.sources.ledger import LEDGER_COLUMNS


def ledger_changes(then: DataFrame, now: DataFrame) -> DataFrame:
    """(vendor_id, transaction_id, change) for every trade that a vendor gained, lost or has with other values.

    A trade that moved to another vendor is WITHDRAWN from one and ADDED to the
    other. NULL equals NULL.
    """
    others = [name for name in LEDGER_COLUMNS if name not in ("transaction_id", "vendor_id")]
    values = F.struct(*others)
    keys = ["vendor_id", "transaction_id"]
    before = then.select(*keys, values.alias("before"))
    after = now.select(*keys, values.alias("after"))
    change = F.when(F.col("before").isNull(), "ADDED").when(F.col("after").isNull(), "WITHDRAWN").when(
        ~F.col("before").eqNullSafe(F.col("after")), "CHANGED")
    return before.join(after, keys, "full").select(*keys, change.alias("change")).where("change IS NOT NULL")


def alert_restatements(then: DataFrame, now: DataFrame, changes: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Vendors with changed trades: how many, and their traded value and alert tier in both states."""
    counts = changes.groupBy("vendor_id").agg(
        *(F.count_if(F.col("change") == kind).alias(f"{kind.lower()}_txns") for kind in ("ADDED", "CHANGED", "WITHDRAWN")))

    def rated(ledger: DataFrame, when: str) -> DataFrame:
        return tbml_vendor_alerts(ledger, cfg, ordered=False).select(
            "vendor_id", F.col("total_volume_usd").alias(f"value_{when}"), F.col("tbml_risk_tier").alias(f"tier_{when}"))

    return counts.join(rated(then, "then"), "vendor_id", "left").join(rated(now, "now"), "vendor_id", "left").select(
        "vendor_id", "added_txns", "changed_txns", "withdrawn_txns", "value_then", "value_now", "tier_then", "tier_now")
