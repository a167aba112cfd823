"""The screen's rules as SQL functions, for analysts who write their own queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerguard.config import DEFAULT, ScreenConfig


def register_screen_functions(spark: SparkSession, cfg: ScreenConfig = DEFAULT) -> None:
    """Add ``price_deviation_pct``, ``near_threshold`` and ``risk_tier`` to the session, under the settings of ``cfg``.

    They are SQL expressions, which the optimizer inlines, so they cost no more
    than the rule written out.
    """
    tiers = " ".join(f"WHEN score >= {cut} THEN '{name}'" for name, cut in cfg.tier_cuts)
    rules = {
        "price_deviation_pct(unit_price DOUBLE, spot_price DOUBLE) RETURNS DOUBLE":
            "try_divide(abs(unit_price - spot_price), nullif(spot_price, 0D)) * 100D",
        "near_threshold(amount DOUBLE) RETURNS BOOLEAN":
            f"amount >= {cfg.near_lower}D AND amount < {cfg.ctr_threshold}D",
        "risk_tier(score DOUBLE) RETURNS STRING": f"CASE {tiers} ELSE 'LOW' END",
    }
    for signature, rule in rules.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {rule}")
