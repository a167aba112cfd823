"""Outside-data queries: sanctions tokens, country indicators, trade statistics, market prices.

Each input is a landed table of raw responses or quotes; the queries parse
and aggregate them in Spark and, where asked, reconcile them with the ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.operators import exposure, indicators, prices, sanctions, trade_flows
from ledgerguard.operators.alerts import country_risk_summary as country_summary
from ledgerguard.operators.scoring import country_geopolitical_scores
from ledgerguard.plans import inputs
from ledgerguard.sources import sinks, tables

AS_OF = "2024-12-31"


def sanctions_list_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanctioned-country tokens of the landed list, with the seed jurisdictions."""
    return inputs.tokens(inputs.prepare(spark), data_dir)


def sanctions_flag_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor countries where the short list and the token score disagree."""
    return sanctions.sanctions_flag_disagreements(inputs.ledger(spark, data_dir), inputs.tokens(spark, data_dir))


def indicator_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent valid value per (indicator, country)."""
    return indicators.indicator_latest(tables.indicator_responses(inputs.prepare(spark), data_dir))


def indicator_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 country risk per latest indicator value."""
    return indicators.indicator_risk(indicator_latest(spark, data_dir))


def country_indicator_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five indicator values and risks per screened country, with their mean."""
    return indicators.country_indicator_composite(indicator_risk(spark, data_dir), tables.country_codes(spark, data_dir))


def country_indicator_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest values, risks and the composite, each written as headed CSV."""
    root = os.path.join(sinks.output_root(spark, out_dir), "country_indicators")
    outputs = (
        ("indicator_latest", indicator_latest(spark, data_dir)),
        ("indicator_risk", indicator_risk(spark, data_dir)),
        ("country_indicator_composite", country_indicator_composite(spark, data_dir)),
    )
    counts = [(name, sinks.write_csv(df, os.path.join(root, name)).count()) for name, df in outputs]
    return spark.createDataFrame(counts, "output string, row_count bigint")


def trade_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One official total per landed request."""
    return inputs.totals(inputs.prepare(spark), data_dir)


def grid_frame(spark: SparkSession, data_dir: str, reporter: int = 842, period: int = 2023,
               flow_code: str = "M") -> DataFrame:
    return trade_flows.trade_flow_grid(
        inputs.totals(spark, data_dir), tables.country_codes(spark, data_dir), tables.commodity_codes(spark, data_dir),
        reporter, period, flow_code,
    )


def trade_flow_grid(spark: SparkSession, data_dir: str, reporter: int = 842, period: int = 2023,
                    flow_code: str = "M") -> DataFrame:
    """Screened countries by HS chapter with the official values of one reporter, year and direction."""
    return grid_frame(inputs.prepare(spark), data_dir, reporter, period, flow_code)


def trade_flow_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country by chapter matrix of official values."""
    return trade_flows.trade_flow_pivot(grid_frame(inputs.prepare(spark), data_dir), inputs.chapter_codes(spark, data_dir))


def reconciliation_frame(spark: SparkSession, data_dir: str, ledger: DataFrame, grid: DataFrame) -> DataFrame:
    return trade_flows.trade_flow_reconciliation(ledger, grid, tables.commodity_codes(spark, data_dir))


def trade_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger value against official value per country and chapter."""
    L = inputs.ledger(spark, data_dir)
    return reconciliation_frame(spark, data_dir, L, grid_frame(spark, data_dir))


def trade_flow_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, reporter: int = 842,
                   period: int = 2023, flow_code: str = "M") -> DataFrame:
    """Grid, pivot and reconciliation written as headed CSV; one row per output."""
    root = os.path.join(sinks.output_root(spark, out_dir), "trade_flows")
    grid = grid_frame(inputs.prepare(spark), data_dir, reporter, period, flow_code)
    outputs = (
        ("trade_flow_grid", grid),
        ("trade_flow_pivot", trade_flows.trade_flow_pivot(grid, inputs.chapter_codes(spark, data_dir))),
        ("trade_flow_reconciliation", reconciliation_frame(spark, data_dir, inputs.ledger(spark, data_dir), grid)),
    )
    counts = [(name, sinks.write_csv(df, os.path.join(root, name)).count()) for name, df in outputs]
    return spark.createDataFrame(counts, "output string, row_count bigint")


def spot_price_latest(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Current spot price per commodity from the last five days of quotes."""
    inputs.prepare(spark)
    return prices.spot_price_latest(tables.quotes(spark, data_dir), tables.commodity_codes(spark, data_dir), as_of)


def spot_price_history(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = AS_OF) -> DataFrame:
    """Daily closes per commodity over a period."""
    inputs.prepare(spark)
    return prices.spot_price_history(tables.quotes(spark, data_dir), tables.commodity_codes(spark, data_dir), start, end)


def spot_price_validation(spark: SparkSession, data_dir: str, as_of: str = AS_OF, tolerance: float = 5.0) -> DataFrame:
    """Ledger recorded spot prices against the market spot, flagged for drift."""
    return prices.spot_price_validation(inputs.ledger(spark, data_dir), spot_price_latest(spark, data_dir, as_of), tolerance)


def market_price_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF,
                     tolerance: float = 5.0, start: str = "2024-01-01") -> DataFrame:
    """Latest spot, price history and validation written as headed CSV; one row per output."""
    root = os.path.join(sinks.output_root(spark, out_dir), "market_prices")
    outputs = (
        ("spot_price_latest", spot_price_latest(spark, data_dir, as_of)),
        ("spot_price_history", spot_price_history(spark, data_dir, start, as_of)),
        ("spot_price_validation", spot_price_validation(spark, data_dir, as_of, tolerance)),
    )
    counts = [(name, sinks.write_csv(df, os.path.join(root, name)).count()) for name, df in outputs]
    return spark.createDataFrame(counts, "output string, row_count bigint")


def quote_gaps_report(spark: SparkSession, data_dir: str, start: str = "2022-01-01", end: str = "2024-12-31") -> DataFrame:
    """Weekdays without a usable close per commodity."""
    inputs.prepare(spark)
    return prices.quote_gaps_report(tables.quotes(spark, data_dir), tables.commodity_codes(spark, data_dir), start, end)


def country_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per screened country: ledger activity, indicator composite, country score and HIGH chapters."""
    L = inputs.ledger(spark, data_dir, persist=True)
    countries = tables.country_codes(spark, data_dir)
    summary = country_summary(L).select(
        F.col("vendor_country").alias("country"), "total_txns", F.col("total_volume_musd")
    )
    geo = country_geopolitical_scores(
        L, tables.indicator_responses(spark, data_dir), inputs.totals(spark, data_dir), countries,
        inputs.chapter_codes(spark, data_dir),
    ).withColumnRenamed("vendor_country", "country")
    wb = country_indicator_composite(spark, data_dir).select("country", "composite_wb_risk")
    high = (
        reconciliation_frame(spark, data_dir, L, grid_frame(spark, data_dir))
        .groupBy("country")
        .agg(F.count_if(F.col("flag") == "HIGH").alias("high_chapters"))
    )
    return (
        countries.select("country")
        .join(summary, on="country", how="left")
        .join(geo, on="country", how="left")
        .join(wb, on="country", how="left")
        .join(high, on="country", how="left")
        .select(
            "country",
            F.coalesce("total_txns", F.lit(0)).cast("bigint").alias("total_txns"),
            F.coalesce("total_volume_musd", F.lit(0.0)).alias("total_volume_musd"),
            "geopolitical_risk_score",
            "composite_wb_risk",
            F.coalesce("high_chapters", F.lit(0)).cast("bigint").alias("high_chapters"),
        )
    )


def vendor_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors typed with several country strings, one row per spelling."""
    return exposure.vendor_country_spellings(tables.landed_ledger(inputs.prepare(spark), data_dir))


def trade_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger value against official imports per country, chapter and trade year."""
    return exposure.trade_share_by_year(
        inputs.ledger(spark, data_dir), inputs.totals(spark, data_dir), tables.country_codes(spark, data_dir),
        tables.commodity_codes(spark, data_dir),
    )


def country_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger value against official trade per screened country and month."""
    L = inputs.ledger(spark, data_dir, persist=True)
    monthly = trade_flows.trade_flow_totals(tables.monthly_trade_responses(spark, data_dir))
    return exposure.country_exposure_history(
        L, monthly, tables.country_codes(spark, data_dir), tables.commodity_codes(spark, data_dir))


def ghost_shipment_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors whose volumes are unusual for them, or an implausible share of official trade."""
    L = inputs.ledger(spark, data_dir, persist=True)
    return exposure.ghost_shipment_screen(L, grid_frame(spark, data_dir), tables.commodity_codes(spark, data_dir))


def invoice_market_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice and recorded spot price against the market quote of the trade date."""
    return prices.invoice_market_check(
        inputs.ledger(spark, data_dir), tables.quotes(spark, data_dir), tables.commodity_codes(spark, data_dir))
