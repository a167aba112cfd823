"""The alert reports compliance analysts review, as DataFrame functions of the ledger.

Each report is one hash aggregation on its key with map-side partial
aggregation, so a hub vendor holding a large share of rows costs no more than
any other key. Where rows must be joined back to their group's totals, the
totals are aggregated first and joined after a size check (never a window
partitioned by vendor over the raw ledger, which would put a hot vendor in
one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, ScreenConfig
from ledgerguard.functions.columns import near_threshold, normalise_country, price_deviation_pct
from ledgerguard.functions.joins import join_dimension

TBML_TIER_ORDER = ("HIGH", "MEDIUM", "LOW", "CLEAN")


def vendor_dimension(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Per (vendor, country as stored): trade count, total and mean value, sanctioned flag.

    The flag compares the normalised country with the normalised short list,
    so ' IRAN ' is flagged and 'Russian Federation' is not.
    """
    short = [n.strip().lower().replace(" ", "_").replace("-", "_") for n in cfg.short_sanctions_list]
    return (
        ledger.groupBy("vendor_id", "vendor_country")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.sum("total_value_usd").alias("total_value_usd"),
            F.avg("total_value_usd").alias("avg_value_usd"),
        )
        .withColumn("is_sanctioned", normalise_country("vendor_country").isin(short).cast("int"))
    )


def tbml_vendor_alerts(ledger: DataFrame, cfg: ScreenConfig = DEFAULT, ordered: bool = True) -> DataFrame:
    """Per vendor: activity, price deviation, sanctioned counterparties, near-threshold count and tier."""
    dev = price_deviation_pct()
    agg = ledger.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum("total_value_usd").alias("total_volume_usd"),
        F.avg(dev).alias("_avg_dev"),
        F.max(dev).alias("_max_dev"),
        F.max(F.col("vendor_country").isin(list(cfg.short_sanctions_list)).cast("int")).alias("any_sanctioned"),
        F.count_if(near_threshold(cfg=cfg)).alias("near_ctr_txns"),
    )
    tier = (
        F.when(F.col("any_sanctioned") == 1, "HIGH")
        .when((F.col("_avg_dev") > 20) | (F.col("near_ctr_txns") >= 3), "MEDIUM")
        .when(F.col("_avg_dev") > 5, "LOW")
        .otherwise("CLEAN")
    )
    out = agg.select(
        "vendor_id",
        "n_txns",
        "total_volume_usd",
        F.round("_avg_dev", 2).alias("avg_price_dev_pct"),
        F.round("_max_dev", 2).alias("max_price_dev_pct"),
        "any_sanctioned",
        "near_ctr_txns",
        tier.alias("tbml_risk_tier"),
    )
    if ordered:
        rank = F.array_position(F.array(*[F.lit(t) for t in TBML_TIER_ORDER]), F.col("tbml_risk_tier"))
        out = out.orderBy(rank, F.col("total_volume_usd").desc_nulls_last(), "vendor_id")
    return out


def structuring_alerts(ledger: DataFrame, cfg: ScreenConfig = DEFAULT, min_near: int = 2) -> DataFrame:
    """Near-threshold trades of vendors with at least ``min_near`` such trades over all time.

    Reads ``ledger`` twice (counts, then rows); persist it when it is derived.
    """
    near = ledger.where(near_threshold(cfg=cfg))
    counts = (
        near.groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("near_ctr_count"))
        .where(F.col("near_ctr_count") >= min_near)
    )
    return (
        join_dimension(near, counts, on="vendor_id", how="inner")
        .select(
            "transaction_id",
            "vendor_id",
            "vendor_country",
            "date",
            F.round("total_value_usd", 2).alias("total_value_usd"),
            "payment_method",
            "near_ctr_count",
        )
        .orderBy("vendor_id", "date", "transaction_id")
    )


def country_risk_summary(ledger: DataFrame) -> DataFrame:
    """Per vendor country: activity, value, fraud rate, price deviation and a running value total."""
    dev = price_deviation_pct()
    per_country = ledger.groupBy("vendor_country").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_distinct("vendor_id").alias("unique_vendors"),
        F.round(F.sum("total_value_usd") / 1e6, 3).alias("total_volume_musd"),
        F.round(F.avg("total_value_usd"), 2).alias("avg_txn_usd"),
        F.round(F.max("total_value_usd"), 2).alias("max_txn_usd"),
        F.sum("is_fraud").cast("bigint").alias("fraud_txns"),
        F.round(F.avg(dev), 2).alias("avg_price_dev_pct"),
    )
    # The running total runs over the per-country result (one row per country
    # string), never over the ledger itself. RANGE frame: ties share a total.
    running = Window.orderBy(F.col("total_volume_musd").desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_country.select(
        "vendor_country",
        "total_txns",
        "unique_vendors",
        "total_volume_musd",
        "avg_txn_usd",
        "max_txn_usd",
        "fraud_txns",
        F.round(F.try_divide(F.col("fraud_txns") * 100.0, F.col("total_txns")), 2).alias("fraud_rate_pct"),
        "avg_price_dev_pct",
        F.round(F.sum("total_volume_musd").over(running), 3).alias("cumulative_volume_musd"),
    ).orderBy(F.col("total_volume_musd").desc_nulls_last(), "vendor_country")


def commodity_price_anomalies(ledger: DataFrame, z_cut: float = 2.0) -> DataFrame:
    """Trades whose unit price is more than ``z_cut`` population std from the commodity mean.

    Reads ``ledger`` twice (statistics, then rows); persist it when it is derived.
    """
    stats = (
        ledger.where(F.col("unit_price_usd").isNotNull())
        .groupBy("commodity")
        .agg(F.avg("unit_price_usd").alias("_mean"), F.stddev_pop("unit_price_usd").alias("_std"))
        .where(F.col("_std") > 0)
    )
    z = F.abs(F.col("unit_price_usd") - F.col("_mean")) / F.col("_std")
    return (
        join_dimension(ledger.where(F.col("unit_price_usd").isNotNull()), stats, on="commodity", how="inner")
        .where(z > z_cut)
        .select(
            "transaction_id",
            "date",
            "vendor_id",
            "vendor_country",
            "commodity",
            F.round("unit_price_usd", 4).alias("unit_price_usd"),
            F.round("market_spot_price", 4).alias("market_spot_price"),
            F.round("_mean", 4).alias("commodity_mean_price"),
            F.round("_std", 4).alias("commodity_std_price"),
            F.round(z, 4).alias("z_score"),
            "is_fraud",
        )
        .orderBy(F.col("z_score").desc(), "transaction_id")
    )


def worst_price_anomalies(anomalies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` price anomalies furthest from their commodity's mean; ties by transaction_id."""
    return anomalies.orderBy(F.col("z_score").desc(), "transaction_id").limit(k).select(
        "transaction_id", "commodity", "unit_price_usd", "z_score")


def vendor_daily_spikes(ledger: DataFrame, ratio_cut: float = 3.0, top: int = 100) -> DataFrame:
    """Vendor-days with more than ``ratio_cut`` times the vendor's mean daily count; top ``top``.

    The per-vendor means are a window over the vendor-day aggregate, which has
    at most one row per vendor and calendar day, so no partition grows with
    the ledger.
    """
    daily = ledger.groupBy("vendor_id", "date").agg(
        F.count(F.lit(1)).alias("daily_txns"), F.sum("total_value_usd").alias("daily_volume")
    )
    per_vendor = Window.partitionBy("vendor_id")
    with_means = daily.select(
        "*",
        F.avg("daily_txns").over(per_vendor).alias("_mean_txns"),
        F.avg("daily_volume").over(per_vendor).alias("_mean_vol"),
    )
    ratio = F.try_divide(F.col("daily_txns"), F.col("_mean_txns"))
    return (
        with_means.where(ratio > ratio_cut)
        .select(
            "vendor_id",
            "date",
            "daily_txns",
            F.round("daily_volume", 2).alias("daily_volume_usd"),
            F.round("_mean_txns", 2).alias("mean_daily_txns"),
            F.round("_mean_vol", 2).alias("mean_daily_vol_usd"),
            F.round(ratio, 2).alias("txn_ratio"),
        )
        .orderBy(F.col("txn_ratio").desc(), "vendor_id", "date")
        .limit(top)
    )


def vendor_weekly_volume(ledger: DataFrame, days: int = 7) -> DataFrame:
    """Per vendor and day with a trade: trades and value of the ``days`` calendar days that end on it.

    The frame runs over the vendor-day totals by date, so that days without
    trades count as days, and a vendor's partition has one row a day at most.
    """
    daily = ledger.groupBy("vendor_id", "date").agg(
        F.count("*").alias("txns"), F.sum("total_value_usd").alias("value"))
    last_days = Window.partitionBy("vendor_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily.select(
        "vendor_id", "date", F.sum("txns").over(last_days).alias("txns_7d"), F.sum("value").over(last_days).alias("volume_7d_usd"))


# Reference SQL (DuckDB dialect) over the current-ledger view ``L``; tests
# compare each report with it.
TBML_VENDOR_ALERTS_SQL = """
SELECT vendor_id, n_txns, total_volume_usd, round(avg_dev, 2) AS avg_price_dev_pct,
       round(max_dev, 2) AS max_price_dev_pct, any_sanctioned, near_ctr_txns,
       CASE WHEN any_sanctioned = 1 THEN 'HIGH'
            WHEN avg_dev > 20 OR near_ctr_txns >= 3 THEN 'MEDIUM'
            WHEN avg_dev > 5 THEN 'LOW' ELSE 'CLEAN' END AS tbml_risk_tier
FROM (
  SELECT vendor_id, count(*) AS n_txns, sum(total_value_usd) AS total_volume_usd,
         avg(abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) * 100) AS avg_dev,
         max(abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) * 100) AS max_dev,
         max(CASE WHEN vendor_country IN ('Sanctioned_Proxy_Alpha','Sanctioned_Proxy_Beta','Iran',
             'North Korea','Russia','Syria','Cuba') THEN 1 ELSE 0 END) AS any_sanctioned,
         count(*) FILTER (WHERE total_value_usd >= 7500 AND total_value_usd < 10000) AS near_ctr_txns
  FROM L GROUP BY vendor_id)
"""

STRUCTURING_ALERTS_SQL = """
WITH near AS (SELECT * FROM L WHERE total_value_usd >= 7500 AND total_value_usd < 10000),
c AS (SELECT vendor_id, count(*) AS near_ctr_count FROM near GROUP BY vendor_id HAVING count(*) >= 2)
SELECT transaction_id, vendor_id, vendor_country, date, round(total_value_usd, 2) AS total_value_usd,
       payment_method, near_ctr_count
FROM near JOIN c USING (vendor_id)
"""

COUNTRY_RISK_SUMMARY_SQL = """
WITH c AS (
  SELECT vendor_country, count(*) AS total_txns, count(DISTINCT vendor_id) AS unique_vendors,
         round(sum(total_value_usd) / 1e6, 3) AS total_volume_musd,
         round(avg(total_value_usd), 2) AS avg_txn_usd, round(max(total_value_usd), 2) AS max_txn_usd,
         CAST(sum(is_fraud) AS BIGINT) AS fraud_txns,
         round(avg(abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) * 100), 2) AS avg_price_dev_pct
  FROM L GROUP BY vendor_country)
SELECT vendor_country, total_txns, unique_vendors, total_volume_musd, avg_txn_usd, max_txn_usd, fraud_txns,
       round(100.0 * fraud_txns / total_txns, 2) AS fraud_rate_pct, avg_price_dev_pct,
       round(sum(total_volume_musd) OVER (ORDER BY total_volume_musd DESC
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 3) AS cumulative_volume_musd
FROM c
"""

COMMODITY_PRICE_ANOMALIES_SQL = """
WITH s AS (SELECT commodity, avg(unit_price_usd) AS m, stddev_pop(unit_price_usd) AS sd
           FROM L WHERE unit_price_usd IS NOT NULL GROUP BY commodity HAVING stddev_pop(unit_price_usd) > 0)
SELECT transaction_id, date, vendor_id, vendor_country, commodity, round(unit_price_usd, 4) AS unit_price_usd,
       round(market_spot_price, 4) AS market_spot_price, round(m, 4) AS commodity_mean_price,
       round(sd, 4) AS commodity_std_price, round(abs(unit_price_usd - m) / sd, 4) AS z_score, is_fraud
FROM L JOIN s USING (commodity)
WHERE unit_price_usd IS NOT NULL AND abs(unit_price_usd - m) / sd > 2
"""

VENDOR_DAILY_SPIKES_SQL = """
WITH d AS (SELECT vendor_id, date, count(*) AS daily_txns, sum(total_value_usd) AS daily_volume
           FROM L GROUP BY vendor_id, date),
s AS (SELECT vendor_id, avg(daily_txns) AS mt, avg(daily_volume) AS mv FROM d GROUP BY vendor_id)
SELECT vendor_id, date, daily_txns, round(daily_volume, 2) AS daily_volume_usd, round(mt, 2) AS mean_daily_txns,
       round(mv, 2) AS mean_daily_vol_usd, round(daily_txns / mt, 2) AS txn_ratio
FROM d JOIN s USING (vendor_id)
WHERE daily_txns / mt > 3
ORDER BY txn_ratio DESC, vendor_id, date
LIMIT 100
"""

VENDOR_DIMENSION_SQL = """
SELECT vendor_id, vendor_country, count(*) AS total_txns, sum(total_value_usd) AS total_value_usd,
       avg(total_value_usd) AS avg_value_usd,
       CASE WHEN replace(replace(lower(trim(vendor_country, ' \t\n\r')), ' ', '_'), '-', '_') IN
            ('sanctioned_proxy_alpha','sanctioned_proxy_beta','iran','north_korea','russia','syria','cuba')
            THEN 1 ELSE 0 END AS is_sanctioned
FROM L GROUP BY vendor_id, vendor_country
"""

VENDOR_WEEKLY_VOLUME_SQL = """
SELECT d.vendor_id, d.date, count(*) AS txns_7d, sum(L.total_value_usd) AS volume_7d_usd
FROM (SELECT DISTINCT vendor_id, date FROM L) d
JOIN L ON L.vendor_id = d.vendor_id AND L.date BETWEEN d.date - 6 AND d.date
GROUP BY d.vendor_id, d.date
"""
