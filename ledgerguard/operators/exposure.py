"""Follow-up views of the screen: vendor country spellings, implausible volumes, and the ledger's share of trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.functions.columns import month_key, normalise_country
from ledgerguard.functions.joins import join_dimension
from ledgerguard.sources.ledger import latest_records


def vendor_country_spellings(landed: DataFrame) -> DataFrame:
    """Per (vendor, country as typed) for vendors whose current records carry two or more country strings.

    The vendors listed are exactly those the one-country-per-vendor rule
    counts. Each row shows how many of the vendor's current trades use that
    spelling, its share, and the normalised form, so a reviewer can tell a
    spelling variant (' Canada ' / 'CANADA') from a real second country.
    """
    current = latest_records(landed).where(F.col("vendor_id").isNotNull() & F.col("vendor_country").isNotNull())
    per_spelling = current.groupBy("vendor_id", "vendor_country").agg(F.count(F.lit(1)).alias("txn_count"))
    per_vendor = per_spelling.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("txn_count").alias("vendor_txns")
    ).where(F.col("spellings") >= 2)
    return join_dimension(per_spelling, per_vendor, on="vendor_id", how="inner").select(
        "vendor_id",
        "vendor_country",
        normalise_country("vendor_country").alias("normalised_country"),
        "txn_count",
        (F.col("txn_count") * 100.0 / F.col("vendor_txns")).alias("share_pct"),
        "spellings",
    )


def trade_share_by_year(ledger: DataFrame, totals: DataFrame, countries: DataFrame, commodities: DataFrame,
                        reporter: int = 842, flow_code: str = "M", high_ratio: float = 0.05) -> DataFrame:
    """Ledger value against official imports per (country, HS chapter, trade year).

    The reconciliation of a single period, repeated for every year the ledger
    and the official feed share: ratio = ledger / official (rounded to 6),
    HIGH above ``high_ratio``, NO_DATA without an official value.
    """
    chapter_of = commodities.select("commodity", "hs_chapter")
    ledger_sums = (
        join_dimension(ledger.select("vendor_country", "commodity", "date", "total_value_usd"), chapter_of,
                       on="commodity", how="inner")
        .groupBy(F.col("vendor_country").alias("country"), "hs_chapter", F.year("date").alias("period"))
        .agg(F.sum("total_value_usd").alias("ledger_value_usd"))
    )
    wanted = totals.where((F.col("reporter_code") == reporter) & (F.col("flow_code") == flow_code))
    official = (
        join_dimension(wanted.withColumnRenamed("partner_code", "m49"), countries.select("country", "m49"),
                       on="m49", how="inner")
        .groupBy("country", "hs_chapter", F.col("period").cast("int").alias("period"))
        .agg(F.sum("trade_value_usd").alias("official_value_usd"))
    )
    ratio = F.round(F.try_divide(F.col("ledger_value_usd"),
                                 F.when(F.col("official_value_usd") != 0, F.col("official_value_usd"))), 6)
    flag = F.when(ratio.isNull(), "NO_DATA").when(ratio > high_ratio, "HIGH").otherwise("OK")
    return (
        ledger_sums.join(official, on=["country", "hs_chapter", "period"], how="left")
        .select("country", "hs_chapter", "period", "ledger_value_usd", "official_value_usd", ratio.alias("ratio"),
                flag.alias("flag"))
        .orderBy("country", "hs_chapter", "period")
    )


def country_exposure_history(ledger: DataFrame, monthly_totals: DataFrame, countries: DataFrame,
                             commodities: DataFrame, reporter: int = 842, flow_code: str = "M",
                             high_ratio: float = 0.05) -> DataFrame:
    """Per screened country and month: ledger value against official trade, and the change of their ratio.

    Every month between the ledger's first and last trade has a row. The ratio
    covers only chapters with official trade in that month. Reads ``ledger``
    twice; persist it when it is derived.
    """
    first, last = ledger.agg(F.min("date"), F.max("date")).first()
    months = F.sequence(F.trunc(F.lit(first).cast("date"), "month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    calendar = countries.select("country", F.explode(months).alias("day")).select("country", month_key("day").alias("month"))
    invoiced = join_dimension(ledger, commodities.select("commodity", "hs_chapter"), on="commodity", how="inner").select(
        F.col("vendor_country").alias("country"), month_key("date").alias("month"), "hs_chapter",
        F.col("total_value_usd").alias("ledger"), F.lit(None).cast("double").alias("official"))
    wanted = monthly_totals.where((F.col("reporter_code") == reporter) & (F.col("flow_code") == flow_code)).join(
        commodities.select("hs_chapter").distinct(), on="hs_chapter", how="left_semi")
    official = wanted.join(countries, F.col("partner_code") == F.col("m49")).select(
        "country", F.format_string("%d-%02d", F.floor(F.col("period") / 100), F.col("period") % 100).alias("month"),
        "hs_chapter", F.lit(None).cast("double").alias("ledger"), F.col("trade_value_usd").alias("official"))
    per_chapter = invoiced.unionByName(official).groupBy("country", "month", "hs_chapter").agg(
        F.sum("ledger").alias("ledger"), F.sum("official").alias("official"))
    covered = F.col("official") > 0
    per_month = per_chapter.groupBy("country", "month").agg(
        F.sum("ledger").alias("ledger_value_usd"),
        F.sum("official").alias("official_value_usd"),
        F.round(F.sum(F.when(covered, F.coalesce("ledger", F.lit(0.0)))) / F.sum(F.when(covered, F.col("official"))), 6)
        .alias("ratio"),
    )
    before = F.lag("ratio").over(Window.partitionBy("country").orderBy("month"))
    flag = F.when(F.col("ratio").isNull(), "NO_DATA").when(F.col("ratio") > high_ratio, "HIGH").otherwise("OK")
    return calendar.join(per_month, on=["country", "month"], how="left").select(
        "country", "month", F.coalesce("ledger_value_usd", F.lit(0.0)).alias("ledger_value_usd"), "official_value_usd",
        "ratio", F.round(F.col("ratio") - before, 6).alias("ratio_change"), flag.alias("flag"))


def ghost_shipment_screen(ledger: DataFrame, grid: DataFrame, commodities: DataFrame, z_cut: float = 2.0,
                          high_ratio: float = 0.05) -> DataFrame:
    """Per vendor, country and HS chapter: volumes far from the vendor's own mean, and its share of official trade.

    Reads ``ledger`` twice (volume statistics, then rows); persist it when it is derived.
    """
    trades = join_dimension(ledger.select("vendor_id", "vendor_country", "commodity", "volume_mt", "total_value_usd"),
                            commodities.select("commodity", "hs_chapter"), on="commodity", how="inner")
    volumes = trades.groupBy("vendor_id", "commodity").agg(
        F.avg("volume_mt").alias("mean"),
        F.when(F.min("volume_mt") < F.max("volume_mt"), F.stddev_pop("volume_mt")).alias("spread"),
    )
    z = F.coalesce(F.try_divide(F.abs(F.col("volume_mt") - F.col("mean")), F.col("spread")), F.lit(0.0))
    official = grid.groupBy(F.col("country").alias("vendor_country"), "hs_chapter").agg(
        F.sum("trade_value_usd").alias("official_value_usd"))
    per_vendor = join_dimension(trades, volumes, on=["vendor_id", "commodity"]).withColumn("z", z).groupBy(
        "vendor_id", "vendor_country", "hs_chapter").agg(
        F.count("*").alias("txns"),
        F.count_if(F.col("z") > z_cut).alias("outlier_txns"),
        F.round(F.max("z"), 4).alias("max_z"),
        F.coalesce(F.sum("total_value_usd"), F.lit(0.0)).alias("ledger_value_usd"),
    )
    ratio = F.round(F.try_divide("ledger_value_usd", "official_value_usd"), 6)
    flag = F.when(F.col("ratio").isNull(), "NO_DATA").when(F.col("ratio") > high_ratio, "HIGH").otherwise("OK")
    return join_dimension(per_vendor, official, on=["vendor_country", "hs_chapter"]).select(
        "vendor_id", "vendor_country", "hs_chapter", "txns", "outlier_txns", "max_z", "ledger_value_usd",
        "official_value_usd", ratio.alias("ratio")).withColumn("flag", flag)


# Reference SQL (DuckDB dialect): the spellings list over the landed ``trade_ledger`` view.
VENDOR_COUNTRY_SPELLINGS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
                            FROM trade_ledger) WHERE rn = 1 AND vendor_id IS NOT NULL AND vendor_country IS NOT NULL),
s AS (SELECT vendor_id, vendor_country, count(*) AS txn_count FROM cur GROUP BY 1, 2),
v AS (SELECT vendor_id, count(*) AS spellings, sum(txn_count) AS vendor_txns FROM s GROUP BY 1 HAVING count(*) >= 2)
SELECT vendor_id, vendor_country,
       replace(replace(lower(trim(vendor_country, ' \t\n\r')), ' ', '_'), '-', '_') AS normalised_country,
       txn_count, txn_count * 100.0 / vendor_txns AS share_pct, spellings
FROM s JOIN v USING (vendor_id)
"""

# Reference SQL (DuckDB dialect) over L and the lookups: implausible volumes, with the official
# values of the default grid in ``grid``.
GHOST_SHIPMENT_SCREEN_SQL = """
WITH t AS (SELECT L.*, c.hs_chapter FROM L JOIN commodity_codes c USING (commodity)),
z AS (SELECT *, CASE WHEN min(volume_mt) OVER w = max(volume_mt) OVER w THEN 0
                     ELSE abs(volume_mt - avg(volume_mt) OVER w) / stddev_pop(volume_mt) OVER w END AS z
      FROM t WINDOW w AS (PARTITION BY vendor_id, commodity)),
v AS (SELECT vendor_id, vendor_country, hs_chapter, count(*) AS txns, count(*) FILTER (WHERE z > 2) AS outlier_txns,
             round(max(z), 4) AS max_z, coalesce(sum(total_value_usd), 0) AS ledger_value_usd FROM z GROUP BY 1, 2, 3),
r AS (SELECT v.*, g.trade_value_usd AS official_value_usd,
             round(ledger_value_usd / nullif(g.trade_value_usd, 0), 6) AS ratio
      FROM v LEFT JOIN grid g ON g.country = v.vendor_country AND g.hs_chapter = v.hs_chapter)
SELECT *, CASE WHEN ratio IS NULL THEN 'NO_DATA' WHEN ratio > 0.05 THEN 'HIGH' ELSE 'OK' END AS flag FROM r
"""
