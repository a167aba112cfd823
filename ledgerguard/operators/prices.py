"""Market prices from quote snapshots: latest spot, daily history, validation and gaps.

Quotes are long ``(ticker, ts, close)`` rows; the commodity lookup maps a
ticker to its commodity and unit factor. "Latest" is ``max_by`` over
``(ts, close)``, so a later same-day snapshot wins and ties take the greater
close, in one hash aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.functions.columns import cap, ntz_literal
from ledgerguard.functions.joins import join_dimension

AS_OF = dt.date(2024, 12, 31)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def spot_price_latest(quotes: DataFrame, commodities: DataFrame, as_of=AS_OF, lookback_days: int = 5) -> DataFrame:
    """Per commodity: last non-NULL close in ``[as_of - (lookback-1) days, as_of + 1 day)`` x unit factor."""
    as_of = _as_date(as_of)
    start = dt.datetime.combine(as_of - dt.timedelta(days=lookback_days - 1), dt.time())
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    recent = (
        quotes.where(F.col("close").isNotNull() & (F.col("ts") >= ntz_literal(start))
                     & (F.col("ts") < ntz_literal(end)))
        .groupBy("ticker")
        .agg(F.max_by("close", F.struct("ts", "close")).alias("close"))
    )
    return commodities.join(recent, on="ticker", how="left").select(
        "commodity", "ticker", F.round(F.col("close") * F.col("unit_factor"), 4).alias("spot_price")
    )


def daily_closes(quotes: DataFrame, commodities: DataFrame, start, end) -> DataFrame:
    """Per (date, commodity): the non-NULL close with the latest ts on that date."""
    start, end = _as_date(start), _as_date(end)
    q = quotes.where(F.col("close").isNotNull()).withColumn("date", F.to_date("ts"))
    q = q.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    return (
        join_dimension(q, commodities.select("ticker", "commodity"), on="ticker", how="inner")
        .groupBy("date", "commodity")
        .agg(F.max_by("close", F.struct("ts", "close")).alias("close"))
    )


def spot_price_history(quotes: DataFrame, commodities: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """One row per quoted date, one column per commodity of the lookup."""
    names = [r["commodity"] for r in commodities.select("commodity").orderBy("commodity").collect()]
    ordered = [n for n in ("Gold_Bullion", "Silver_Ingot", "Copper_Cathode", "Aluminum_Ingot") if n in names]
    ordered += [n for n in names if n not in ordered]
    closes = daily_closes(quotes, commodities, start, end)
    return (
        closes.groupBy("date")
        .agg(*[F.max(F.when(F.col("commodity") == n, F.col("close"))).alias(n) for n in ordered])
        .orderBy("date")
    )


def spot_price_validation(ledger: DataFrame, spot: DataFrame, tolerance_pct: float = 5.0) -> DataFrame:
    """Ledger mean recorded spot per commodity against the market spot; DRIFT beyond the tolerance."""
    avg = ledger.groupBy("commodity").agg(F.round(F.avg("market_spot_price"), 4).alias("ledger_avg_spot"))
    market = spot.where(F.col("spot_price").isNotNull()).select("commodity", F.col("spot_price").alias("market_spot"))
    deviation = F.try_divide(F.abs(F.col("ledger_avg_spot") - F.col("market_spot")), F.col("market_spot")) * 100.0
    return join_dimension(avg, market, on="commodity", how="inner").select(
        "commodity",
        "ledger_avg_spot",
        "market_spot",
        F.round(deviation, 2).alias("deviation_pct"),
        F.when(deviation > tolerance_pct, "DRIFT").otherwise("OK").alias("status"),
    )


def quotes_as_of(quotes: DataFrame, commodities: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Per commodity and date: the spot price that ``spot_price_latest`` gives as of that date.

    Each day's last close is carried onto the dates that may still look back to
    it, so trades find their price by equality; later quotes cannot reach them.
    """
    last_close = quotes.where(F.col("close").isNotNull()).groupBy("ticker", F.to_date("ts").alias("day")).agg(
        F.max(F.struct("ts", "close")).alias("quote"))
    seen_from = F.sequence(F.col("day"), F.date_add("day", lookback_days - 1))
    latest = last_close.select("ticker", "quote", F.explode(seen_from).alias("date")).groupBy("ticker", "date").agg(
        F.max("quote").alias("quote"))
    return latest.join(commodities, on="ticker").select(
        "commodity", "date", F.round(F.col("quote.close") * F.col("unit_factor"), 4).alias("market_price"))


def invoice_market_check(ledger: DataFrame, quotes: DataFrame, commodities: DataFrame, cap_pct: float = 100.0) -> DataFrame:
    """Every trade's invoiced and recorded price against the market quote of its date.

    Deviations are signed (above 0 is over-invoicing) and NULL without a price
    on either side; a recorded price of 0 means missing.
    """
    listed = join_dimension(ledger, commodities.select("commodity").distinct(), on="commodity", how="inner")

    def deviation(price):
        return F.try_divide((price - F.col("market_price")) * 100.0, F.col("market_price"))

    invoiced = deviation(F.col("unit_price_usd"))
    recorded = deviation(F.when(F.col("market_spot_price") != 0, F.col("market_spot_price")))
    return join_dimension(listed, quotes_as_of(quotes, commodities), on=["commodity", "date"]).select(
        "transaction_id", "date", "vendor_id", "commodity", "unit_price_usd", "market_spot_price", "market_price",
        F.round(invoiced, 4).alias("invoice_dev_pct"), F.round(recorded, 4).alias("recorded_dev_pct"),
        F.round(cap(F.abs(invoiced), cap_pct), 4).alias("market_delta_score"))


def quote_gaps_report(quotes: DataFrame, commodities: DataFrame, start="2022-01-01", end="2024-12-31") -> DataFrame:
    """Weekdays in the range on which a commodity's ticker has no non-NULL close."""
    start, end = _as_date(start), _as_date(end)
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    calendar = commodities.select("commodity", "ticker", F.explode(days).alias("date")).where(
        F.weekday("date") < 5
    )
    quoted = (
        quotes.where(F.col("close").isNotNull())
        .select("ticker", F.to_date("ts").alias("date"))
        .where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
        .distinct()
    )
    return calendar.join(quoted, on=["ticker", "date"], how="left_anti").select("commodity", "ticker", "date").orderBy(
        "commodity", "date"
    )


# Reference SQL (DuckDB dialect) for the default parameters; tests compare
# the quote queries with it.
SPOT_PRICE_LATEST_SQL = """
WITH q AS (SELECT ticker, arg_max(close, (ts, close)) AS close FROM quotes
           WHERE close IS NOT NULL AND ts >= TIMESTAMP '2024-12-27 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
           GROUP BY ticker)
SELECT c.commodity, c.ticker, round(q.close * c.unit_factor, 4) AS spot_price
FROM commodity_codes c LEFT JOIN q USING (ticker)
"""

SPOT_PRICE_HISTORY_SQL = """
WITH d AS (SELECT c.commodity, CAST(q.ts AS DATE) AS date, arg_max(q.close, (q.ts, q.close)) AS close
           FROM quotes q JOIN commodity_codes c USING (ticker)
           WHERE q.close IS NOT NULL AND CAST(q.ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
           GROUP BY 1, 2)
SELECT date, max(close) FILTER (WHERE commodity = 'Gold_Bullion') AS Gold_Bullion,
       max(close) FILTER (WHERE commodity = 'Silver_Ingot') AS Silver_Ingot,
       max(close) FILTER (WHERE commodity = 'Copper_Cathode') AS Copper_Cathode,
       max(close) FILTER (WHERE commodity = 'Aluminum_Ingot') AS Aluminum_Ingot
FROM d GROUP BY date
"""

QUOTE_GAPS_REPORT_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
              WHERE isodow(d) <= 5),
quoted AS (SELECT DISTINCT ticker, CAST(ts AS DATE) AS date FROM quotes WHERE close IS NOT NULL)
SELECT c.commodity, c.ticker, days.date FROM commodity_codes c, days
WHERE NOT EXISTS (SELECT 1 FROM quoted q WHERE q.ticker = c.ticker AND q.date = days.date)
"""

SPOT_PRICE_VALIDATION_SQL = """
WITH q AS (SELECT ticker, arg_max(close, (ts, close)) AS close FROM quotes
           WHERE close IS NOT NULL AND ts >= TIMESTAMP '2024-12-27 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
           GROUP BY ticker),
spot AS (SELECT c.commodity, round(q.close * c.unit_factor, 4) AS market_spot FROM commodity_codes c JOIN q USING (ticker)),
led AS (SELECT commodity, round(avg(market_spot_price), 4) AS ledger_avg_spot FROM L GROUP BY commodity)
SELECT commodity, ledger_avg_spot, market_spot,
       round(abs(ledger_avg_spot - market_spot) / market_spot * 100, 2) AS deviation_pct,
       CASE WHEN abs(ledger_avg_spot - market_spot) / market_spot * 100 > 5.0 THEN 'DRIFT' ELSE 'OK' END AS status
FROM led JOIN spot USING (commodity)
"""

INVOICE_MARKET_CHECK_SQL = """
WITH q AS (SELECT c.commodity, q.ts, q.close, round(q.close * c.unit_factor, 4) AS price
           FROM quotes q JOIN commodity_codes c USING (ticker) WHERE close IS NOT NULL),
days AS (SELECT DISTINCT commodity, date FROM L),
m AS (SELECT d.commodity, d.date, arg_max(q.price, (q.ts, q.close)) AS market_price
      FROM days d JOIN q ON q.commodity = d.commodity AND q.ts >= d.date - INTERVAL 4 DAY AND q.ts < d.date + INTERVAL 1 DAY
      GROUP BY 1, 2),
r AS (SELECT L.*, m.market_price, 100 * (unit_price_usd - market_price) / nullif(market_price, 0) AS i,
             100 * (nullif(market_spot_price, 0) - market_price) / nullif(market_price, 0) AS s
      FROM L LEFT JOIN m ON m.commodity = L.commodity AND m.date = L.date
      WHERE L.commodity IN (SELECT commodity FROM commodity_codes))
SELECT transaction_id, date, vendor_id, commodity, unit_price_usd, market_spot_price, market_price,
       round(i, 4) AS invoice_dev_pct, round(s, 4) AS recorded_dev_pct,
       CASE WHEN i IS NOT NULL THEN round(least(100, abs(i)), 4) END AS market_delta_score FROM r
"""
