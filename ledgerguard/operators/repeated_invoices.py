"""Goods that were probably invoiced twice: trades that agree in vendor and commodity and nearly in volume and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.functions.cells import amount_cell, amount_cells, day_cell, day_cells, within_share

LOT = ["vendor_id", "commodity", "date", "volume_mt"]

CELL_DAYS = 10


def matching_lots(lots: DataFrame, days: int, tolerance: float) -> DataFrame:
    """Pairs of different lots that match, each pair both ways, the second one's columns named ``other_...``.

    Lots meet in cells of neighbouring dates and volumes. The join is on
    equality of vendor, commodity and cell, so a vendor with a third of all
    trades is spread over its cells.
    """
    at_home = lots.select("*", day_cell(F.col("date"), CELL_DAYS).alias("day_cell"),
                          amount_cell(F.col("volume_mt"), tolerance).alias("volume_cell"))
    others = lots.select("vendor_id", "commodity", *(F.col(name).alias(f"other_{name}") for name in ("date", "volume_mt", "trades", "least_id")))
    searching = others.withColumn("day_cell", F.explode(day_cells(
        F.date_sub("other_date", days), F.date_add("other_date", days), CELL_DAYS))).withColumn(
        "volume_cell", F.explode(amount_cells(F.col("other_volume_mt"), tolerance)))
    different = (F.col("date") != F.col("other_date")) | (F.col("volume_mt") != F.col("other_volume_mt"))
    return at_home.join(searching, ["vendor_id", "commodity", "day_cell", "volume_cell"]).where(
        different & (F.abs(F.date_diff("date", "other_date")) <= days) & within_share(["volume_mt", "other_volume_mt"], tolerance))


def repeated_invoices(ledger: DataFrame, bills: DataFrame, days: int = 3, tolerance: float = 0.001) -> DataFrame:
    """Trades with at least one match: how many, the earliest one's id, and whether a bill of lading exists.

    Two trades match if vendor and commodity are equal, their dates are at most
    ``days`` apart and their volumes, both above 0, differ by at most
    ``tolerance`` of the greater one. Trades equal in all four are counted as
    one lot first, so that many copies of one invoice never form pairs. Trades
    without a positive, finite volume match nothing. Reads ``ledger`` three
    times; write it first when it is derived.
    """
    trades = ledger.where((F.col("volume_mt") > 0) & (F.col("volume_mt") < float("inf"))).select(
        "transaction_id", *LOT, "total_value_usd")
    lots = trades.groupBy(*LOT).agg(F.count("*").alias("trades"), F.min("transaction_id").alias("least_id"))
    others = matching_lots(lots, days, tolerance).groupBy(*LOT).agg(
        F.sum("other_trades").alias("other_trades"), F.min(F.struct("other_date", "other_least_id")).alias("earliest"))
    # The first trade of a lot has the lot's second as its earliest equal.
    seconds = trades.join(lots.where("trades > 1"), LOT).where("transaction_id != least_id").groupBy(*LOT).agg(
        F.min("transaction_id").alias("second_id"))
    matched = lots.join(others, LOT, "left").join(seconds, LOT, "left").where("trades > 1 OR other_trades > 0")
    equal = F.when(F.col("trades") > 1, F.struct(
        F.col("date").alias("date"),
        F.when(F.col("transaction_id") == F.col("least_id"), F.col("second_id")).otherwise(F.col("least_id")).alias("id")))
    near = F.when(F.col("earliest").isNotNull(), F.struct(
        F.col("earliest.other_date").alias("date"), F.col("earliest.other_least_id").alias("id")))
    billed = bills.select("transaction_id").distinct().withColumn("has_bill", F.lit(1))
    return trades.join(matched, LOT).join(billed, "transaction_id", "left").select(
        "transaction_id", "vendor_id", "commodity", "date", "volume_mt", "total_value_usd",
        (F.col("trades") - 1 + F.coalesce("other_trades", F.lit(0))).alias("matches"),
        F.array_min(F.array_compact(F.array(equal, near)))["id"].alias("earliest_match"),
        F.coalesce("has_bill", F.lit(0)).alias("has_bill"))


# Reference SQL (DuckDB dialect) over L and the bills; tests compare the screen with it.
REPEATED_INVOICES_SQL = """
SELECT a.transaction_id, a.vendor_id, a.commodity, a.date, a.volume_mt, a.total_value_usd, count(*) AS matches,
       arg_min(b.transaction_id, (b.date, b.transaction_id)) AS earliest_match,
       CASE WHEN a.transaction_id IN (SELECT transaction_id FROM shipping_bills) THEN 1 ELSE 0 END AS has_bill
FROM L a JOIN L b ON a.vendor_id = b.vendor_id AND a.commodity = b.commodity AND a.transaction_id != b.transaction_id
 AND abs(a.date - b.date) <= 3 AND a.volume_mt > 0 AND b.volume_mt > 0
 AND greatest(a.volume_mt, b.volume_mt) - least(a.volume_mt, b.volume_mt) <= 0.001 * greatest(a.volume_mt, b.volume_mt)
GROUP BY ALL
"""
