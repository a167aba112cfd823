"""Data-quality views of the landed ledger: rule violations, corrections, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.sources.ledger import REQUIRED_FIELDS

CONSTRAINT_RULES = (
    "duplicate_row",
    "duplicate_transaction_id",
    *[f"null_{c}" for c in REQUIRED_FIELDS],
    "vendor_multiple_countries",
)


def versions(landed: DataFrame) -> DataFrame:
    """One row per delivered version (transaction_id, loaded_at), with its copy count and amount.

    Landed ledgers guarantee that rows equal in (transaction_id, loaded_at)
    are exact copies, so grouping on those two keys finds exact repeats while
    shuffling two columns and the amount instead of the whole row.
    """
    return landed.groupBy("transaction_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max("total_value_usd").alias("total_value_usd")
    )


def ledger_constraints(landed: DataFrame) -> DataFrame:
    """Eight rows: each rule of the ledger and how many violations it has.

    The ledger is shuffled once, by trade; the counts then travel with the far
    smaller (vendor, country) and vendor totals.
    """
    versions_seen = F.size(F.collect_set("loaded_at"))
    trades = landed.groupBy("transaction_id").agg(
        (F.count("*") - versions_seen).alias("duplicate_row"),
        (versions_seen >= 2).cast("bigint").alias("duplicate_transaction_id"),
        F.max_by(F.struct(*REQUIRED_FIELDS), "loaded_at").alias("current"),
    ).select(
        "duplicate_row", "duplicate_transaction_id", "current.vendor_id", "current.vendor_country",
        *[F.col(f"current.{c}").isNull().cast("bigint").alias(f"null_{c}") for c in REQUIRED_FIELDS],
    )
    counted = ["duplicate_row", "duplicate_transaction_id", *[f"null_{c}" for c in REQUIRED_FIELDS]]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted]
    vendors = trades.groupBy("vendor_id", "vendor_country").agg(*sums).groupBy("vendor_id").agg(
        *sums, F.count("vendor_country").alias("countries"))
    several = F.count_if(F.col("vendor_id").isNotNull() & (F.col("countries") >= 2))
    return vendors.agg(*sums, several.alias("vendor_multiple_countries")).unpivot(
        [], [*counted, "vendor_multiple_countries"], "rule", "violations")


def ledger_correction_audit(landed: DataFrame) -> DataFrame:
    """Trades delivered in two or more distinct versions: count, load span and money moved."""
    rows = versions(landed)
    per_id = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("total_value_usd", "loaded_at").alias("first_total"),
        F.max_by("total_value_usd", "loaded_at").alias("last_total"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "*", (F.col("last_total") - F.col("first_total")).alias("total_change")
    )


def late_arrival_report(landed: DataFrame, late_days: int = 14) -> DataFrame:
    """Per load month: rows, rows loaded more than ``late_days`` after the trade date, worst delay."""
    rows = landed.where(F.col("date").isNotNull())
    due = F.date_add(F.col("date"), late_days).cast("timestamp_ntz")
    return (
        rows.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("loaded_at") > due).alias("late_rows"),
            F.max(F.datediff(F.to_date("loaded_at"), F.col("date"))).cast("int").alias("max_delay_days"),
        )
        .select("load_month", "rows", "late_rows", (F.col("late_rows") * 100.0 / F.col("rows")).alias("late_pct"),
                "max_delay_days")
        .orderBy("load_month")
    )


def approx_vendors_by_country(ledger: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per country: exact trade count and a sketched count of distinct vendors, in one pass over the ledger."""
    return ledger.groupBy("vendor_country").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("vendor_id", log2_registers)).cast("bigint").alias("approx_vendors"),
    )


# Reference SQL (DuckDB dialect) over the landed ``trade_ledger`` view; tests
# compare the quality views with it.
LEDGER_CORRECTION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM trade_ledger)
SELECT transaction_id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(total_value_usd, loaded_at) AS first_total, arg_max_null(total_value_usd, loaded_at) AS last_total,
       arg_max_null(total_value_usd, loaded_at) - arg_min_null(total_value_usd, loaded_at) AS total_change
FROM d GROUP BY transaction_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > CAST(date AS TIMESTAMP) + INTERVAL 14 DAY) AS late_rows,
       100.0 * count(*) FILTER (WHERE loaded_at > CAST(date AS TIMESTAMP) + INTERVAL 14 DAY) / count(*) AS late_pct,
       CAST(max(date_diff('day', date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM trade_ledger WHERE date IS NOT NULL GROUP BY 1
"""

LEDGER_CONSTRAINTS_SQL = """
WITH d AS (SELECT *, count(*) OVER (PARTITION BY transaction_id, loaded_at) AS c FROM trade_ledger),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
                       FROM trade_ledger) WHERE rn = 1)
SELECT 'duplicate_row' AS rule, (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_ledger)) FROM trade_ledger) AS violations
UNION ALL SELECT 'duplicate_transaction_id', (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM trade_ledger)
                                              GROUP BY transaction_id HAVING count(*) >= 2))
UNION ALL SELECT 'null_date', (SELECT count(*) FROM cur WHERE date IS NULL)
UNION ALL SELECT 'null_vendor_id', (SELECT count(*) FROM cur WHERE vendor_id IS NULL)
UNION ALL SELECT 'null_vendor_country', (SELECT count(*) FROM cur WHERE vendor_country IS NULL)
UNION ALL SELECT 'null_commodity', (SELECT count(*) FROM cur WHERE commodity IS NULL)
UNION ALL SELECT 'null_volume_mt', (SELECT count(*) FROM cur WHERE volume_mt IS NULL)
UNION ALL SELECT 'vendor_multiple_countries', (SELECT count(*) FROM (SELECT vendor_id FROM cur
    WHERE vendor_id IS NOT NULL AND vendor_country IS NOT NULL GROUP BY vendor_id HAVING count(DISTINCT vendor_country) >= 2))
"""
