"""Ledger validation, audit and maintenance jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_rows, duck
from ledgerguard.operators import ledger_quality
from ledgerguard.plans import ledger_jobs
from ledgerguard.sources import tables
from ledgerguard.sources.sinks import CSV_OPTIONS
from ledgerguard.sources.ledger import LANDED_COLUMNS, current_ledger, read_landed_csv

QUALITY = [
    (ledger_quality.ledger_constraints, ledger_quality.LEDGER_CONSTRAINTS_SQL, 1),
    (ledger_quality.ledger_correction_audit, ledger_quality.LEDGER_CORRECTION_AUDIT_SQL, 1),
    (ledger_quality.late_arrival_report, ledger_quality.LATE_ARRIVAL_REPORT_SQL, 1),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("view,sql,key", QUALITY, ids=[q[0].__name__ for q in QUALITY])
def test_quality_views_match_sql(spark, request, which, view, sql, key):
    data_dir = request.getfixturevalue(which)
    got = view(tables.landed_ledger(spark, data_dir)).collect()
    assert_rows(got, duck(data_dir).execute(sql).fetchall(), key)


def test_current_ledger_matches_brute_force(spark, odd):
    got = tables.ledger(spark, odd).toPandas().sort_values("transaction_id")
    exp = brute.current_ledger(odd).sort_values("transaction_id")
    assert list(got["transaction_id"]) == list(exp["transaction_id"])
    assert (got["total_value_usd"].fillna(-1).values == exp["total_value_usd"].fillna(-1).values).all()


def test_ingest_laws(spark, odd):
    out = tempfile.mkdtemp(dir="/tmp")
    clean = ledger_jobs.ledger_ingest_job(spark, odd, out_dir=out)
    landed = tables.landed_ledger(spark, odd)
    assert clean.count() == clean.select("transaction_id").distinct().count()
    assert clean.select(*LANDED_COLUMNS).exceptAll(landed.select(*LANDED_COLUMNS)).count() == 0
    quarantined = spark.read.parquet(os.path.join(out, "ledger_ingest", "quarantine"))
    assert clean.count() + quarantined.count() == landed.select("transaction_id").distinct().count()
    assert set(r.rule for r in quarantined.select("rule").distinct().collect()) <= {
        "null_date", "null_vendor_id", "null_vendor_country", "null_commodity", "null_volume_mt"}


def test_upsert_independent_of_cuts_and_idempotent(spark, sf0001):
    landed = tables.landed_ledger(spark, sf0001)
    expected = ledger_jobs.latest_records_frame(landed)
    out = tempfile.mkdtemp(dir="/tmp")
    a = ledger_jobs.ledger_incremental_upsert(spark, sf0001, out_dir=out)
    cuts = [dt.datetime(2022, 7, 1), dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 2), dt.datetime(2030, 1, 1)]
    b = ledger_jobs.ledger_incremental_upsert(spark, sf0001, cuts=cuts, out_dir=out)
    for result in (a, b):
        assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
    # Replaying the last batch into the finished table changes nothing.
    table_dir = tempfile.mkdtemp(dir="/tmp")
    ledger_jobs.ledger_incremental_upsert(spark, sf0001, cuts=cuts, table_dir=table_dir)
    again = ledger_jobs.ledger_incremental_upsert(spark, sf0001, cuts=cuts[-1:], table_dir=table_dir)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_csv_scan_round_trip(spark, sf0001):
    landed = tables.landed_ledger(spark, sf0001)
    headers = ["Transaction_ID", "Date", "Vendor_ID", "Vendor_Country", "Commodity", "Volume_MT", "Market_Spot_Price",
               "Unit_Price_USD", "Total_Value_USD", "Payment_Method", "Is_Fraud_Ground_Truth", "Fraud_Type", "Loaded_At"]
    path = tempfile.mkdtemp(dir="/tmp")
    # Columns written in another order: the reader matches them by header name.
    renamed = landed.select(*[F.col(c).alias(h) for c, h in zip(LANDED_COLUMNS, headers)][::-1])
    renamed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    back = read_landed_csv(spark, path)
    assert back.count() == landed.count()
    assert back.exceptAll(landed).count() == 0


def test_scored_or_raw_falls_back_to_current_ledger(spark, sf0001):
    raw = ledger_jobs.scored_or_raw_scan(spark, sf0001, scored_path=os.path.join(tempfile.mkdtemp(dir="/tmp"), "none"))
    assert raw.count() == current_ledger(tables.landed_ledger(spark, sf0001)).count()
    assert raw.where(~F.col("month").rlike(r"^\d{4}-\d{2}$")).count() == 0


def test_compaction_keeps_the_table(spark, sf0001):
    from ledgerguard.sources.ledger_table import LedgerTable
    landed = tables.landed_ledger(spark, sf0001)
    table = LedgerTable(spark, tempfile.mkdtemp(dir="/tmp"))
    table.merge(landed.where("loaded_at < timestamp_ntz'2023-06-01 00:00:00'"), "first")
    before = table.read()
    after = table.compact()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    table.merge(landed, "rest")
    expected = ledger_jobs.latest_records_frame(landed)
    final = table.read()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_vendors_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    L = tables.ledger(spark, d)
    got = {r.vendor_country: (r.txn_count, r.approx_vendors) for r in ledger_quality.approx_vendors_by_country(L).collect()}
    exact = {r.vendor_country: (r.n, r.v) for r in
             L.groupBy("vendor_country").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("vendor_id").alias("v")).collect()}
    assert set(got) == set(exact)
    for c, (n, v) in exact.items():
        assert got[c][0] == n
        assert got[c][1] == v if v <= 100 else abs(got[c][1] - v) <= 0.05 * v


def test_ledger_scan_keeps_every_row(spark, odd):
    scanned = ledger_jobs.ledger_scan(spark, odd)
    raw = spark.read.parquet(os.path.join(odd, "trade_ledger.parquet"))
    assert scanned.count() == raw.count()
    assert scanned.columns == LANDED_COLUMNS
    doubles = ["volume_mt", "market_spot_price", "unit_price_usd", "total_value_usd"]
    assert scanned.where(" OR ".join(f"isnan({c})" for c in doubles)).count() == 0
