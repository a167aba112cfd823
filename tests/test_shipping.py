"""Shipping documents, market checks and exposure views: SQL over the input tables, and small made-up rows."""

import datetime as dt

import pytest

from compare import assert_rows, duck
from ledgerguard.operators import exposure
from ledgerguard.plans import enrichment
from ledgerguard.sources.ledger import with_current_ledger

LEDGER = "transaction_id string, date date, vendor_id string, vendor_country string, commodity string, " \
         "volume_mt double, total_value_usd double, is_fraud int"
BILLS = "bill_id bigint, transaction_id string, consignee_id string, shipped_mt double"
DAY = dt.date(2024, 3, 5)


def trade(number, vendor, country="Canada", volume=10.0, value=100.0, fraud=0, day=DAY):
    return (f"T{number}", day, vendor, country, "Gold", volume, value, fraud)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ghost_shipments_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    con.register("grid", enrichment.trade_flow_grid(spark, d).toPandas())
    expected = con.execute(with_current_ledger(exposure.GHOST_SHIPMENT_SCREEN_SQL)).fetchall()
    assert_rows(enrichment.ghost_shipment_screen(spark, d).collect(), expected, 3)


def test_exposure_history_keeps_empty_months(spark):
    ledger = spark.createDataFrame(
        [trade(1, "A", value=10.0, day=dt.date(2024, 1, 31)), trade(2, "A", value=50.0, day=dt.date(2024, 3, 1))], LEDGER)
    totals = spark.createDataFrame([
        (842, 124, 202401, "M", "71", 1000.0), (842, 124, 202402, "M", "71", 0.0), (842, 124, 202403, "M", "71", 500.0),
        (842, 124, 202403, "X", "71", 1.0), (842, 124, 202403, "M", "99", 1.0),
    ], "reporter_code int, partner_code int, period int, flow_code string, hs_chapter string, trade_value_usd double")
    countries = spark.createDataFrame([("Canada", 124), ("Proxy", None)], "country string, m49 int")
    commodities = spark.createDataFrame([("Gold", "71")], "commodity string, hs_chapter string")
    got = exposure.country_exposure_history(ledger, totals, countries, commodities).orderBy("country", "month").collect()
    assert [tuple(r) for r in got] == [
        ("Canada", "2024-01", 10.0, 1000.0, 0.01, None, "OK"),
        ("Canada", "2024-02", 0.0, 0.0, None, None, "NO_DATA"),
        ("Canada", "2024-03", 50.0, 500.0, 0.1, None, "HIGH"),
        *[("Proxy", f"2024-0{m}", 0.0, None, None, None, "NO_DATA") for m in (1, 2, 3)],
    ]
