"""Alert reports against their reference SQL on the test folders (including the dirty one)."""

import pytest

from compare import assert_rows, duck
from ledgerguard.operators import alerts
from ledgerguard.sources import tables
from ledgerguard.sources.ledger import with_current_ledger

REPORTS = [
    (alerts.tbml_vendor_alerts, alerts.TBML_VENDOR_ALERTS_SQL, 1),
    (alerts.structuring_alerts, alerts.STRUCTURING_ALERTS_SQL, 1),
    (alerts.country_risk_summary, alerts.COUNTRY_RISK_SUMMARY_SQL, 1),
    (alerts.commodity_price_anomalies, alerts.COMMODITY_PRICE_ANOMALIES_SQL, 1),
    (alerts.vendor_daily_spikes, alerts.VENDOR_DAILY_SPIKES_SQL, 2),
    (alerts.vendor_dimension, alerts.VENDOR_DIMENSION_SQL, 2),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("report,sql,key", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, request, which, report, sql, key):
    data_dir = request.getfixturevalue(which)
    got = report(tables.ledger(spark, data_dir)).collect()
    expected = duck(data_dir).execute(with_current_ledger(sql)).fetchall()
    assert_rows(got, expected, key)


def test_tbml_order_is_tier_then_volume(spark, sf001):
    rows = alerts.tbml_vendor_alerts(tables.ledger(spark, sf001)).collect()
    order = {"HIGH": 0, "MEDIUM": 1, "LOW": 2, "CLEAN": 3}
    keys = [(order[r.tbml_risk_tier], -(r.total_volume_usd or 0)) for r in rows]
    assert keys == sorted(keys)


def test_structuring_example(spark):
    # Made-up rows: one vendor with amounts around the threshold band.
    df = spark.createDataFrame(
        [("a", "V", "X", 7499.99), ("b", "V", "X", 7500.0), ("c", "V", "X", 9999.99), ("d", "V", "X", 10000.0)],
        "transaction_id string, vendor_id string, vendor_country string, total_value_usd double",
    ).selectExpr("*", "date'2023-01-01' AS date", "'Wire' AS payment_method")
    rows = alerts.structuring_alerts(df).collect()
    assert sorted((r.transaction_id, r.near_ctr_count) for r in rows) == [("b", 2), ("c", 2)]


def test_cumulative_volume_ties_share_total(spark):
    df = spark.createDataFrame(
        [("A", "v1", 5e6), ("B", "v2", 3e6), ("C", "v3", 3e6)], "vendor_country string, vendor_id string, total_value_usd double"
    ).selectExpr("*", "1.0D AS unit_price_usd", "1.0D AS market_spot_price", "0 AS is_fraud")
    got = {r.vendor_country: r.cumulative_volume_musd for r in alerts.country_risk_summary(df).collect()}
    assert got == {"A": 5.0, "B": 11.0, "C": 11.0}


def test_anomalies_need_strictly_more_than_two_std(spark):
    prices = [1.0, 1.0, 1.0, 1.0, 6.0]
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(prices)], "transaction_id string, unit_price_usd double")
    df = df.selectExpr("*", "'G' AS commodity", "date'2023-01-01' AS date", "'V' AS vendor_id", "'X' AS vendor_country",
                       "1.0D AS market_spot_price", "0 AS is_fraud")
    assert alerts.commodity_price_anomalies(df).count() == 0
    const = df.withColumn("unit_price_usd", df.unit_price_usd * 0 + 3.0)
    assert alerts.commodity_price_anomalies(const).count() == 0
