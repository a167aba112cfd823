"""SQL functions, earlier versions of the ledger table, and ledgers with infinite amounts."""

import pytest
from pyspark.sql import functions as F

from compare import assert_rows
from ledgerguard.config import SHORT_SANCTIONS_LIST
from ledgerguard.functions.columns import risk_tier
from ledgerguard.functions.sql import register_screen_functions
from ledgerguard.operators import alerts, analytics
from ledgerguard.plans import inputs
from ledgerguard.sources import ledger, tables
from ledgerguard.sources.ledger_table import LedgerTable

TBML_WITH_FUNCTIONS = """
SELECT vendor_id, count(*) AS n_txns, sum(total_value_usd) AS total_volume_usd, round(avg(dev), 2) AS avg_price_dev_pct,
       round(max(dev), 2) AS max_price_dev_pct, max(sanctioned) AS any_sanctioned, count_if(near_threshold(total_value_usd)) AS near_ctr_txns,
       CASE WHEN max(sanctioned) = 1 THEN 'HIGH' WHEN avg(dev) > 20 OR count_if(near_threshold(total_value_usd)) >= 3 THEN 'MEDIUM'
            WHEN avg(dev) > 5 THEN 'LOW' ELSE 'CLEAN' END AS tbml_risk_tier
FROM (SELECT *, price_deviation_pct(unit_price_usd, market_spot_price) AS dev, CAST(vendor_country IN ({names}) AS INT) AS sanctioned FROM ledger)
GROUP BY vendor_id
"""


def test_sql_functions_state_the_rules(spark, odd):
    register_screen_functions(spark)
    L = inputs.ledger(spark, odd)
    L.createOrReplaceTempView("ledger")
    names = ", ".join(f"'{name}'" for name in SHORT_SANCTIONS_LIST)
    assert_rows(spark.sql(TBML_WITH_FUNCTIONS.format(names=names)).collect(), alerts.tbml_vendor_alerts(L, ordered=False).collect(), 1)
    scores = spark.createDataFrame([(s,) for s in (None, 0.0, 24.9, 25.0, 50.0, 74.9, 75.0, 100.0)], "s double")
    assert scores.where(F.expr("risk_tier(s)") != risk_tier("s")).count() == 0


def test_earlier_versions_of_the_table(spark, odd, tmp_path):
    landed = tables.landed_ledger(spark, odd)
    first, second = landed.where("loaded_at < TIMESTAMP_NTZ '2024-01-01'"), landed.where("loaded_at >= TIMESTAMP_NTZ '2024-01-01'")
    table = LedgerTable(spark, str(tmp_path))
    before = sorted(map(str, table.merge(first, "a").collect()))
    after = table.merge(second, "b")
    table.compact()
    assert sorted(map(str, table.read(as_of=1).collect())) == before
    winners = after.where("loaded_at >= TIMESTAMP_NTZ '2024-01-01'")
    assert sorted(map(str, table.changes(since=1).collect())) == sorted(map(str, winners.collect())) != []
    assert table.changes(since=2).count() == 0


@pytest.mark.parametrize("column", ["total_value_usd", "volume_mt", "unit_price_usd"])
def test_one_infinite_value_leaves_the_others_scored(spark, sf0001, column):
    L = inputs.ledger(spark, sf0001)
    odd_one = L.agg(F.min("transaction_id")).first()[0]
    spoilt = L.withColumn(column, F.when(F.col("transaction_id") == odd_one, float("inf")).otherwise(F.col(column)))
    S = inputs.scored(spark, sf0001, base=spoilt)
    assert S.where("mahalanobis_risk_score IS NULL OR isnan(mahalanobis_risk_score)").count() == 0
    assert analytics.top_risk_vendors(S).count() == min(50, S.select("vendor_id", "vendor_country").distinct().count())


def test_only_redelivered_trades_are_moved(spark, monkeypatch):
    rows = [("a", "v1", 1), ("a", "v2", 2), ("b", "v1", 1), (None, "v1", 3), (None, "v1", 3), ("c", "v1", 1)]
    landed = spark.createDataFrame(rows, "transaction_id string, vendor_id string, loaded_at int")
    expected = sorted(map(str, ledger.latest_records(landed).collect()))
    moved, latest = [], ledger.latest_records
    monkeypatch.setattr(ledger, "latest_records", lambda frame: moved.append(frame.count()) or latest(frame))
    assert sorted(map(str, ledger.latest_records_in_place(landed).collect())) == expected
    assert sorted(map(str, ledger.latest_records_in_place(landed, most=1).collect())) == expected
    assert moved == [4, 6]
