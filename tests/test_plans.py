"""Physical-plan properties: no Python evaluation, pruned scans, partitioned windows over the ledger."""

import re

import pytest

from ledgerguard.plans import dashboard, inputs, reports, risk

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    reports.tbml_vendor_alerts, reports.structuring_alerts, reports.country_risk_summary,
    reports.commodity_price_anomalies, reports.vendor_daily_spikes, risk.score_mahalanobis,
    risk.score_sanctions, risk.score_geopolitical, dashboard.top_risk_vendors,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = executed(query(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scored_ledger_has_no_python_evaluation(spark, sf0001):
    plan = executed(inputs.scored(spark, sf0001, materialized=False))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scan_reads_only_needed_columns(spark, sf0001):
    spark.catalog.clearCache()  # a cached full ledger from another test would stand in for the scan
    plan = executed(reports.tbml_vendor_alerts(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transaction_id" in line]
    assert scans
    for line in scans:
        read = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        assert "fraud_type" not in read and "payment_method" not in read


def test_ledger_windows_are_partitioned(spark, sf0001):
    plan = executed(reports.tbml_vendor_alerts(spark, sf0001))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all("[transaction_id" in line for line in windows)


def test_vendor_scores_are_broadcast_not_shuffled_with_the_ledger(spark, sf0001):
    plan = executed(risk.score_smurfing(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_broadcast_guard_falls_back_beyond_the_bound(spark):
    from ledgerguard.functions.joins import broadcast_if_small
    small = spark.range(10)
    big = spark.range(50)
    assert broadcast_if_small(big, max_rows=10) is big
    assert broadcast_if_small(small, max_rows=10) is not small
    # A byte budget smaller than ten rows also falls back to the shuffle join.
    assert broadcast_if_small(small, max_rows=10, max_bytes=64) is small
