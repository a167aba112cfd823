"""Cube, network, near-miss and restatement screens: SQL over the input tables, brute force, and small made-up rows."""

import datetime as dt
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerguard.operators import (
    alerts,
    detectors,
    harmonise,
    near_misses,
    repeated_invoices,
    restatement,
    risk_cube,
    vendor_network,
)
from ledgerguard.plans import dashboard, ledger_jobs, reports
from ledgerguard.sources.ledger import LEDGER_SCHEMA

DAY = dt.date(2024, 3, 5)
BILLS = "bill_id bigint, transaction_id string, consignee_id string, shipped_mt double, issued_on date"
LEGS = "bill_id bigint, leg_no int, from_country string, to_country string"


def trade(number, vendor="V", day=0, volume=10.0, value=100.0, fraud=0, country="Canada", commodity="Gold", method="Wire"):
    return (f"T{number}", DAY + dt.timedelta(days=day), vendor, country, commodity, volume, 1.0, 1.0, value, method, fraud, None)


def ledger(spark, *trades):
    return spark.createDataFrame(list(trades), LEDGER_SCHEMA)


def test_weekly_volume_counts_days_without_trades(spark):
    rows = alerts.vendor_weekly_volume(ledger(spark, trade(1), trade(2, day=6), trade(3, day=7), trade(4, "W", value=None))).collect()
    assert sorted((r.vendor_id, r.date.day, r.txns_7d, r.volume_7d_usd) for r in rows) == [
        ("V", 5, 1, 100.0), ("V", 11, 2, 200.0), ("V", 12, 2, 200.0), ("W", 5, 1, None)]


def test_repeated_invoices(spark):
    rows = [trade(1), trade(2, volume=10.005), trade(3, volume=10.015), trade(4, "W"), trade(5, volume=50.0), trade(6, volume=50.0, day=3),
            trade(7, volume=50.0, day=3), trade(8, volume=0.0), trade(9, volume=0.0), trade(10, volume=float("inf")), trade(11, volume=50.0, day=7)]
    bills = spark.createDataFrame([(1, "T1", None, None, None), (1, "T1", None, None, None)], BILLS)
    found = {r.transaction_id: (r.matches, r.earliest_match, r.has_bill)
             for r in repeated_invoices.repeated_invoices(ledger(spark, *rows), bills).collect()}
    assert found == {"T1": (1, "T2", 1), "T2": (2, "T1", 0), "T3": (1, "T2", 0),
                     "T5": (2, "T6", 0), "T6": (2, "T5", 0), "T7": (2, "T5", 0)}


def exact_figures(rows):
    composites = sorted(rows.composite_risk_score.dropna())
    return len(rows), rows.vendor_id.nunique(), composites


def check_figures(row, rows):
    count, vendors, composites = exact_figures(rows)
    assert row.txn_count == count and row.fraud_txns == (rows.is_fraud == 1).sum()
    assert row.total_value_usd == pytest.approx(rows.total_value_usd.sum())
    assert abs(row.approx_vendors - vendors) <= max(1, 0.05 * vendors)
    if not composites:
        assert (row.mean_composite, row.p50_composite, row.p95_composite) == (None, None, None)
        return
    assert row.mean_composite == pytest.approx(np.mean(composites))
    for share, value in ((0.5, row.p50_composite), (0.95, row.p95_composite)):
        assert value in composites
        assert np.searchsorted(composites, value, "left") <= (share + 0.01) * len(composites)
        assert np.searchsorted(composites, value, "right") >= (share - 0.01) * len(composites)


def test_cube_answers_every_selection(spark, sf0001, tmp_path):
    cube = dashboard.risk_cube_job(spark, sf0001, out_dir=str(tmp_path)).collect()
    cells = spark.read.parquet(f"{tmp_path}/risk_cube/cells")
    scored = dashboard.ledger_slice(spark, sf0001, (), (), ()).toPandas()
    keys = [tuple(r[name] for name in risk_cube.DIMENSIONS) for r in cube]
    finest = {key: n for key, n in scored.groupby(list(risk_cube.DIMENSIONS)).size().items()}
    expected = {tuple(value if keep else None for value, keep in zip(key, kept)) for key in finest
                for kept in itertools.product((True, False), repeat=3)}
    assert len(keys) == len(set(keys)) and set(keys) == expected
    for key, row in zip(keys, cube):
        if sum(value is None for value in key) >= 2:
            rows = scored
            for name, value in zip(risk_cube.DIMENSIONS, key):
                rows = rows if value is None else rows[rows[name] == value]
            check_figures(row, rows)
    chosen = ["Canada", "Switzerland"], ["Gold_Bullion", "Silver_Ingot"], ["LOW", "MEDIUM"]
    rows = scored[scored.vendor_country.isin(chosen[0]) & scored.commodity.isin(chosen[1]) & scored.risk_tier.isin(chosen[2])]
    check_figures(risk_cube.selection_figures(cells, *chosen).first(), rows)
    assert risk_cube.selection_figures(cells, ["Atlantis"]).first().txn_count == 0


def test_cube_without_composites(spark):
    scored = ledger(spark, trade(1, value=None), trade(2, value=None)).withColumns(
        {"risk_tier": F.lit("LOW"), "composite_risk_score": F.lit(None).cast("double")})
    rows = risk_cube.risk_cube(risk_cube.cube_cells(scored)).collect()
    assert len(rows) == 8 and all(tuple(r)[3:] == (2, None, 0, None, 1, None, None) for r in rows)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_search_misses_no_pair(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("ab_"), rng.integers(0, 9))) for _ in range(250)}
    tokens, names = sorted(words)[::2], sorted(words)[1::2]
    found = near_misses.spelling_matches(spark.createDataFrame([(n,) for n in names], "name string"),
                                         spark.createDataFrame([(t,) for t in tokens], "token string")).collect()
    expected = {(n, t, edit_distance(n, t)) for n in names for t in tokens if edit_distance(n, t) <= 2}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_near_misses(spark):
    trades = ledger(spark, trade(1, country="Islamic Republic of Iran"), trade(2, country=" islamic republic of IRAN"),
                    trade(3, country="Zimbabve"), trade(4, country="Zimbabwe"), trade(5, country="Irak"), trade(6, country="Mali"), trade(7, country="Malta"))
    legs = spark.createDataFrame([(1, 1, "Zimbabve", "zimbabve"), (1, 1, "Zimbabve", "zimbabve"), (2, 1, None, "Irak")], LEGS)
    tokens = spark.createDataFrame([("iran",), ("zimbabwe",), ("north_korea",), ("mali",)], "token string")
    countries = spark.createDataFrame([("Malta",)], "country string")
    found = {tuple(r) for r in near_misses.sanctions_near_misses(trades, legs, tokens, countries).collect()}
    assert found == {("islamic_republic_of_iran", "iran", "WORD", None, 2, 0), ("zimbabve", "zimbabwe", "SPELLING", 1, 1, 1),
                     ("irak", "iran", "SPELLING", 1, 1, 1)}


def test_fraud_exposure_of_partners(spark):
    trades = [trade(1, "A", fraud=1), trade(2, "B"), trade(3, "C", fraud=1), trade(4, "D"), trade(5, "E"), trade(6, "E", fraud=None)]
    bills = spark.createDataFrame([(n, f"T{n}", c, 1.0, DAY) for n, c in ((1, "x"), (1, "x"), (2, "x"), (3, None), (4, "y"), (5, "y"), (6, "z"))], BILLS)
    found = {r.vendor_id: (r.consignees, r.own_fraud_rate, round(r.fraud_exposure, 6))
             for r in vendor_network.network_fraud_exposure(ledger(spark, *trades), bills).collect()}
    assert found == {"A": (1, 1.0, 0.575), "B": (1, 0.0, 0.425), "C": (0, 1.0, 1.0), "D": (1, 0.0, 0.0), "E": (2, 0.0, 0.0)}


def test_fraud_exposure_solves_the_equations(spark):
    rng = np.random.default_rng(6)
    vendor, consignee, fraud = rng.integers(0, 30, 300), rng.integers(0, 25, 300), rng.integers(0, 2, 300)
    trades = ledger(spark, *(trade(i, f"v{v}", fraud=int(f)) for i, (v, f) in enumerate(zip(vendor, fraud))))
    bills = spark.createDataFrame([(i, f"T{i}", f"c{c}", 1.0, DAY) for i, c in enumerate(consignee)], BILLS)
    weights = np.zeros((30, 25))
    np.add.at(weights, (vendor, consignee), 1)
    own = np.array([fraud[vendor == v].mean() for v in range(30)])
    around = (weights / weights.sum(1, keepdims=True)) @ (weights / weights.sum(0)).T
    expected = np.linalg.solve(np.eye(30) - 0.85 * around, 0.15 * own)
    found = {r.vendor_id: r.fraud_exposure for r in vendor_network.network_fraud_exposure(trades, bills).collect()}
    assert all(abs(found[f"v{v}"] - expected[v]) < 1e-7 for v in range(30))


def test_restated_alerts(spark):
    then = ledger(spark, trade(1, "A"), trade(2, "A"), trade(3, "B", value=None), trade(4, "C"), trade(5, "D"))
    now = ledger(spark, trade(1, "A", value=9000.0), trade(2, "B"), trade(3, "B", value=None), trade(4, "C"), trade(6, "E", country="Iran"))
    changes = restatement.ledger_changes(then, now)
    found = {tuple(r) for r in restatement.alert_restatements(then, now, changes).collect()}
    assert found == {("A", 0, 1, 1, 200.0, 9000.0, "CLEAN", "CLEAN"), ("B", 1, 0, 0, None, 100.0, "CLEAN", "CLEAN"),
                     ("D", 0, 0, 1, 100.0, None, "CLEAN", None), ("E", 1, 0, 0, None, 100.0, None, "HIGH")}


def test_restatement_job_writes_its_changes(spark, odd, tmp_path):
    rows = reports.alert_restatement_job(spark, odd, out_dir=str(tmp_path)).collect()
    written = spark.read.parquet(f"{tmp_path}/alert_restatement/ledger_changes")
    assert sum(r.added_txns + r.changed_txns + r.withdrawn_txns for r in rows) == written.count() > 0
    assert reports.alert_restatement_job(spark, odd, cut="2100-01-01", out_dir=str(tmp_path)).count() == 0


def test_harmonised_spellings(spark, odd, tmp_path):
    forms = spark.createDataFrame([(" UNITED   states ",), ("gold--_bullion",), ("_",), (None,)], "t string").select(harmonise.spelling_form("t"))
    assert [r[0] for r in forms.collect()] == ["united_states", "gold_bullion", "", None]
    spellings = harmonise.standard_spellings(spark.createDataFrame([("United States",)], "country string"),
                                             spark.createDataFrame([("Gold_Bullion",)], "commodity string"))
    rows = ledger(spark, trade(1, country="united-states ", commodity="GOLD bullion", method="letter of credit"), trade(2, method=None))
    once = harmonise.harmonise_ledger(rows, spellings)
    assert {(r.vendor_country, r.commodity, r.payment_method) for r in once.collect()} == {
        ("United States", "Gold_Bullion", "Letter_of_Credit"), ("Canada", "Gold", None)}
    assert {tuple(r) for r in harmonise.without_standard(once, spellings).collect()} == {("vendor_country", "Canada", 1), ("commodity", "Gold", 1)}
    written = ledger_jobs.ledger_harmonise_job(spark, odd, out_dir=str(tmp_path))
    assert all(re.fullmatch("Wire|Letter_of_Credit|Open_Account", r[0]) for r in written.where("payment_method IS NOT NULL").select("payment_method").distinct().collect())


def test_detectors(spark):
    scores = {name: F.lit(0.0) for name in detectors.SCORE_COLUMNS}
    rows = ledger(spark, trade(1, "A", fraud=1), trade(2, "A", fraud=1), trade(3, "B"), trade(4, "B", fraud=None)).withColumns(scores)
    rows = rows.withColumn("ofac_risk_score", F.when(F.col("transaction_id").isin("T1", "T3", "T4"), 50.0))
    listed = spark.createDataFrame([("T1",), ("T4",)], "transaction_id string")
    vendors = spark.createDataFrame([("A", "LOW"), ("B", "HIGH")], "vendor_id string, tbml_risk_tier string")
    outlier = F.col("transaction_id") == "T2"
    flagged = detectors.flagged_trades(rows, outlier, listed, listed.limit(0), vendors)
    found = {r.detector: tuple(r)[1:] for r in detectors.detector_effectiveness(flagged).collect()}
    assert len(found) == 9
    assert found["ofac_risk_score"] == (2, 1, 50.0, 50.0, 0) and found["structuring_alerts"] == (1, 1, 100.0, 50.0, 0)
    assert found["mahalanobis_risk_score"] == (1, 1, 100.0, 50.0, 1) and found["tbml_vendor_alerts"] == (1, 0, 0.0, 0.0, 0)
    assert found["commodity_price_anomalies"] == (0, 0, None, 0.0, 0)
