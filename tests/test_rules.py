"""Worked examples of each rule on small made-up frames."""

import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerguard.functions.columns import leading_digit, risk_tier
from ledgerguard.operators import indicators, mahalanobis, ml, prices, sanctions, scoring, trade_flows
from ledgerguard.plans.models import slice_metrics

LEDGER_DDL = (
    "transaction_id string, date date, vendor_id string, vendor_country string, commodity string, "
    "volume_mt double, market_spot_price double, unit_price_usd double, total_value_usd double, "
    "payment_method string, is_fraud int, fraud_type string"
)


def ledger(spark, rows):
    """Made-up ledger rows from (id, vendor, country, amount, unit, spot) tuples."""
    import datetime as dt

    full = [
        (i, dt.date(2023, 1, 1), v, c, "Gold_Bullion", 1.0, spot, unit, amt, "Wire", 0, None)
        for i, v, c, amt, unit, spot in rows
    ]
    return spark.createDataFrame(full, LEDGER_DDL)


def test_price_delta_examples(spark):
    df = ledger(spark, [("a", "V", "X", 1.0, 110.0, 100.0), ("b", "V", "X", 1.0, 50.0, 100.0),
                        ("c", "V", "X", 1.0, 300.0, 100.0), ("d", "V", "X", 1.0, 5.0, 0.0)])
    got = {r.transaction_id: r.price_delta_risk_score for r in scoring.score_price_delta(df).collect()}
    assert got == {"a": 10.0, "b": 50.0, "c": 100.0, "d": None}


def test_tier_examples(spark):
    df = spark.createDataFrame([(75.0,), (74.9999,), (50.0,), (25.0,), (24.9999,), (None,)], "c double")
    assert [r.t for r in df.select(risk_tier("c").alias("t")).collect()] == [
        "CRITICAL", "HIGH", "HIGH", "MEDIUM", "LOW", "LOW"]


def test_leading_digit_examples(spark):
    df = spark.createDataFrame([(0.00042,), (9999.99,), (999.99999999999,), (0.0,), (-5.0,)], "x double")
    assert [r.d for r in df.select(leading_digit("x").alias("d")).collect()] == [4, 9, 1, None, None]


@pytest.mark.parametrize("amounts,expected", [
    ([1.0, 2.0, 3.0, 4.0], 50.0),
    ([1.0, 10.0, 100.0, 1000.0, 19.0], 100.0),
    ([float(d) for d in range(1, 10)], 39.8114),
])
def test_benford_examples(spark, amounts, expected):
    df = ledger(spark, [(str(i), "V", "X", a, 1.0, 1.0) for i, a in enumerate(amounts)])
    assert {r.benfords_law_risk_score for r in scoring.score_benford(df).collect()} == {expected}


def test_smurfing_single_vendor_near_threshold(spark):
    df = ledger(spark, [(str(i), "V", "X", 9000.0, 1.0, 1.0) for i in range(5)])
    assert {r.smurfing_risk_score for r in scoring.score_smurfing(df).collect()} == {30.2288}


def test_sanctions_examples_with_seed_tokens(spark):
    tokens = sanctions.seed_tokens(spark)
    countries = ["Iran", "Russian Federation", "Sanctioned_X", "Islamic Republic of Iran", "Canada", " IRAN "]
    df = ledger(spark, [(c, "V", c, 1.0, 1.0, 1.0) for c in countries])
    got = {r.transaction_id: r.ofac_risk_score for r in sanctions.score_sanctions(df, tokens).collect()}
    assert got == {"Iran": 100.0, "Russian Federation": 100.0, "Sanctioned_X": 100.0,
                   "Islamic Republic of Iran": 0.0, "Canada": 0.0, " IRAN ": 100.0}


def test_token_extraction(spark):
    # Made-up sanctions-list lines: one per marker form, a short line and a quoted comma that shifts fields.
    lines = [
        '1,"A B",x,[P],-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,"Nationality: North Korea; x"',
        '2,"C D",x,[P],-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,"DOB 1990; citizen of Atlantis..; alt"',
        '3,"E F",x,[P],-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,"COUNTRY:   ; nothing"',
        '4,"G, H",x,[P],-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,-0- ,"Nationality: Hidden"',
        '5,"short",x',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.token for r in sanctions.extract_list_tokens(df).collect()}
    assert got == {"north_korea", "atlantis"}


def _indicator_body(records):
    return json.dumps([{"page": 1}, records])


def test_geopolitical_examples(spark):
    countries = spark.createDataFrame(
        [("Alpha", "AA", 1), ("Bravo", "BB", 2), ("Sanctioned_Proxy_X", None, None)], "country string, iso2 string, m49 int"
    )
    # Made-up feed responses: logistics 4.0 and GDP 50,000 for Alpha only.
    responses = spark.createDataFrame([
        ("LP.LPI.OVRL.XQ", 200, _indicator_body([{"country": {"id": "AA"}, "date": "2023", "value": 4.0}])),
        ("NY.GDP.PCAP.CD", 200, _indicator_body([{"country": {"id": "AA"}, "date": "2023", "value": 50000}])),
    ], "indicator string, status int, body string")
    totals = spark.createDataFrame(
        [(842, 1, 2023, "M", "71", 1000.0)],
        "reporter_code int, partner_code int, period int, flow_code string, hs_chapter string, trade_value_usd double",
    )
    df = ledger(spark, [("a", "V", "Alpha", 1000.0, 1.0, 1.0), ("b", "V", "Bravo", 5.0, 1.0, 1.0),
                        ("c", "V", "Sanctioned_Proxy_X", 5.0, 1.0, 1.0), ("d", "V", "Elsewhere", 5.0, 1.0, 1.0)])
    per_country = scoring.country_geopolitical_scores(df, responses, totals, countries, ["71", "74", "76"])
    got = {r.transaction_id: r.geopolitical_risk_score for r in scoring.score_geopolitical(df, per_country).collect()}
    assert got == {"a": 21.7084, "b": 50.0, "c": 100.0, "d": None}


def test_indicator_risk_examples(spark):
    latest = spark.createDataFrame([
        ("LP.LPI.OVRL.XQ", "A", 4.0), ("NY.GDP.PCAP.CD", "A", 50000.0), ("GE.EST", "A", 0.0),
        ("FP.CPI.TOTL.ZG", "A", 60.0), ("FP.CPI.TOTL.ZG", "B", -1.0),
    ], "indicator string, iso2 string, value double")
    got = [(r.indicator, r.iso2, r.risk) for r in indicators.indicator_risk(latest).collect()]
    assert sorted(got) == sorted([("LP.LPI.OVRL.XQ", "A", 25.0), ("NY.GDP.PCAP.CD", "A", 4.16), ("GE.EST", "A", 50.0),
                                  ("FP.CPI.TOTL.ZG", "A", 100.0), ("FP.CPI.TOTL.ZG", "B", 0.0)])


def test_indicator_latest_picks_newest_valid(spark):
    # Made-up responses: a failed call, an empty one, a newest NULL, a non-numeric string and an empty id.
    body = _indicator_body([
        {"country": {"id": "AA"}, "date": "2023", "value": None},
        {"country": {"id": "AA"}, "date": "2022", "value": "3.5"},
        {"country": {"id": "BB"}, "date": "2023", "value": "n/a"},
        {"country": {"id": "BB"}, "date": "2021", "value": 2},
        {"country": {"id": ""}, "date": "2023", "value": 9},
    ])
    responses = spark.createDataFrame([
        ("X", 200, body), ("X", 200, body), ("X", 503, '{"message": "down"}'), ("X", 200, '[{"page": 1}, null]'),
    ], "indicator string, status int, body string")
    got = sorted(tuple(r) for r in indicators.indicator_latest(responses).collect())
    assert got == [("X", "AA", 2022, 3.5), ("X", "BB", 2021, 2.0)]


def test_trade_totals(spark):
    # Made-up responses: data, empty data, NULL value, failure, and a duplicate.
    resp = spark.createDataFrame([
        (842, 1, 2023, "M", "71", 200, '{"data": [{"primaryValue": 5.0}, {"primaryValue": null}, {"primaryValue": 2.5}]}'),
        (842, 1, 2023, "M", "71", 200, '{"data": [{"primaryValue": 5.0}, {"primaryValue": null}, {"primaryValue": 2.5}]}'),
        (842, 1, 2023, "M", "74", 200, '{"data": []}'),
        (842, 1, 2023, "M", "76", 429, '{"error": "rate limited"}'),
        (842, 2, 2023, "M", "71", 200, '{"data": [{"primaryValue": 0}]}'),
    ], "reporter_code int, partner_code int, period int, flow_code string, hs_chapter string, status int, body string")
    got = {(r.partner_code, r.hs_chapter): r.trade_value_usd for r in trade_flows.trade_flow_totals(resp).collect()}
    assert got == {(1, "71"): 7.5, (1, "74"): None, (1, "76"): None, (2, "71"): 0.0}


def test_reconciliation_flags(spark):
    commodities = spark.createDataFrame([("Gold_Bullion", "71", "d", "T", 1.0)],
                                        "commodity string, hs_chapter string, hs_description string, ticker string, unit_factor double")
    grid = spark.createDataFrame([("A", "71", 1000.0), ("B", "71", 1000.0), ("C", "71", None)],
                                 "country string, hs_chapter string, trade_value_usd double")
    df = ledger(spark, [("a", "V", "A", 50.0, 1.0, 1.0), ("b", "V", "B", 50.001, 1.0, 1.0), ("c", "V", "C", 5.0, 1.0, 1.0)])
    got = {r.country: r.flag for r in trade_flows.trade_flow_reconciliation(df, grid, commodities).collect()}
    assert got == {"A": "OK", "B": "HIGH", "C": "NO_DATA"}


def test_spot_validation_drift(spark):
    spot = spark.createDataFrame([("Gold_Bullion", "T", 100.0), ("Silver_Ingot", "S", 100.0)],
                                 "commodity string, ticker string, spot_price double")
    rows = [("a", "V", "X", 1.0, 1.0, 104.0)]
    df = ledger(spark, rows).unionByName(
        ledger(spark, [("b", "V", "X", 1.0, 1.0, 106.0)]).withColumn("commodity", F.lit("Silver_Ingot")))
    got = {r.commodity: r.status for r in prices.spot_price_validation(df, spot).collect()}
    assert got == {"Gold_Bullion": "OK", "Silver_Ingot": "DRIFT"}


def test_mahalanobis_constant_feature_and_identical_rows(spark):
    rows = [(str(i), "V", "X", float(i * 3 % 7), float(i), 1.0) for i in range(20)]
    df = ledger(spark, rows)  # volume is constant
    d = [r.mahalanobis_distance for r in mahalanobis.score_mahalanobis(df).collect()]
    assert all(x is not None and math.isfinite(x) for x in d)
    same = ledger(spark, [(str(i), "V", "X", 5.0, 2.0, 1.0) for i in range(6)])
    assert {r.mahalanobis_distance for r in mahalanobis.score_mahalanobis(same).collect()} == {0.0}


def test_classifier_metrics_example(spark):
    rows = ([(1, 1)] * 94) + ([(0, 1)] * 131) + ([(1, 0)] * 1) + ([(0, 0)] * 2780)
    preds = spark.createDataFrame([("m", str(i), lab, pred, float(pred)) for i, (lab, pred) in enumerate(rows)],
                                  "model string, transaction_id string, label int, prediction int, probability double")
    m = ml.classifier_metrics(preds).first()
    assert (round(m.accuracy, 4), round(m.precision, 4), round(m.recall, 4), round(m.f1, 4)) == (0.9561, 0.4178, 0.9895, 0.5875)


def test_slice_with_four_frauds_reports_zeros(spark):
    rows = [(str(i), "V", "X", 1.0 + i, 1.0, 1.0) for i in range(30)]
    df = ledger(spark, rows).withColumn("is_fraud", (F.col("transaction_id").cast("int") < 4).cast("int"))
    m = slice_metrics(df).first()
    assert (m.accuracy_pct, m.precision_pct, m.recall_pct, m.f1_pct, m.roc_auc_pct) == (0.0,) * 5
    assert m.reason
