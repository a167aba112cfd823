"""The scored ledger against worked examples and fixed laws."""

import datetime as dt
import math

import pandas as pd
import pytest

from compare import close
from ledgerguard.config import SCORE_COLUMNS
from ledgerguard.operators import scoring
from ledgerguard.plans import inputs


def vendor_trades(spark, amounts):
    rows = [(f"t{i}", dt.date(2024, 1, 1), "v", float(amount)) for i, amount in enumerate(amounts)]
    return spark.createDataFrame(rows, "transaction_id string, date date, vendor_id string, total_value_usd double")


@pytest.mark.parametrize("amounts, smurfing, benford", [
    ([9000] * 4, 30.2288, 50.0),
    ([1, 10, 100, 1000, 1e5], None, 100.0),
    ([1, 2, 3, 4, 5, 6, 7, 8, 9], None, 39.8114),
    ([1, 1, 1, 1, 1, float("inf")], None, 100.0),
])
def test_vendor_scores(spark, amounts, smurfing, benford):
    trades = vendor_trades(spark, amounts)
    assert {row[1] for row in scoring.score_benford(trades).collect()} == {benford}
    if smurfing is not None:
        assert {row[1] for row in scoring.score_smurfing(trades).collect()} == {smurfing}


def test_scores_stay_in_range(spark, sf001):
    S = inputs.scored(spark, sf001).toPandas()
    for c in (*SCORE_COLUMNS, "composite_risk_score"):
        vals = S[c].dropna()
        assert ((vals >= 0) & (vals <= 100)).all(), c


def test_squared_distances_sum_to_rank_times_n_minus_one(spark, sf001):
    from ledgerguard.operators import mahalanobis
    L = inputs.ledger(spark, sf001)
    d = mahalanobis.score_mahalanobis(L).toPandas()["mahalanobis_distance"]
    n = len(d)
    assert math.isclose((d ** 2).sum(), (n - 1) * 3, rel_tol=1e-6)


def test_scores_do_not_depend_on_partitioning(spark, sf0001):
    L = inputs.ledger(spark, sf0001)
    a = inputs.scored(spark, sf0001, base=L, materialized=False).toPandas().set_index("transaction_id").sort_index()
    shuffled = L.repartition(7, "vendor_country").persist()
    b = inputs.scored(spark, sf0001, base=shuffled, materialized=False).toPandas().set_index("transaction_id").sort_index()
    for c in (*SCORE_COLUMNS, "composite_risk_score"):
        assert all(close(None if pd.isna(x) else float(x), None if pd.isna(y) else float(y)) for x, y in zip(a[c], b[c])), c
    assert (a["risk_tier"] == b["risk_tier"]).all()


def test_vendor_counts_format_each_amount_once(spark):
    rows = spark.createDataFrame([("V", None, 1234.0), ("V", None, 0.0521), ("V", None, -3.0)], "vendor_id string, date date, total_value_usd double")
    found = scoring.vendor_aggregates(rows)
    assert found.select("digits", "d1", "d5", "d9").first() == (2, 1, 1, 0)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("format_string") == 1
