"""Dashboard tables against pandas computations on the scored ledger."""

import math

import numpy as np
import pandas as pd
import pytest

import brute
from compare import close
from ledgerguard.operators import analytics, mahalanobis
from ledgerguard.plans import inputs


@pytest.fixture(scope="module")
def scored(spark, odd):
    frame = inputs.scored(spark, odd)
    return frame, frame.toPandas()


def r(x, n):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else round(float(x) + 0.0, n)


def test_monthly_trend(scored):
    S, P = scored
    P = P.assign(month=pd.to_datetime(P["date"]).dt.strftime("%Y-%m"))
    exp = P.groupby("month").agg(n=("transaction_id", "size"), a=("composite_risk_score", "mean"))
    got = {row.month: (row.txn_count, row.avg_risk) for row in analytics.monthly_risk_trend(S).collect()}
    assert set(got) == set(exp.index)
    for m, (n, a) in got.items():
        assert n == exp.loc[m, "n"] and close(a, r(exp.loc[m, "a"], 2))


def test_heatmap(scored):
    S, P = scored
    names = ["Gold_Bullion", "Silver_Ingot", "Copper_Cathode", "Aluminum_Ingot"]
    got = {row.vendor_country: row for row in analytics.risk_heatmap(S, names).collect()}
    assert set(got) == set(P["vendor_country"])
    for (country, commodity), mean in P.groupby(["vendor_country", "commodity"])["composite_risk_score"].mean().items():
        if commodity in names:
            assert close(got[country][commodity], r(mean, 2)), (country, commodity)


def test_score_summary_matches_numpy(scored):
    S, P = scored
    got = {row.score: row for row in analytics.score_summary(S).collect()}
    for c in analytics.SUMMARY_COLUMNS:
        v = P[c].dropna().astype(float).to_numpy()
        row = got[c]
        assert row["count"] == len(v)
        for name, val in (("mean", v.mean()), ("std", v.std(ddof=1)), ("min", v.min()), ("max", v.max()),
                          ("p25", np.quantile(v, 0.25)), ("p50", np.quantile(v, 0.5)), ("p75", np.quantile(v, 0.75))):
            assert close(row[name], r(val, 2)), (c, name)


def test_score_summary_without_scores(spark):
    frame = spark.createDataFrame([(1.0, None)], "composite_risk_score double, ofac_risk_score double")
    got = {row.score: tuple(row)[1:] for row in analytics.score_summary(frame).collect()}
    assert got == {"composite_risk_score": (1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0), "ofac_risk_score": (0, *[None] * 7)}
    assert len(analytics.score_summary(frame.limit(0)).collect()) == 2


def test_portfolio_kpis(scored):
    S, P = scored
    exprs = mahalanobis.base_features()
    flag = mahalanobis.fit(S, exprs).distance(exprs) > math.sqrt(9.348)
    k = analytics.portfolio_kpis(S, flag).first()
    d, _ = brute.mahalanobis(P[["volume_mt", "unit_price_usd", "total_value_usd"]].to_numpy(dtype=float), math.sqrt(9.348))
    assert k.txn_count == len(P)
    assert k.fraud_count == int((P["is_fraud"] == 1).sum())
    assert k.critical_count == int((P["risk_tier"] == "CRITICAL").sum())
    assert k.unscored_count == int(P["composite_risk_score"].isna().sum())
    assert k.distinct_vendors == P["vendor_id"].nunique()
    assert k.sanctions_hits == int((P["ofac_risk_score"] == 100).sum())
    assert k.outlier_count == int((d > math.sqrt(9.348)).sum())
    assert math.isclose(k.total_value_busd, P["total_value_usd"].sum() / 1e9, rel_tol=1e-9)


def test_top_vendors_and_ranking(scored):
    S, P = scored
    top = analytics.top_risk_vendors(S).toPandas()
    g = P.groupby(["vendor_id", "vendor_country"])["composite_risk_score"].mean().round(2)
    g = g.reset_index().sort_values(["composite_risk_score", "vendor_id", "vendor_country"],
                                     ascending=[False, True, True], na_position="last").head(50)
    assert list(top["vendor_id"]) == list(g["vendor_id"])
    ranking = analytics.country_risk_ranking(S).toPandas()
    means = P.groupby("vendor_country")["composite_risk_score"].mean().dropna().round(2)
    assert dict(zip(ranking.vendor_country, ranking.avg_score)) == pytest.approx(means.to_dict())
    assert list(ranking["avg_score"]) == sorted(ranking["avg_score"])


def test_fraud_types_and_benford(spark, scored):
    S, P = scored
    got = {row.fraud_type: (row["count"], row.pct) for row in analytics.fraud_type_breakdown(S).collect()}
    f = P[(P["is_fraud"] == 1) & P["fraud_type"].notna()]["fraud_type"].value_counts()
    assert {k: v[0] for k, v in got.items()} == f.to_dict()
    assert math.isclose(sum(v[1] for v in got.values()), 100.0)
    ben = analytics.benford_distribution(S).toPandas()
    digits = [d for d in (brute.leading(x) for x in P["total_value_usd"]) if d is not None]
    assert list(ben["digit"]) == list(range(1, 10))
    for row in ben.itertuples():
        assert close(row.observed, round(100 * digits.count(row.digit) / len(digits), 3))


def test_histogram_counts_and_edges(spark):
    values = spark.createDataFrame([(None if x is None else float(x),) for x in [0, 1, 2, 3, 10, 10, None]], "v double")
    h = analytics.histogram(values, "s", 5).orderBy("bin").collect()
    assert [row["count"] for row in h] == [2, 2, 0, 0, 2] and h[0].lower == 0.0 and h[-1].upper == 10.0
    const = analytics.histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "s", 60).collect()
    assert len(const) == 1 and const[0]["count"] == 2


def test_slice_and_choices(scored):
    S, P = scored
    sl = analytics.ledger_slice(S, ["Canada", "Sanctioned_Proxy_Alpha"], [], ["LOW", "MEDIUM"])
    exp = P[P["vendor_country"].isin(["Canada", "Sanctioned_Proxy_Alpha"]) & P["risk_tier"].isin(["LOW", "MEDIUM"])]
    assert sl.count() == len(exp)
    assert analytics.ledger_slice(S).count() == len(P)
    choices = analytics.slice_choices(S).toPandas()
    assert set(choices[choices["filter"] == "country"]["value"]) == set(P["vendor_country"])


def test_tier_distribution_and_top_transactions(spark, odd, scored):
    from ledgerguard.operators import alerts
    from ledgerguard.sources import tables
    S, P = scored
    tbml = alerts.tbml_vendor_alerts(tables.ledger(spark, odd), ordered=False)
    dist = analytics.tier_distribution(S, tbml).toPandas()
    trades = dist[dist["kind"] == "risk_tier"].set_index("tier")["count"].to_dict()
    assert trades == P["risk_tier"].value_counts().to_dict()
    assert math.isclose(dist[dist["kind"] == "tbml_tier"]["pct"].sum(), 100.0)
    top = analytics.top_risk_transactions(S).toPandas()
    exp = P.dropna(subset=["composite_risk_score"]).sort_values(
        ["composite_risk_score", "transaction_id"], ascending=[False, True]).head(10)
    assert list(top["transaction_id"]) == list(exp["transaction_id"])


def test_vendor_risk_profile(spark, odd, scored):
    from ledgerguard.operators import alerts
    from ledgerguard.sources import tables
    S, P = scored
    prof = analytics.vendor_risk_profile(S, alerts.tbml_vendor_alerts(tables.ledger(spark, odd), ordered=False)).toPandas()
    prof = prof.set_index("vendor_id")
    g = P.groupby("vendor_id")
    assert set(prof.index) == set(g.groups)
    assert (prof["countries"] == g["vendor_country"].nunique().reindex(prof.index)).all()
    assert (prof["fraud_txns"] == g["is_fraud"].apply(lambda s: int((s == 1).sum())).reindex(prof.index)).all()
    assert (prof["critical_txns"] == g["risk_tier"].apply(lambda s: int((s == "CRITICAL").sum())).reindex(prof.index)).all()
    means = g["composite_risk_score"].mean()
    # Per-row composites may differ by one unit in the 4th decimal (rounding of the parts), so means
    # are compared to that precision.
    assert all((pd.isna(a) and pd.isna(b)) or abs(a - b) <= 1e-4
               for a, b in zip(prof["mean_composite"], means.reindex(prof.index)))
