"""Score drift, policy changes and scoring by a saved model, checked by their laws and by pandas."""

from dataclasses import replace

import pytest

from compare import close
from ledgerguard.config import DEFAULT
from ledgerguard.plans import enrichment, inputs, models, reports, risk
from ledgerguard.sources import tables


def test_drift_matches_pandas(spark, odd):
    got = risk.score_drift_by_load_month(spark, odd).toPandas().set_index("load_month").sort_index()
    L = inputs.ledger(spark, odd, persist=True, keep_loaded_at=True)
    scored = inputs.scored(spark, odd, base=L).toPandas()
    landed = tables.landed_ledger(spark, odd).select("transaction_id", "loaded_at").toPandas()
    first = landed.groupby("transaction_id").loaded_at.min()
    scored["corrected"] = scored.transaction_id.map(first) < scored.loaded_at
    months = scored.groupby(scored.loaded_at.dt.strftime("%Y-%m"))
    assert got.txn_count.to_dict() == months.size().to_dict()
    assert got.corrected_txns.to_dict() == months.corrected.sum().to_dict()
    wanted = months.composite_risk_score.describe()
    for ours, theirs in (("scored_count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                         ("p50", "50%"), ("p75", "75%"), ("max", "max")):
        assert all(close(a, b, 9) or (a != a and b != b) for a, b in zip(got[ours], wanted[theirs])), ours
    before = scored[scored.loaded_at < "2023-01-01"].composite_risk_score.mean()
    assert close(float(got.prior_mean["2023-01"]), float(before), 9)


def test_policy_changes(spark, sf0001):
    trades = inputs.ledger(spark, sf0001).count()
    same = risk.policy_change_impact_job(spark, sf0001, proposed=DEFAULT).collect()
    assert len(same) == 16 and sum(r.txns for r in same) == trades
    assert all(r.txns == 0 for r in same if r.current_tier != r.proposed_tier)
    # With every cut-off at 0 all scored trades become critical; unscored ones stay low.
    strict = replace(DEFAULT, tier_cuts=(("CRITICAL", 0.0), ("HIGH", 0.0), ("MEDIUM", 0.0)))
    moved = risk.policy_change_impact_job(spark, sf0001, proposed=strict).collect()
    assert sum(r.txns for r in moved) == trades
    assert {r.proposed_tier for r in moved if r.txns} <= {"CRITICAL", "LOW"}
    with pytest.raises(ValueError):
        risk.policy_change_impact_job(spark, sf0001, proposed=replace(DEFAULT, price_cap=50.0))


def test_proposed_threshold_equals_a_full_rescoring(spark, sf0001):
    def tiers(cfg):
        return {r[0]: r[1] for r in inputs.scored(spark, sf0001, cfg, materialized=False).select(
            "transaction_id", "risk_tier").collect()}

    now, then = tiers(DEFAULT), tiers(risk.PROPOSED)
    expected = {}
    for trade, tier in now.items():
        expected[tier, then[trade]] = expected.get((tier, then[trade]), 0) + 1
    got = risk.policy_change_impact_job(spark, sf0001).collect()
    assert {(r.current_tier, r.proposed_tier): r.txns for r in got if r.txns} == expected


def test_worst_anomalies(spark, sf001):
    every = reports.commodity_price_anomalies(spark, sf001).collect()
    worst = sorted(every, key=lambda r: (-r.z_score, r.transaction_id))[:5]
    got = reports.worst_price_anomalies(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted((r.transaction_id, r.commodity, r.unit_price_usd, r.z_score) for r in worst)


def test_later_trades_are_scored_by_the_saved_model(spark, sf0001, tmp_path):
    got = models.fraud_scoring_job(spark, sf0001, out_dir=str(tmp_path)).collect()
    later = inputs.ledger(spark, sf0001, keep_loaded_at=True).where("loaded_at >= '2024-07-01'").collect()
    assert {r.transaction_id for r in got} == {r.transaction_id for r in later} and len(got) == len(later)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in got)
    assert len(list((tmp_path / "fraud_scoring").iterdir())) == 1


def test_reporting_threshold_follows_the_caller(spark, sf0001):
    high = replace(DEFAULT, ctr_threshold=1_000_000.0)
    amounts = [r.total_value_usd for r in reports.structuring_alerts(spark, sf0001, high).collect()]
    assert amounts and all(750_000 <= a < 1_000_000 for a in amounts)
    usual, changed = (dict(risk.score_smurfing(spark, sf0001, c).collect()) for c in (DEFAULT, high))
    assert usual.keys() == changed.keys() and usual != changed


def test_trade_grid_takes_year_and_direction(spark, sf0001):
    rows = enrichment.trade_flow_grid(spark, sf0001, period=2022, flow_code="X").collect()
    assert rows and {(r.flow, r.period) for r in rows} == {("Export", 2022)}
