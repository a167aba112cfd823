"""Composite, model features, calibration and written tables against small hand-worked rows and fixed laws."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerguard.config import SCORE_COLUMNS, ScreenConfig
from ledgerguard.functions.columns import risk_tier
from ledgerguard.operators import analytics, calibration, ml, scoring
from ledgerguard.plans import ledger_jobs, models, reports, risk
from ledgerguard.sources.ledger import LEDGER_SCHEMA


@pytest.fixture(scope="module")
def ledger(spark):
    def trade(number, day, country, commodity, volume, spot, price, value, method, fraud):
        return (f"T{number}", dt.date(*day), "V", country, commodity, volume, spot, price, value, method, fraud, None)

    return spark.createDataFrame([
        trade(1, (2024, 5, 6), "Canada", "Gold", math.e - 1, 100.0, 110.0, math.e**2 - 1, "Wire", 1),
        trade(2, (2024, 12, 8), "Japan", "Silver", -5.0, 0.0, 110.0, None, None, None),
        trade(3, (2024, 1, 1), "Canada", "Gold", 0.0, 10.0, 40.0, 0.0, "Open_Account", 0),
    ], LEDGER_SCHEMA)


def by_id(frame):
    return {r.transaction_id: r for r in frame.collect()}


def test_composite_weighs_each_score(spark):
    one = spark.range(1).select(*(F.lit(10.0 * (i + 1)).alias(name) for i, name in enumerate(SCORE_COLUMNS)))
    # 10 * 0.30 + 20 * 0.20 + 30 * 0.15 + 40 * 0.10 + 50 * 0.15 + 60 * 0.10
    assert one.select(scoring.composite_expr(one.columns)).first()[0] == 29.0
    for i, name in enumerate(SCORE_COLUMNS):
        only = ScreenConfig(composite_weights=tuple((other, float(other == name)) for other in SCORE_COLUMNS))
        assert one.select(scoring.composite_expr(one.columns, only)).first()[0] == 10.0 * (i + 1)
    fewer = one.drop("ofac_risk_score")
    assert fewer.select(scoring.composite_expr(fewer.columns)).first()[0] == 26.0


def test_backfill_completes_a_partial_ledger(ledger):
    partial = ledger.withColumns({"ofac_risk_score": F.lit(100.0), "price_delta_risk_score": F.when(F.col("transaction_id") == "T1", 50.0)})
    rows = by_id(risk.backfill(partial))
    for row, own in ((rows["T1"], 150.0), (rows["T2"], 100.0)):
        count = 3 if own == 150.0 else 2
        assert row.composite_risk_score == pytest.approx((own + row.mahalanobis_risk_score) / count, abs=1e-4)
    kept = partial.withColumn("composite_risk_score", F.lit(80.0))
    assert {r.risk_tier for r in risk.backfill(kept).collect()} == {"CRITICAL"}


def test_fraud_features(ledger):
    rows = by_id(ml.fraud_features(ledger))
    first = rows["T1"].asDict()
    assert (first["month"], first["day_of_week"], first["quarter"]) == (5, 0, 2)
    assert (first["price_dev_pct"], first["log_total_value_usd"], first["log_volume_mt"]) == pytest.approx((10.0, 2.0, 1.0))
    assert (rows["T2"].day_of_week, rows["T2"].price_dev_pct, rows["T2"].log_total_value_usd, rows["T2"].log_volume_mt) == (6, None, None, 0.0)


def test_category_codes_and_matrix(ledger):
    codes = {key: tuple(r)[1:] for key, r in by_id(ml.category_encoding(ledger)).items()}
    assert codes == {"T1": (0, 2, 0), "T2": (1, 1, 1), "T3": (0, 0, 0)}
    scored = ledger.withColumns({name: F.lit(7.0) for name in SCORE_COLUMNS} | {"ofac_risk_score": F.lit(None).cast("double")})
    rows = by_id(ml.feature_matrix(scored, F.lit(3.0)))
    assert (rows["T1"].mahalanobis_risk_score, rows["T1"].ofac_risk_score, rows["T1"].smurfing_risk_score, rows["T1"].label) == (3.0, 0.0, 7.0, 1)
    assert (rows["T2"].price_dev_pct, rows["T2"].enc_vendor_country, rows["T2"].label) == (0.0, 1.0, 0)


def test_scaling_uses_training_rows_only(spark):
    rows = spark.createDataFrame([(1.0, 5.0, False), (3.0, 5.0, False), (9.0, 6.0, True)], "a double, b double, is_test boolean")
    assert [tuple(r) for r in ml.feature_scaling(rows, ("a", "b")).collect()] == [(-1.0, 0.0, False), (1.0, 0.0, False), (7.0, 1.0, True)]


def test_outlier_classes(ledger):
    rows = {r["class"]: r for r in analytics.outlier_classes(ledger, F.col("transaction_id") != "T3").collect()}
    assert {name: r["count"] for name, r in rows.items()} == {"fraud": 1, "outlier": 1, "normal": 1}
    assert (rows["fraud"].mean_x, rows["fraud"].mean_y) == pytest.approx((2.0, 10.0)) and rows["normal"].mean_y == 200.0


def test_labels_are_attached_once(ledger):
    bare = ledger.drop("is_fraud", "fraud_type")
    assert by_id(ledger_jobs.attach_labels_to(bare, ledger)) == by_id(ledger)
    assert ledger_jobs.attach_labels_to(ledger, ledger.limit(0)) is ledger


@pytest.fixture(scope="module")
def made_up(spark):
    """Trades whose fraud share rises with one feature; the other one says nothing."""
    rng = np.random.default_rng(2)
    a, b = rng.random(6000), rng.random(6000)
    fraud = rng.random(6000) < 0.3 * a**2
    return spark.createDataFrame([(f"T{i}", float(x), float(y), int(f), i % 3) for i, (x, y, f) in enumerate(zip(a, b, fraud))],
                                 "transaction_id string, a double, b double, label int, part int").persist()


def test_calibrated_probabilities_match_shares(made_up, tmp_path):
    model = calibration.calibrated_forest(made_up.where("part = 0"), made_up.where("part = 1"), ("a", "b"))
    model.save(str(tmp_path / "model"))
    scored = calibration.calibrated_probabilities(str(tmp_path / "model"), made_up.where("part = 2")).toPandas()
    ordered = scored.sort_values(["raw_probability", "calibrated_probability"])
    assert (np.diff(ordered.calibrated_probability) >= 0).all()
    assert scored.groupby("raw_probability").calibrated_probability.nunique().max() == 1
    assert scored.calibrated_probability.between(0, 1).all()
    assert abs(scored.calibrated_probability.mean() - scored.label.mean()) < 0.03 < scored.raw_probability.mean() - scored.label.mean()
    table = calibration.reliability(made_up.sparkSession.createDataFrame(scored)).toPandas()
    assert table.trades.sum() == len(scored) and (table.gap * table.trades).sum() / len(scored) < 0.05


def test_importances_find_the_telling_feature(made_up):
    rows = ml.feature_importance(ml.fit_forest(made_up, ("a", "b"), trees=10, depth=3), ("a", "b")).collect()
    assert [r.feature for r in rows] == ["a", "b"] and sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [r.band for r in rows] == ["high" if r.importance > 0.10 else "medium" if r.importance > 0.04 else "low" for r in rows]


def test_slice_metrics_need_frauds(spark, ledger):
    row = models.slice_metrics(ledger).first()
    assert row.f1_pct == 0.0 and "fewer than 5" in row.reason


def test_written_tables_are_replaced(spark, sf0001, tmp_path):
    for _ in range(2):
        narrow = risk.risk_scores_table(spark, sf0001, str(tmp_path))
        by_month = risk.scored_ledger_sink(spark, sf0001, str(tmp_path))
        counts = {r.output: r.row_count for r in reports.report_export(spark, sf0001, str(tmp_path)).collect()}
    trades = ledger_jobs.attach_labels(spark, sf0001).count()
    assert narrow.count() == by_month.count() == trades > 0 and len(counts) == 7
    assert narrow.where(F.col("risk_tier") != risk_tier("composite_risk_score")).count() == 0
    assert by_month.where("month != date_format(date, 'yyyy-MM')").count() == 0
    assert by_month.select("transaction_id", "composite_risk_score").exceptAll(narrow.select("transaction_id", "composite_risk_score")).count() == 0
