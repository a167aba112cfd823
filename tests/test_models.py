"""Stratified split, folds, scaling, metrics and ROC against direct computations."""

import threading
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerguard.config import SCORE_COLUMNS
from ledgerguard.operators import ml
from ledgerguard.plans import models
from ledgerguard.sources import sinks, tables


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    L = tables.ledger(spark, sf001)
    return L.select("transaction_id", F.coalesce("is_fraud", F.lit(0)).cast("int").alias("label"))


def test_split_is_exact_and_partition_independent(labelled):
    a = ml.stratified_split(labelled).toPandas()
    b = ml.stratified_split(labelled.repartition(13)).toPandas()
    merged = a.merge(b, on=["transaction_id", "label"])
    assert (merged["is_test_x"] == merged["is_test_y"]).all()
    for label, g in a.groupby("label"):
        assert g["is_test"].sum() == int(np.floor(0.2 * len(g) + 0.5))


def test_split_leaves_features_where_they_lie(spark, capsys):
    rows = spark.range(500).selectExpr("concat('T', id) AS transaction_id", "CAST(id % 7 = 0 AS INT) AS label", "id * 1.5 AS feature")
    split = ml.stratified_split(rows)
    split.explain()
    assert "Exchange" not in capsys.readouterr().out
    ranked = {r.transaction_id: r._rank < np.floor(0.2 * r._n + 0.5) for r in ml.ranked_within_label(rows).collect()}
    assert {r.transaction_id: r.is_test for r in split.collect()} == ranked


def test_split_is_exact_where_ids_repeat(spark):
    rows = spark.createDataFrame([("same", 0)] * 40 + [(None, 1)] * 10 + [("one", 2)], "transaction_id string, label int")
    found = {(r.label, r.is_test): r["count"] for r in ml.stratified_split(rows).groupBy("label", "is_test").count().collect()}
    assert found == {(0, True): 8, (0, False): 32, (1, True): 2, (1, False): 8, (2, False): 1}


def test_folds_are_fitted_side_by_side(spark):
    rows = spark.createDataFrame([(str(i), i % 2, i // 2 % 2) for i in range(8)], "transaction_id string, label int, fold int")
    both = threading.Barrier(2, timeout=60)

    def trainer(split):
        both.wait()  # fails unless the other fold is being fitted too
        return None, split.where("is_test").withColumn("prediction", F.when(F.col("fold") == 0, F.col("label")).otherwise(0))

    assert models._fold_f1(rows, trainer, 2) == [1.0, 0.0]


@pytest.mark.parametrize("job", [models.fraud_calibration_job, models.fraud_scoring_job, models.predictions_sink])
def test_features_are_the_only_rows_kept_for_the_fit(spark, sf0001, tmp_path, monkeypatch, job):
    fit, folder = ml.fit_forest, Path(sinks.checkpoint_root(spark))
    monkeypatch.setattr(ml, "fit_forest", lambda train, *features: fit(train, *features, trees=5, depth=3))
    before = set(folder.iterdir())
    assert job(spark, sf0001, out_dir=str(tmp_path)).count() > 0
    assert [path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before] == ["fraud-features"]


def test_folds_are_balanced(labelled):
    f = ml.stratified_folds(labelled).toPandas()
    for _, g in f.groupby("label"):
        sizes = g["fold"].value_counts()
        assert len(sizes) == min(5, len(g)) and sizes.max() - sizes.min() <= 1


def test_roc_matches_direct_computation(spark):
    rng = np.random.default_rng(3)
    p = np.round(rng.random(3000), 3)
    y = (rng.random(3000) < p).astype(int)
    preds = spark.createDataFrame(
        [("m", str(i), int(l), int(q >= 0.5), float(q)) for i, (l, q) in enumerate(zip(y, p))],
        "model string, transaction_id string, label int, prediction int, probability double",
    )
    curve = ml.roc_curve_auc(preds).toPandas().sort_values("threshold", ascending=False)
    P, N = y.sum(), (1 - y).sum()
    thresholds = np.unique(p)[::-1]
    tpr = [((p >= t) & (y == 1)).sum() / P for t in thresholds]
    fpr = [((p >= t) & (y == 0)).sum() / N for t in thresholds]
    assert np.allclose(curve["tpr"].values[1:], tpr) and np.allclose(curve["fpr"].values[1:], fpr)
    auc = np.trapezoid([0.0] + tpr, [0.0] + fpr)
    assert np.isclose(curve["auc"].iloc[0], auc)
    # Rank form of the AUC (ties count half) agrees.
    pos, neg = p[y == 1], p[y == 0]
    rank_auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (P * N)
    assert np.isclose(auc, rank_auc)


def test_confusion_matrix_keeps_zero_cells(spark):
    preds = spark.createDataFrame([("m", "a", 1, 1, 0.9), ("m", "b", 1, 1, 0.8)],
                                  "model string, transaction_id string, label int, prediction int, probability double")
    cells = {(r.label, r.prediction): r["count"] for r in ml.confusion_matrix(preds).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_classification_report_averages(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 0)] * 5 + [(0, 1)] * 1
    preds = spark.createDataFrame([("m", str(i), a, b, float(b)) for i, (a, b) in enumerate(rows)],
                                  "model string, transaction_id string, label int, prediction int, probability double")
    rep = {r["class"]: r for r in ml.classification_report(preds).collect()}
    assert rep["Fraud"].precision == 0.75 and rep["Fraud"].recall == 0.75 and rep["Fraud"].support == 4
    assert np.isclose(rep["Clean"].precision, 5 / 6) and np.isclose(rep["Clean"].recall, 5 / 6)
    assert np.isclose(rep["macro avg"].f1, (0.75 + 5 / 6) / 2) and rep["macro avg"].support == 10
    assert np.isclose(rep["weighted avg"].recall, (0.75 * 4 + 5 / 6 * 6) / 10)


def test_logistic_matches_exact_optimum(spark):
    rng = np.random.default_rng(11)
    n, k = 600, 3
    X = rng.normal(size=(n, k))
    y = (X @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=n) > 1.0).astype(int)
    cols = [f"x{j}" for j in range(k)]
    pdf = pd.DataFrame(X, columns=cols)
    pdf["label"] = y
    pdf["transaction_id"] = [str(i) for i in range(n)]
    frame = spark.createDataFrame(pdf)
    model = ml.fit_logistic(frame, cols, max_iter=1000)
    p_spark = ml.predict(model, frame, cols).toPandas().sort_values("transaction_id", key=lambda s: s.astype(int))
    # Newton's method on C * sum(w_i * logloss_i) + ||beta||^2 / 2 with balanced weights.
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        reg = np.r_[beta[:k], 0.0]
        grad = A.T @ (w * (p - y)) + reg
        H = A.T @ (A * (w * p * (1 - p))[:, None]) + np.diag([1.0] * k + [0.0])
        beta -= np.linalg.solve(H, grad)
    p_exact = 1 / (1 + np.exp(-A @ beta))
    assert np.abs(p_spark["probability"].values - p_exact).max() < 1e-3


def test_category_codes_are_fitted_on_distinct_values(spark, monkeypatch):
    rows = spark.createDataFrame([("b", "w", None), ("a", "w", "x"), ("b", "w", None)] * 20, "commodity string, payment_method string, vendor_country string")
    fitted, fit = [], ml.StringIndexer.fit
    monkeypatch.setattr(ml.StringIndexer, "fit", lambda self, frame: fitted.append(frame.count()) or fit(self, frame))
    codes = {tuple(r) for r in ml.encode_categories(rows).select("enc_commodity", "enc_payment_method", "enc_vendor_country").collect()}
    assert codes == {(1, 0, 0), (0, 0, 1)} and fitted == [2]


def test_logistic_needs_a_dozen_passes(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(500, 3)) * [1, 5, 0.2]
    rows = spark.createDataFrame([(str(i), *map(float, r), int(r[0] + r[1] > 1)) for i, r in enumerate(x)],
                                 "transaction_id string, a double, b double, c double, label int")
    few, many = (ml.fit_logistic(rows, ["a", "b", "c"], max_iter=n) for n in (12, 1000))
    assert few.coefficients.tolist() == many.coefficients.tolist()
    frauds = ml.predict(ml.fit_logistic(rows.where("label = 1"), ["a", "b", "c"]), rows)
    assert frauds.where("probability <> 1").count() == 0


def test_distance_features_are_derived_once(spark, sf0001, capsys):
    trades = tables.ledger(spark, sf0001).select("*", *[F.lit(1.0).alias(c) for c in SCORE_COLUMNS])
    models._matrix_of(trades).explain()
    assert 0 < capsys.readouterr().out.lower().count("log1p") <= 8
