"""Fraud-model queries and the training job over one data folder.

The feature matrix is written once and reused by the split, the scaler, the
fits and the cross-validation folds. Evaluation queries take a predictions
frame; the standalone queries evaluate a fixed rule (probability = composite
/ 100) so their results are exact and checkable.
"""

from __future__ import annotations

import os
import uuid
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.config import MAHALANOBIS_THRESHOLD_6, SCORE_COLUMNS
from ledgerguard.functions.columns import ntz_literal
from ledgerguard.operators import calibration, mahalanobis, ml
from ledgerguard.operators.forest import Forest
from ledgerguard.plans import inputs
from ledgerguard.sources import sinks, tables
from ledgerguard.sources.ledger import current_ledger, latest_records_in_place

LOGISTIC, FOREST = "logistic_regression", "random_forest"
#: Folds fitted at the same time; each keeps a copy of its training rows while it runs.
PARALLEL_FITS = 3


def _matrix_of(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each step of the distance score is a column of its own; as one expression it would derive every feature dozens of times a trade."""
    exprs = mahalanobis.extended_features()
    model = mahalanobis.fit(scored, exprs, exact=True)
    derived = scored.withColumns({f"_{name}": column for name, column in exprs.items()})
    measured = derived.withColumn("_distance", model.distance({name: F.col(f"_{name}") for name in exprs}))
    return ml.feature_matrix(measured, mahalanobis.distance_score(F.col("_distance"), MAHALANOBIS_THRESHOLD_6), keep)


def matrix(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Features and label of every trade, written once for all passes that follow.

    The scored ledger behind them is not written: only the trades are kept, and
    just until the features stand. Shuffle files would stay longer, so trades
    are not shuffled unless they were delivered again.
    """
    landed = tables.landed_ledger(inputs.prepare(spark), data_dir)
    L = current_ledger(landed, "loaded_at" in keep, latest_records_in_place).persist(StorageLevel.MEMORY_AND_DISK)
    rows = sinks.materialize(_matrix_of(inputs.scored(spark, data_dir, base=L, materialized=False), keep), "fraud-features")
    L.unpersist()
    return rows


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, deviation and log-scale features per current trade."""
    return ml.fraud_features(inputs.ledger(spark, data_dir))


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted integer codes of commodity, payment method and vendor country."""
    return ml.category_encoding(inputs.ledger(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table with the fraud label."""
    return matrix(spark, data_dir).select("transaction_id", *ml.MODEL_FEATURES, "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split per label, seeded by transaction id."""
    L = inputs.ledger(spark, data_dir).select(
        "transaction_id", F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("label")
    )
    return ml.stratified_split(L).select("transaction_id", "label", "is_test")


def _split_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.stratified_split(matrix(spark, data_dir))


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised with the training rows' mean and population std."""
    return ml.feature_scaling(_split_matrix(spark, data_dir)).select(
        "transaction_id", *ml.MODEL_FEATURES, "label", "is_test"
    )


def train_logistic(split: DataFrame, features=ml.MODEL_FEATURES, max_iter: int = 1000):
    scaled = ml.feature_scaling(split, features)
    model = ml.fit_logistic(scaled.where(~F.col("is_test")), features, max_iter=max_iter)
    return model, ml.predict(model, scaled.where(F.col("is_test")), features)


def train_forest(split: DataFrame, features=ml.MODEL_FEATURES):
    model = ml.fit_forest(split.where(~F.col("is_test")), features)
    return model, ml.predict(model, split.where(F.col("is_test")), features)


def fraud_logistic_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-set predictions of the class-weighted logistic model; its coefficients are written beside them."""
    model, preds = train_logistic(_split_matrix(spark, data_dir))
    sinks.write_parquet(ml.coefficients(model), os.path.join(sinks.output_root(spark, out_dir), "logistic_coefficients"))
    return preds


def fraud_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set predictions of the class-weighted random forest."""
    return train_forest(_split_matrix(spark, data_dir))[1]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importances, ranked and banded."""
    return ml.feature_importance(train_forest(_split_matrix(spark, data_dir))[0])


def rule_predictions(spark: SparkSession, data_dir: str, materialized: bool = False) -> DataFrame:
    """A fixed rule as a model: probability = composite / 100 (NULL as 0), cut at 0.5."""
    S = inputs.scored(spark, data_dir, materialized=materialized)
    p = F.coalesce(F.col("composite_risk_score"), F.lit(0.0)) / 100.0
    return S.select(
        F.lit("rule").alias("model"), "transaction_id",
        F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("label"),
        (p >= 0.5).cast("int").alias("prediction"), p.alias("probability"),
    )


def classifier_metrics(spark: SparkSession, data_dir: str, preds: DataFrame | None = None) -> DataFrame:
    return ml.classifier_metrics(preds if preds is not None else rule_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str, preds: DataFrame | None = None) -> DataFrame:
    return ml.classification_report(preds if preds is not None else rule_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str, preds: DataFrame | None = None) -> DataFrame:
    return ml.confusion_matrix(preds if preds is not None else rule_predictions(spark, data_dir))


def roc_curve_auc(spark: SparkSession, data_dir: str, preds: DataFrame | None = None) -> DataFrame:
    return ml.roc_curve_auc(preds if preds is not None else rule_predictions(spark, data_dir, materialized=True))


def _fold_f1(with_folds: DataFrame, trainer, folds: int) -> list[float]:
    """Fraud-class F1 on each fold of a model trained on the others; some folds are fitted side by side, as one fit leaves cores idle between its passes."""
    def f1(k: int) -> float:
        preds = trainer(with_folds.withColumn("is_test", F.col("fold") == k))[1]
        return float(ml.classifier_metrics(preds.withColumn("model", F.lit("fold"))).first()["f1"])

    fits = [inheritable_thread_target(with_folds.sparkSession)(partial(f1, k)) for k in range(folds)]
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(lambda fit: fit(), fits, chunksize=1)


def cross_validated(frame: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Fraud-class F1 of both models on each held-out fold, scaler and weights refitted per fold."""
    with_folds = ml.stratified_folds(frame, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    with_folds.count()  # filled once, before several fits read it at the same time
    scores = {name: _fold_f1(with_folds, trainer, folds) for name, trainer in ((LOGISTIC, train_logistic), (FOREST, train_forest))}
    with_folds.unpersist()
    rows = [(name, vals, sum(vals) / len(vals)) for name, vals in scores.items()]
    return frame.sparkSession.createDataFrame(rows, "model string, fold_f1 array<double>, mean_f1 double")


def cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fraud-class F1 over five stratified folds of all trades."""
    return cross_validated(matrix(spark, data_dir))


def model_predictions(split: DataFrame):
    lr_model, lr_preds = train_logistic(split)
    rf_model, rf_preds = train_forest(split)
    preds = lr_preds.withColumn("model", F.lit(LOGISTIC)).unionByName(rf_preds.withColumn("model", F.lit(FOREST)))
    return lr_model, rf_model, preds.select("model", "transaction_id", "label", "prediction", "probability")


def predictions_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both models' test predictions written as a table (replaced on rerun), read back."""
    _, _, preds = model_predictions(_split_matrix(spark, data_dir))
    return sinks.write_parquet(preds, os.path.join(sinks.output_root(spark, out_dir), "predictions"))


def fraud_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and evaluate both models; writes predictions, confusion matrices, importances, coefficients."""
    root = os.path.join(sinks.output_root(spark, out_dir), "fraud_models")
    m = matrix(spark, data_dir)
    sinks.write_parquet(ml.class_balance(m), os.path.join(root, "class_balance"))
    split = ml.stratified_split(m)
    lr_model, rf_model, preds = model_predictions(split)
    preds = sinks.write_parquet(preds, os.path.join(root, "predictions"))
    sinks.write_parquet(ml.confusion_matrix(preds), os.path.join(root, "confusion_matrix"))
    sinks.write_parquet(ml.feature_importance(rf_model), os.path.join(root, "feature_importance"))
    sinks.write_parquet(ml.coefficients(lr_model), os.path.join(root, "coefficients"))
    cv = cross_validated(m).select("model", F.col("mean_f1").alias("cv_f1"))
    out = ml.classifier_metrics(preds).join(ml.roc_auc(preds), on="model").join(cv, on="model")
    return out.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "cv_f1")


def scored_by_saved_model(path: str, trades: DataFrame, cut: float = 0.5) -> DataFrame:
    """Fraud probability of feature rows under a saved forest; nothing is retrained."""
    return trades.select("transaction_id", "loaded_at", "label", Forest.load(path).probability().alias("probability")).withColumn(
        "prediction", (F.col("probability") > cut).cast("int"))


def fraud_scoring_job(spark: SparkSession, data_dir: str, cut: str = "2024-07-01 00:00:00",
                      out_dir: str | None = None) -> DataFrame:
    """Train the forest on trades loaded before ``cut``, save it, and score the later ones from the saved model.

    Every run saves its model in a new folder, so earlier models stay usable.
    """
    rows = matrix(spark, data_dir, keep=("loaded_at",))
    known = F.col("loaded_at") < ntz_literal(cut)
    path = os.path.join(sinks.output_root(spark, out_dir), "fraud_scoring", f"model-{uuid.uuid4().hex}")
    ml.fit_forest(rows.where(known)).save(path)
    return scored_by_saved_model(path, rows.where(~known))


def fraud_calibration_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fraud probabilities of the test trades, before and after calibration on trades that trained nothing.

    The forest and its calibration are saved together in a new folder;
    how well the probabilities match the frauds is written as ``reliability``.
    """
    root = os.path.join(sinks.output_root(spark, out_dir), "fraud_calibration")
    rows = _split_matrix(spark, data_dir)
    test, rest = rows.where("is_test"), rows.where("NOT is_test").drop("is_test")
    parts = ml.stratified_split(rest, calibration.CALIBRATION_SHARE, seed=calibration.CALIBRATION_SEED)
    model = calibration.calibrated_forest(parts.where("NOT is_test"), parts.where("is_test"))
    path = os.path.join(root, f"model-{uuid.uuid4().hex}")
    model.save(path)
    scored = sinks.write_parquet(calibration.calibrated_probabilities(path, test), os.path.join(root, "probabilities"))
    sinks.write_parquet(calibration.reliability(scored), os.path.join(root, "reliability"))
    return scored


def slice_metrics(sliced: DataFrame, min_frauds: int = 5, max_iter: int = 500) -> DataFrame:
    """Retrain the logistic model on a slice; percent metrics, or zeros with the reason."""
    spark = sliced.sparkSession
    schema = "accuracy_pct double, precision_pct double, recall_pct double, f1_pct double, roc_auc_pct double, reason string"
    frauds = sliced.agg(F.coalesce(F.sum("is_fraud"), F.lit(0)).alias("f")).first()["f"]
    if frauds < min_frauds:
        return spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0, f"fewer than {min_frauds} fraud rows ({frauds})")], schema)
    features = [c for c in SCORE_COLUMNS if c in sliced.columns]
    frame = sliced.select("*", F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("label"))
    if not features:
        frame = ml.encode_categories(frame)
        features = ["enc_commodity", "enc_payment_method", "enc_vendor_country", "volume_mt", "unit_price_usd",
                    "total_value_usd"]
    frame = frame.select("transaction_id", "label",
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    try:
        split = ml.stratified_split(frame).persist(StorageLevel.MEMORY_AND_DISK)
        _, preds = train_logistic(split, features, max_iter=max_iter)
        preds = preds.withColumn("model", F.lit(LOGISTIC)).persist(StorageLevel.MEMORY_AND_DISK)
        m = ml.classifier_metrics(preds).join(ml.roc_auc(preds), on="model").first()
    except (IllegalArgumentException, ValueError) as exc:  # a failed fit is reported, not raised, as the dashboard shows it
        return spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0, f"fit failed: {exc.__class__.__name__}")], schema)
    pct = [round(float(m[c] or 0.0) * 100.0, 2) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")]
    return spark.createDataFrame([(*pct, None)], schema)
