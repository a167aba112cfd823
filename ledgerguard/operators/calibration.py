"""Fraud probabilities that match observed fraud shares.

The forest is trained with class weights, which lift its probabilities far
above the share of fraud. An isotonic regression on trades the forest has not
seen maps them back: the best fit to the labels that never falls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.operators import ml
from ledgerguard.operators.forest import Forest

#: Share of the training trades, per label, that calibrates the model instead of training it.
CALIBRATION_SHARE = 0.3
CALIBRATION_SEED = 7


@dataclass(frozen=True)
class CalibratedForest:
    """A forest and the calibration of its probabilities, saved together in one folder."""

    forest: Forest
    calibration: IsotonicRegressionModel

    def save(self, path: str) -> None:
        self.forest.save(f"{path}/forest")
        self.calibration.save(f"{path}/calibration")

    @staticmethod
    def load(path: str) -> CalibratedForest:
        return CalibratedForest(Forest.load(f"{path}/forest"), IsotonicRegressionModel.load(f"{path}/calibration"))


def calibrated_forest(train: DataFrame, held_out: DataFrame, features=ml.MODEL_FEATURES) -> CalibratedForest:
    """The forest fitted on ``train`` and its calibration fitted on ``held_out``.

    Equal scores are one point of the regression, weighted by their trades, so
    the fit works on at most as many points as the forest has different answers.
    """
    forest = ml.fit_forest(train, features)
    points = held_out.groupBy(forest.probability().alias("raw_probability")).agg(
        F.avg("label").alias("share"), F.count("*").cast("double").alias("trades"))
    isotonic = IsotonicRegression(featuresCol="raw_probability", labelCol="share", weightCol="trades",
                                  predictionCol="calibrated_probability")
    return CalibratedForest(forest, isotonic.fit(points))


def calibrated_probabilities(path: str, trades: DataFrame) -> DataFrame:
    """Raw and calibrated probability of feature rows under a saved model."""
    model = CalibratedForest.load(path)
    return model.calibration.transform(trades.select("transaction_id", "label", model.forest.probability().alias("raw_probability")))


def reliability(scored: DataFrame, intervals: int = 10) -> DataFrame:
    """Per equal-width interval of the calibrated probability: trades, mean probability, fraud share and the gap between them."""
    interval = F.least(F.floor(F.col("calibrated_probability") * intervals), F.lit(intervals - 1)).cast("int")
    return scored.groupBy(interval.alias("interval")).agg(
        F.count("*").alias("trades"), F.avg("calibrated_probability").alias("mean_probability"), F.avg("label").alias("fraud_share")
    ).withColumn("gap", F.abs(F.col("mean_probability") - F.col("fraud_share"))).orderBy("interval")
