"""Multivariate outlier distance of each trade from the population centre.

Two passes over the trades, both plain aggregates: (1) row and NULL counts,
plus the exact median of each feature that has NULLs (found by a distributed
selection, see :mod:`ledgerguard.functions.stats`); (2) the mean vector and
the sample covariance of the imputed features. The k x k pseudo-inverse is
taken on the driver (k is 3 or 6) and the distance is a column expression,
so scoring a trade is one projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.config import MAHALANOBIS_FEATURES, MAHALANOBIS_THRESHOLD_3, MAHALANOBIS_THRESHOLD_6
from ledgerguard.functions.columns import clamp, finite_or_null, log1p_pos, price_deviation_pct
from ledgerguard.functions.stats import approx_median, exact_medians, moments, quadratic_form


@dataclass(frozen=True)
class DistanceModel:
    """Fitted centre, pseudo-inverse covariance and imputation values of a feature set."""

    features: tuple
    medians: tuple
    mean: np.ndarray | None
    pinv: np.ndarray | None
    rows: int

    def imputed(self, exprs: dict[str, Column]) -> list[Column]:
        cols = []
        for name, med in zip(self.features, self.medians):
            c = exprs[name]
            cols.append(c if med is None else F.coalesce(c, F.lit(float(med))))
        return cols

    def distance(self, exprs: dict[str, Column]) -> Column:
        if self.mean is None:
            return F.lit(None).cast("double")
        d2 = quadratic_form(self.imputed(exprs), self.mean, self.pinv)
        return F.sqrt(F.when(d2 < 0, F.lit(0.0)).otherwise(d2))


def base_features() -> dict[str, Column]:
    """Volume, unit price and amount; an infinite value counts as missing, since no centre could be fitted with it."""
    return {name: finite_or_null(name) for name in MAHALANOBIS_FEATURES}


def extended_features() -> dict[str, Column]:
    feats = base_features()
    feats["price_dev_pct"] = finite_or_null(price_deviation_pct())
    feats["log_total_value_usd"] = finite_or_null(log1p_pos("total_value_usd"))
    feats["log_volume_mt"] = finite_or_null(log1p_pos("volume_mt"))
    return feats


def fit(df: DataFrame, exprs: dict[str, Column], exact: bool = True) -> DistanceModel:
    """Fit medians (only for features with NULLs), mean and pseudo-inverse covariance."""
    names = list(exprs)
    feats = df.select(*[exprs[n].alias(f"f{i}") for i, n in enumerate(names)])
    counts = feats.agg(F.count(F.lit(1)).alias("n"), *[F.count(f"f{i}").alias(f"c{i}") for i in range(len(names))]).first()
    n = int(counts["n"])
    counts_by = {f"f{i}": int(counts[f"c{i}"]) for i in range(len(names))}
    needs = [f"f{i}" for i in range(len(names)) if counts_by[f"f{i}"] < n]
    if not needs:
        found = {}
    elif exact:
        found = exact_medians(feats, needs, counts_by)
    else:
        found = {c: approx_median(feats, c) for c in needs}
    medians = [found.get(f"f{i}") if f"f{i}" in needs else None for i in range(len(names))]
    imputed = feats.select(
        *[(F.col(f"f{i}") if m is None else F.coalesce(F.col(f"f{i}"), F.lit(float(m)))).alias(f"f{i}")
          for i, m in enumerate(medians)]
    )
    rows, mu, cov = moments(imputed, [f"f{i}" for i in range(len(names))])
    if mu is None:
        return DistanceModel(tuple(names), tuple(medians), None, None, rows)
    return DistanceModel(tuple(names), tuple(medians), mu, np.linalg.pinv(cov), rows)


def distance_score(distance: Column, threshold: float) -> Column:
    return F.round(clamp(distance / threshold * 100.0, 0.0, 100.0), 4)


def score_columns(model: DistanceModel, exprs: dict[str, Column], threshold: float,
                  names=("mahalanobis_distance", "mahalanobis_risk_score", "is_outlier")) -> list[Column]:
    d = model.distance(exprs)
    return [d.alias(names[0]), distance_score(d, threshold).alias(names[1]), (d > threshold).alias(names[2])]


def score_mahalanobis(ledger: DataFrame, exact: bool = True, threshold: float = MAHALANOBIS_THRESHOLD_3) -> DataFrame:
    """Three-feature distance, 0-100 score and outlier flag per trade."""
    exprs = base_features()
    model = fit(ledger, exprs, exact=exact)
    return ledger.select("transaction_id", *score_columns(model, exprs, threshold))


def score_mahalanobis_extended(ledger: DataFrame, threshold: float = MAHALANOBIS_THRESHOLD_6) -> DataFrame:
    """Six-feature distance, score and flag used as a model feature."""
    exprs = extended_features()
    model = fit(ledger, exprs, exact=True)
    return ledger.select(
        "transaction_id",
        *score_columns(model, exprs, threshold, names=("mahal_distance", "mahal_score", "is_mahal_outlier")),
    )
