"""Dashboard tables over the scored ledger of one data folder.

The default slice filters are the dashboard's standing example: Canada and
the first sanctioned proxy, every commodity, LOW and MEDIUM tiers. Tables read
in one pass use the scored-ledger plan directly; those that read it several
times (distance refits, quartiles, histograms) use the checkpointed copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.config import MAHALANOBIS_THRESHOLD_3
from ledgerguard.operators import alerts, analytics, mahalanobis, risk_cube
from ledgerguard.plans import inputs, models
from ledgerguard.sources import sinks, tables

SLICE_COUNTRIES = ("Canada", "Sanctioned_Proxy_Alpha")
SLICE_COMMODITIES: tuple = ()
SLICE_TIERS = ("LOW", "MEDIUM")


def commodity_names(spark: SparkSession, data_dir: str) -> list[str]:
    rows = tables.commodity_codes(spark, data_dir).select("commodity").collect()
    names = [r["commodity"] for r in rows]
    preferred = ["Gold_Bullion", "Silver_Ingot", "Copper_Cathode", "Aluminum_Ingot"]
    return [n for n in preferred if n in names] + sorted(n for n in names if n not in preferred)


def distance_flag(frame: DataFrame):
    """Distance and outlier flag columns fitted on ``frame`` itself."""
    exprs = mahalanobis.base_features()
    model = mahalanobis.fit(frame, exprs, exact=True)
    d = model.distance(exprs)
    return d, d > MAHALANOBIS_THRESHOLD_3


def scored_with_distance(spark: SparkSession, data_dir: str):
    """The written scored ledger and its outlier distance; one fit serves the score and the distance."""
    L = inputs.ledger(spark, data_dir, persist=True)
    exprs = mahalanobis.base_features()
    model = mahalanobis.fit(L, exprs, exact=True)
    return inputs.scored(spark, data_dir, base=L, distance_model=model), model.distance(exprs)


def ledger_slice(spark: SparkSession, data_dir: str, countries=SLICE_COUNTRIES, commodities=SLICE_COMMODITIES,
                 tiers=SLICE_TIERS) -> DataFrame:
    """Scored trades in the chosen countries, commodities and tiers (empty list: no filter)."""
    return analytics.ledger_slice(inputs.scored(spark, data_dir, materialized=False), countries, commodities, tiers)


def slice_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by each dashboard filter."""
    return analytics.slice_choices(inputs.scored(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row portfolio summary of the scored ledger."""
    S, distance = scored_with_distance(spark, data_dir)
    return analytics.portfolio_kpis(S, distance > MAHALANOBIS_THRESHOLD_3)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the six scores and the composite."""
    return analytics.score_summary(inputs.scored(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per risk tier and vendors per TBML tier."""
    S = inputs.scored(spark, data_dir, materialized=False)
    return analytics.tier_distribution(S, alerts.tbml_vendor_alerts(inputs.ledger(spark, data_dir), ordered=False))


def top_risk_transactions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest-composite trades."""
    return analytics.top_risk_transactions(inputs.scored(spark, data_dir, materialized=False), k)


def benford_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected leading digits of all current amounts."""
    return analytics.benford_distribution(inputs.ledger(spark, data_dir))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite per country and commodity."""
    return analytics.risk_heatmap(inputs.scored(spark, data_dir, materialized=False), commodity_names(spark, data_dir))


def outlier_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud / outlier / normal counts behind the outlier scatter."""
    L = inputs.ledger(spark, data_dir, persist=True)
    return analytics.outlier_classes(L, distance_flag(L)[1])


def score_histogram(spark: SparkSession, data_dir: str, score: str = "composite_risk_score") -> DataFrame:
    """Histogram of a score and of the outlier distance."""
    S, distance = scored_with_distance(spark, data_dir)
    return analytics.score_histogram(S, distance, score)


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and mean composite per month."""
    return analytics.monthly_risk_trend(inputs.scored(spark, data_dir, materialized=False))


def fraud_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each fraud type among labelled fraud."""
    return analytics.fraud_type_breakdown(inputs.ledger(spark, data_dir))


def country_risk_ranking(spark: SparkSession, data_dir: str, score: str = "composite_risk_score") -> DataFrame:
    """Vendor countries ranked by mean score and banded."""
    return analytics.country_risk_ranking(inputs.scored(spark, data_dir, materialized=False), score)


def top_risk_vendors(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k vendors with the highest mean composite."""
    return analytics.top_risk_vendors(inputs.scored(spark, data_dir, materialized=False), k)


def vendor_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One case-file row per vendor."""
    L = inputs.ledger(spark, data_dir, persist=True)
    S = inputs.scored(spark, data_dir, base=L)
    return analytics.vendor_risk_profile(S, alerts.tbml_vendor_alerts(L, ordered=False))


def slice_tables(spark: SparkSession, data_dir: str, sliced: DataFrame) -> list[tuple[str, DataFrame]]:
    """The ten dashboard tables for one slice (distances refitted on the slice)."""
    distance, flag = distance_flag(sliced)
    return [
        ("portfolio_kpis", analytics.portfolio_kpis(sliced, flag)),
        ("benford_distribution", analytics.benford_distribution(sliced)),
        ("risk_heatmap", analytics.risk_heatmap(sliced, commodity_names(spark, data_dir))),
        ("outlier_classes", analytics.outlier_classes(sliced, flag)),
        ("score_histogram", analytics.score_histogram(sliced, distance)),
        ("monthly_risk_trend", analytics.monthly_risk_trend(sliced)),
        ("fraud_type_breakdown", analytics.fraud_type_breakdown(sliced)),
        ("country_risk_ranking", analytics.country_risk_ranking(sliced)),
        ("top_risk_vendors", analytics.top_risk_vendors(sliced)),
        ("slice_model_metrics", models.slice_metrics(sliced)),
    ]


def dashboard_refresh_job(spark: SparkSession, data_dir: str, countries=SLICE_COUNTRIES,
                          commodities=SLICE_COMMODITIES, tiers=SLICE_TIERS, out_dir: str | None = None) -> DataFrame:
    """Recompute and write every dashboard table for one slice; one row per table written."""
    root = os.path.join(sinks.output_root(spark, out_dir), "dashboard")
    sliced = analytics.ledger_slice(inputs.scored(spark, data_dir), countries, commodities, tiers)
    sliced = sliced.persist()
    counts = [
        (name, sinks.write_parquet(df, os.path.join(root, name)).count())
        for name, df in slice_tables(spark, data_dir, sliced)
    ]
    sliced.unpersist()
    return spark.createDataFrame(counts, "output string, row_count bigint")


def risk_cube_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard figures of every combination of country, commodity and tier, written as ``cube``.

    The cells behind it are written as ``cells``; ``risk_cube.selection_figures``
    answers any choice of several values from them, without the ledger.
    """
    root = os.path.join(sinks.output_root(spark, out_dir), "risk_cube")
    cells = sinks.write_parquet(risk_cube.cube_cells(inputs.scored(spark, data_dir, materialized=False)), os.path.join(root, "cells"))
    return sinks.write_parquet(risk_cube.risk_cube(cells), os.path.join(root, "cube"))


def slice_model_metrics(spark: SparkSession, data_dir: str, countries=SLICE_COUNTRIES,
                        commodities=SLICE_COMMODITIES, tiers=SLICE_TIERS) -> DataFrame:
    """Hold-out quality of the logistic model retrained on one slice."""
    return models.slice_metrics(ledger_slice(spark, data_dir, countries, commodities, tiers).persist())


