"""Risk-score queries and the scoring jobs over one data folder."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, MAHALANOBIS_THRESHOLD_3, SCORE_COLUMNS, ScreenConfig
from ledgerguard.functions.columns import month_key, risk_tier as tier_of
from ledgerguard.functions.joins import join_dimension
from ledgerguard.operators import alerts, analytics, detectors, mahalanobis, sanctions, scoring
from ledgerguard.plans import inputs
from ledgerguard.plans.scoring import SCORED_COLUMNS
from ledgerguard.sources import sinks, tables
from ledgerguard.sources.ledger import corrected_trades

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
PROPOSED = replace(
    DEFAULT, ctr_threshold=15_000.0,
    composite_weights=tuple({**dict(DEFAULT.composite_weights), "ofac_risk_score": 0.25,
                             "price_delta_risk_score": 0.25}.items()),
)


def score_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 for trades whose vendor country matches a sanctioned token, else 0."""
    return sanctions.score_sanctions(inputs.ledger(spark, data_dir), inputs.tokens(spark, data_dir))


def score_price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped percentage deviation of invoice price from recorded spot."""
    return scoring.score_price_delta(inputs.ledger(spark, data_dir))


def vendor_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: trade rate, near-threshold share and mean amount."""
    return scoring.vendor_activity_profile(inputs.ledger(spark, data_dir))


def score_smurfing(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Per trade: its vendor's structuring score."""
    return scoring.score_smurfing(inputs.ledger(spark, data_dir, persist=True), cfg)


def score_benford(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade: its vendor's leading-digit departure from Benford's law."""
    return scoring.score_benford(inputs.ledger(spark, data_dir, persist=True))


def country_scores(spark: SparkSession, data_dir: str, L: DataFrame) -> DataFrame:
    return scoring.country_geopolitical_scores(
        L, tables.indicator_responses(spark, data_dir), inputs.totals(spark, data_dir),
        tables.country_codes(spark, data_dir), inputs.chapter_codes(spark, data_dir),
    )


def score_geopolitical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade: its vendor country's logistics, income and trade-share score."""
    L = inputs.ledger(spark, data_dir, persist=True)
    return scoring.score_geopolitical(L, country_scores(spark, data_dir, L))


def score_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-feature distance, score and outlier flag with exact median imputation."""
    return mahalanobis.score_mahalanobis(inputs.ledger(spark, data_dir, persist=True), exact=True)


def score_mahalanobis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same distance with sketch-based medians, one pass cheaper on very large ledgers."""
    return mahalanobis.score_mahalanobis(inputs.ledger(spark, data_dir, persist=True), exact=False)


def score_mahalanobis_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-feature distance, score and flag used by the fraud models."""
    return mahalanobis.score_mahalanobis_extended(inputs.ledger(spark, data_dir, persist=True))


def composite_risk(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Weighted composite per trade."""
    return inputs.scored(spark, data_dir, cfg, materialized=False).select("transaction_id", "composite_risk_score")


def risk_tier(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Composite and its tier per trade."""
    return inputs.scored(spark, data_dir, cfg, materialized=False).select(
        "transaction_id", "composite_risk_score", "risk_tier")


def backfill(frame: DataFrame) -> DataFrame:
    """Add the distance score, an unweighted composite and the tier where the frame lacks them."""
    out = frame
    if "mahalanobis_risk_score" not in out.columns:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
        exprs = mahalanobis.base_features()
        model = mahalanobis.fit(out, exprs, exact=True)
        out = out.withColumn("mahalanobis_risk_score", mahalanobis.score_columns(model, exprs, MAHALANOBIS_THRESHOLD_3)[1])
    if "composite_risk_score" not in out.columns:
        out = out.withColumn("composite_risk_score", scoring.unweighted_composite(out.columns))
    if "risk_tier" not in out.columns:
        out = out.withColumn("risk_tier", tier_of("composite_risk_score"))
    return out


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scored ledger stripped of its distance score, composite and tier, completed again."""
    partial = inputs.scored(spark, data_dir).drop("mahalanobis_risk_score", "composite_risk_score", "risk_tier")
    return backfill(partial).select("transaction_id", "mahalanobis_risk_score", "composite_risk_score", "risk_tier")


def risk_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Score every current trade and write the 20-column scored ledger and its run summary."""
    root = os.path.join(sinks.output_root(spark, out_dir), "risk_scoring")
    L = inputs.ledger(spark, data_dir, persist=True)
    exprs = mahalanobis.base_features()
    model = mahalanobis.fit(L, exprs, exact=True)  # one fit serves the scores and the run summary
    S = inputs.scored(spark, data_dir, cfg, base=L, materialized=False, distance_model=model).select(*SCORED_COLUMNS)
    written = sinks.write_parquet(S, os.path.join(root, "scored_ledger"))
    outlier = model.distance(exprs) > MAHALANOBIS_THRESHOLD_3
    sinks.write_parquet(analytics.portfolio_kpis(written, outlier), os.path.join(root, "run_summary"))
    L.unpersist()
    return written


def risk_scores_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The narrow score table (id, scores present, re-derived tier), replacing earlier contents."""
    S = inputs.scored(spark, data_dir, materialized=False)
    cols = [F.col(c) if c in S.columns else F.lit(None).cast("double").alias(c)
            for c in (*SCORE_COLUMNS, "composite_risk_score")]
    narrow = S.select("transaction_id", *cols, tier_of("composite_risk_score").alias("risk_tier"))
    return sinks.write_parquet(narrow, os.path.join(sinks.output_root(spark, out_dir), "risk_scores"))


def scored_ledger_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scored ledger written partitioned by trade month, read back."""
    S = inputs.scored(spark, data_dir, materialized=False).select(*SCORED_COLUMNS).withColumn("month", month_key("date"))
    path = os.path.join(sinks.output_root(spark, out_dir), "scored_ledger_by_month")
    S.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(S.schema).parquet(path).select(*SCORED_COLUMNS, "month")


def approx_score_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles of the composite and of amounts; rank error within n / accuracy."""
    S = inputs.scored(spark, data_dir, materialized=False)
    fractions = [p / 100.0 for p in PERCENTILES]
    row = S.agg(
        F.percentile_approx("composite_risk_score", fractions, accuracy).alias("composite_risk_score"),
        F.percentile_approx("total_value_usd", fractions, accuracy).alias("total_value_usd"),
    )
    pcts = F.array(*[F.lit(p) for p in PERCENTILES])
    long = row.select(
        F.explode(F.array(
            F.struct(F.lit("composite_risk_score").alias("measure"), F.col("composite_risk_score").alias("v")),
            F.struct(F.lit("total_value_usd").alias("measure"), F.col("total_value_usd").alias("v")),
        )).alias("m")
    )
    return long.select(F.col("m.measure").alias("measure"), F.posexplode("m.v").alias("i", "value")).select(
        "measure", F.element_at(pcts, F.col("i") + 1).cast("int").alias("pct"), F.col("value").cast("double").alias("value")
    )


def score_drift_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite statistics per load month, to see scores drift as late and corrected records arrive."""
    L = inputs.ledger(spark, data_dir, persist=True, keep_loaded_at=True)
    S = inputs.scored(spark, data_dir, base=L)
    return analytics.score_drift_by_load_month(S, corrected_trades(tables.landed_ledger(spark, data_dir)))


def policy_change_impact_job(spark: SparkSession, data_dir: str, current: ScreenConfig = DEFAULT,
                             proposed: ScreenConfig = PROPOSED) -> DataFrame:
    """How many trades change tier when threshold, weights or tier cut-offs change from ``current`` to ``proposed``.

    Only the structuring score depends on these settings, so the other five are
    computed once. Settings that differ in anything else are refused.
    """
    same = replace(proposed, ctr_threshold=current.ctr_threshold, composite_weights=current.composite_weights,
                   tier_cuts=current.tier_cuts)
    if same != current:
        raise ValueError("only the reporting threshold, the weights and the tier cut-offs may differ")
    L = inputs.ledger(spark, data_dir, persist=True)
    S = inputs.scored(spark, data_dir, current, base=L, materialized=False).withColumnRenamed("risk_tier", "current_tier")
    vendors = scoring.vendor_scores(L, proposed).select("vendor_id", F.col("smurfing_risk_score").alias("proposed_smurfing"))
    rescored = join_dimension(S, vendors, on="vendor_id").withColumn("smurfing_risk_score", F.col("proposed_smurfing"))
    tier = tier_of(scoring.composite_expr(rescored.columns, proposed), proposed)
    names = tuple(name for name, _ in current.tier_cuts) + ("LOW",)
    return analytics.tier_changes(rescored.withColumn("proposed_tier", tier), names)


def detector_effectiveness_report(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Labelled fraud that each alert rule and risk score catches, its false alarms, and what only it catches."""
    L = sinks.materialize(inputs.ledger(spark, data_dir), "current-ledger")
    exprs = mahalanobis.base_features()
    model = mahalanobis.fit(L, exprs, exact=True)
    S = inputs.scored(spark, data_dir, cfg, base=L, materialized=False, distance_model=model)
    flagged = detectors.flagged_trades(
        S, model.distance(exprs) > MAHALANOBIS_THRESHOLD_3, alerts.structuring_alerts(L, cfg),
        alerts.commodity_price_anomalies(L), alerts.tbml_vendor_alerts(L, cfg, ordered=False), cfg)
    return detectors.detector_effectiveness(flagged)
