"""The six per-trade risk scores, the weighted composite and the tier.

Scores that depend on a group (vendor, country) are computed on one
aggregate row per group and joined back to the trades after a size check.
Statistics across the whole population (mean and spread of vendor trade
rates) are one aggregate row read on the driver and inlined as literals.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, GDP_CODE, LPI_CODE, ScreenConfig
from ledgerguard.functions.columns import (
    benford_expected,
    cap,
    clamp,
    leading_digit,
    near_threshold,
    price_deviation_pct,
)
from ledgerguard.functions.joins import join_dimension
from ledgerguard.operators.indicators import newest_year_values
from ledgerguard.operators.trade_flows import official_country_totals


def price_delta_score(cfg: ScreenConfig = DEFAULT) -> "F.Column":
    return F.round(cap(price_deviation_pct(), cfg.price_cap), 4)


def score_price_delta(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """min(deviation %, 100), NULL when a price is missing or the spot is 0."""
    return ledger.select("transaction_id", price_delta_score(cfg).alias("price_delta_risk_score"))


def vendor_aggregates(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """One pass per vendor feeding both the structuring and the leading-digit scores."""
    digit = F.col("_digit")  # a column of its own, so that an amount is formatted once and not for each count
    span = F.datediff(F.max("date"), F.min("date")) + 1
    aggs = [
        F.count(F.lit(1)).alias("n_txns"),
        (F.count(F.lit(1)) / F.when(span < 1, F.lit(1)).otherwise(span)).alias("tx_rate"),
        (F.count_if(near_threshold(cfg=cfg)) / F.count(F.lit(1))).alias("near_frac"),
        F.avg("total_value_usd").alias("avg_value_usd"),
        F.count(digit).alias("digits"),
    ]
    aggs += [F.count_if(digit == d).alias(f"d{d}") for d in range(1, 10)]
    return ledger.withColumn("_digit", leading_digit("total_value_usd")).groupBy("vendor_id").agg(*aggs)


def vendor_activity_profile(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return vendor_aggregates(ledger, cfg).select("vendor_id", "n_txns", "tx_rate", "near_frac", "avg_value_usd")


def smurfing_from_profile(profile: DataFrame, cfg: ScreenConfig = DEFAULT) -> "F.Column":
    """The structuring score of a vendor row; reads the rate statistics once."""
    stats = profile.agg(
        F.count(F.lit(1)).alias("n"), F.avg("tx_rate").alias("mu"), F.stddev_samp("tx_rate").alias("sd")
    ).first()
    if stats["n"] is None or stats["n"] < 2 or stats["sd"] is None:
        freq = F.lit(0.0)
    else:
        z = (F.col("tx_rate") - F.lit(float(stats["mu"]))) / F.lit(float(stats["sd"]) + 1e-9)
        freq = clamp(z / 3.0 * 100.0, 0.0, 100.0)
    prox = cap(F.col("near_frac") * 500.0, 100.0)
    ratio = F.log10(F.col("avg_value_usd") + 1.0) / math.log10(cfg.ctr_threshold + 1.0)
    val = F.when(F.col("avg_value_usd") > 0, (F.lit(1.0) - cap(ratio, 1.0)) * 100.0).otherwise(F.lit(100.0))
    return F.round(cap(freq * 0.5 + prox * 0.3 + val * 0.2, 100.0), 4)


def benford_from_counts(cfg: ScreenConfig = DEFAULT) -> "F.Column":
    """Mean absolute deviation of a vendor's digit shares from Benford's law, scaled to 0-100."""
    v = F.col("digits")
    mad = None
    for d in range(1, 10):
        term = F.abs(F.try_divide(F.col(f"d{d}"), v) - F.lit(benford_expected(d)))
        mad = term if mad is None else mad + term
    mad = mad / 9.0
    return F.when(v < cfg.benford_min_digits, F.lit(50.0)).otherwise(
        F.round(cap(mad / cfg.benford_mad_scale * 100.0, 100.0), 4)
    )


def vendor_scores(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Per vendor: smurfing_risk_score and benfords_law_risk_score.

    The per-vendor aggregate is persisted: it is read for the rate statistics,
    the size check of the join and the join itself.
    """
    agg = vendor_aggregates(ledger, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    return agg.select(
        "vendor_id",
        smurfing_from_profile(agg, cfg).alias("smurfing_risk_score"),
        benford_from_counts(cfg).alias("benfords_law_risk_score"),
    )


def score_smurfing(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    scores = vendor_scores(ledger, cfg).select("vendor_id", "smurfing_risk_score")
    return join_dimension(ledger.select("transaction_id", "vendor_id"), scores, on="vendor_id").select(
        "transaction_id", "smurfing_risk_score"
    )


def score_benford(ledger: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    scores = vendor_scores(ledger, cfg).select("vendor_id", "benfords_law_risk_score")
    return join_dimension(ledger.select("transaction_id", "vendor_id"), scores, on="vendor_id").select(
        "transaction_id", "benfords_law_risk_score"
    )


def country_totals(ledger: DataFrame) -> DataFrame:
    """Per vendor country string: the ledger's summed amount."""
    return ledger.groupBy("vendor_country").agg(F.sum("total_value_usd").alias("ledger_total"))


def country_geopolitical_scores(ledger: DataFrame, indicator_responses: DataFrame, trade_totals: DataFrame,
                                countries: DataFrame, chapter_codes: list[str],
                                cfg: ScreenConfig = DEFAULT, totals_by_country: DataFrame | None = None) -> DataFrame:
    """geopolitical_risk_score per screened country (by exact name).

    ``totals_by_country`` (from :func:`country_totals`) may be passed when the
    caller already aggregated the ledger per country.
    """
    lpi = newest_year_values(indicator_responses, LPI_CODE).withColumnRenamed("value", "lpi")
    gdp = newest_year_values(indicator_responses, GDP_CODE).withColumnRenamed("value", "gdp")
    official = official_country_totals(trade_totals, countries, chapter_codes, cfg.geo_reporter, cfg.geo_period, cfg.geo_flow)
    sums = totals_by_country if totals_by_country is not None else country_totals(ledger)
    ledger_sums = sums.select(F.col("vendor_country").alias("country"), "ledger_total")
    c = (
        countries.select("country", "iso2")
        .join(lpi, on="iso2", how="left")
        .join(gdp, on="iso2", how="left")
        .join(official, on="country", how="left")
        .join(ledger_sums, on="country", how="left")
    )
    lp = F.when(F.col("lpi").isNotNull(), clamp((F.lit(5.0) - F.col("lpi")) / 4.0, 0.0, 1.0)).otherwise(F.lit(0.5))
    g = F.when(
        F.col("gdp") > 0,
        F.lit(1.0) - cap(F.log10(F.col("gdp") + 1.0) / math.log10(cfg.geo_gdp_log_top), 1.0),
    ).otherwise(F.lit(0.5))
    share = F.col("ledger_total") / F.col("official")
    t = F.when(
        (F.col("official") > 0) & (F.col("ledger_total") > 0),
        clamp(F.log10(share + 0.01) / 2.0 + 0.5, 0.0, 1.0),
    ).otherwise(F.lit(0.5))
    score = F.round(cap((lp * 0.4 + g * 0.4 + t * 0.2) * 100.0, 100.0), 4)
    sanctioned = F.col("iso2").isNull() | F.lower(F.col("country")).contains("sanctioned")
    return c.select(
        F.col("country").alias("vendor_country"),
        F.when(sanctioned, F.lit(100.0)).otherwise(score).alias("geopolitical_risk_score"),
    )


def score_geopolitical(ledger: DataFrame, country_scores: DataFrame) -> DataFrame:
    return join_dimension(ledger.select("transaction_id", "vendor_country"), country_scores, on="vendor_country").select(
        "transaction_id", "geopolitical_risk_score"
    )


def composite_expr(columns: list[str], cfg: ScreenConfig = DEFAULT) -> "F.Column":
    """Weighted sum of the present score columns, in the fixed order; absent ones are skipped."""
    total = None
    for name, weight in cfg.composite_weights:
        if name not in columns:
            continue
        term = F.col(name) * F.lit(weight)
        total = term if total is None else total + term
    return F.round(total, 4) if total is not None else F.lit(None).cast("double")


def composite_risk(scored: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return scored.select("transaction_id", composite_expr(scored.columns, cfg).alias("composite_risk_score"))


def unweighted_composite(columns: list[str]) -> "F.Column":
    """Mean of the non-NULL score columns present, rounded to 4; NULL when none is."""
    present = [F.col(c) for c in ("ofac_risk_score", "price_delta_risk_score", "smurfing_risk_score",
                                  "benfords_law_risk_score", "geopolitical_risk_score",
                                  "mahalanobis_risk_score") if c in columns]
    if not present:
        return F.lit(None).cast("double")
    arr = F.array_compact(F.array(*present))
    n = F.size(arr)
    return F.when(n > 0, F.round(F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / n, 4))
