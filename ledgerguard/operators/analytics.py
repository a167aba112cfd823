"""The tables behind the risk dashboard and the run summaries.

All are aggregates of the scored ledger. Where a share of a total is needed,
the total is a window over the *aggregated* result (a handful of rows per
tier, type or month), never over the ledger itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard.config import SCORE_COLUMNS
from ledgerguard.functions.columns import (
    benford_expected,
    cap,
    leading_digit,
    log1p_pos,
    month_key,
    price_deviation_pct,
    risk_tier,
)

SUMMARY_COLUMNS = (*SCORE_COLUMNS, "composite_risk_score")


def _share(count: str = "count") -> Column:
    return F.col(count) * 100.0 / F.sum(count).over(Window.partitionBy(F.lit(0)))


def portfolio_kpis(scored: DataFrame, outlier: Column) -> DataFrame:
    """One row: volume, fraud, critical trades, mean risk, vendors, sanctions hits and outliers."""
    n = F.count(F.lit(1))
    row = scored.agg(
        n.alias("txn_count"),
        (F.sum("total_value_usd") / 1e9).alias("total_value_busd"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical_count"),
        F.avg("composite_risk_score").alias("mean_composite"),
        F.count_if(F.col("composite_risk_score").isNull()).alias("unscored_count"),
        F.count_distinct("vendor_id").alias("distinct_vendors"),
        F.count_if(F.col("ofac_risk_score") == 100).alias("sanctions_hits"),
        F.count_if(outlier).alias("outlier_count"),
    )

    def pct(c: str) -> Column:
        return F.try_divide(F.col(c) * 100.0, F.col("txn_count"))

    return row.select(
        "txn_count", "total_value_busd", "fraud_count", pct("fraud_count").alias("fraud_rate_pct"),
        "critical_count", "mean_composite", "unscored_count", "distinct_vendors", "sanctions_hits",
        pct("sanctions_hits").alias("sanctions_share_pct"), "outlier_count", pct("outlier_count").alias("outlier_share_pct"),
    )


def score_summary(scored: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per score, rounded to 2.

    One pass counts equal values per score; scores are rounded to four decimals
    within 0-100, so at most a million distinct values each go on from there.
    """
    present = [c for c in columns if c in scored.columns]
    named = F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).cast("double").alias("v")) for c in present])
    counts = scored.select(F.explode(named).alias("s")).select("s.*").groupBy("score", "v").agg(F.count("v").alias("n"))
    none = scored.sparkSession.createDataFrame([(c, None, 0) for c in present], "score string, v double, n bigint")
    counts = counts.unionByName(none)  # an empty ledger has a row per score too
    n, v = F.col("n"), F.col("v")
    total = F.sum("n")
    mean = F.try_divide(F.sum(v * n), total)
    # Squares around 50, the middle of the scale, keep the subtraction below exact enough.
    spread = F.sum((v - 50.0) * (v - 50.0) * n) - total * (mean - 50.0) * (mean - 50.0)
    stats = counts.groupBy("score").agg(
        total.alias("count"),
        mean.alias("mean"),
        F.when(total > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (total - 1))).alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", [0.25, 0.5, 0.75], n).alias("q"),
        F.max("v").alias("max"),
    )
    values = {"mean": "mean", "std": "std", "min": "min", "p25": F.col("q")[0], "p50": F.col("q")[1],
              "p75": F.col("q")[2], "max": "max"}
    return stats.select("score", "count", *[F.round(value, 2).alias(name) for name, value in values.items()])


def score_drift_by_load_month(scored: DataFrame, corrected: DataFrame, late_days: int = 14) -> DataFrame:
    """Composite statistics per month in which the current records were loaded.

    ``scored`` carries ``loaded_at``; ``corrected`` lists the ids of trades with
    an earlier version. Quartiles come from counts of equal scores, which have
    at most a million distinct values a month however many trades there are.
    """
    s = F.col("composite_risk_score")
    late = F.col("loaded_at") > F.date_add("date", late_days).cast("timestamp_ntz")
    marked = scored.join(corrected.withColumn("corrected", F.lit(True)), on="transaction_id", how="left").withColumn(
        "load_month", month_key("loaded_at"))
    per_value = marked.groupBy("load_month", "composite_risk_score").agg(
        F.count("*").alias("n"),
        F.count_if(late).alias("late"),
        F.count("corrected").alias("corrected"),
        F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical"),
    )
    scores = F.when(s.isNotNull(), F.col("n"))
    per_month = per_value.groupBy("load_month").agg(
        F.sum("n").alias("txn_count"),
        F.sum("late").alias("late_txns"),
        F.sum("corrected").alias("corrected_txns"),
        F.coalesce(F.sum(scores), F.lit(0)).alias("scored_count"),
        F.sum(s * F.col("n")).alias("total"),
        F.min(s).alias("min"),
        F.percentile(s, [0.25, 0.5, 0.75], F.col("n")).alias("quartiles"),
        F.max(s).alias("max"),
        F.sum("critical").alias("critical_txns"),
    ).withColumn("mean", F.try_divide("total", "scored_count"))
    spread = per_value.join(F.broadcast(per_month.select("load_month", "mean")), on="load_month").groupBy("load_month").agg(
        F.sum(F.pow(s - F.col("mean"), 2) * F.col("n")).alias("squares"))
    earlier = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    return per_month.join(spread, on="load_month").select(
        "load_month", "txn_count", "late_txns", "corrected_txns", "scored_count", "mean",
        F.when(F.col("scored_count") > 1, F.sqrt(F.col("squares") / (F.col("scored_count") - 1))).alias("std"),
        "min", *[F.col("quartiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))], "max",
        "critical_txns",
        F.try_divide(F.sum("total").over(earlier), F.sum("scored_count").over(earlier)).alias("prior_mean"),
    )


def tier_changes(rescored: DataFrame, tiers: tuple[str, ...]) -> DataFrame:
    """Trades, labelled fraud and value per (current_tier, proposed_tier), all pairs of ``tiers`` included."""
    names = F.array(*[F.lit(t) for t in tiers])
    pairs = rescored.sparkSession.range(1).select(F.explode(names).alias("current_tier")).select(
        "current_tier", F.explode(names).alias("proposed_tier"))
    moved = rescored.groupBy("current_tier", "proposed_tier").agg(
        F.count("*").alias("txns"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        F.sum("total_value_usd").alias("total_value_usd"),
    )
    return pairs.join(moved, on=["current_tier", "proposed_tier"], how="left").fillna(
        0, ["txns", "fraud_txns", "total_value_usd"])


def tier_distribution(scored: DataFrame, tbml: DataFrame) -> DataFrame:
    """Trades per risk tier and vendors per TBML tier, each with its share."""
    trades = scored.groupBy(F.col("risk_tier").alias("tier")).agg(F.count(F.lit(1)).alias("count"))
    vendors = tbml.groupBy(F.col("tbml_risk_tier").alias("tier")).agg(F.count(F.lit(1)).alias("count"))
    return (
        trades.select(F.lit("risk_tier").alias("kind"), "tier", "count", _share().alias("pct"))
        .unionByName(vendors.select(F.lit("tbml_tier").alias("kind"), "tier", "count", _share().alias("pct")))
        .orderBy("kind", F.col("count").desc(), "tier")
    )


def top_risk_transactions(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k trades with the greatest composite, ties by transaction_id."""
    return (
        scored.where(F.col("composite_risk_score").isNotNull())
        .orderBy(F.col("composite_risk_score").desc(), "transaction_id")
        .limit(k)
        .select("transaction_id", "date", "vendor_id", "vendor_country", "fraud_type", "risk_tier",
                *SCORE_COLUMNS, "composite_risk_score")
    )


def benford_distribution(ledger: DataFrame, amount: str = "total_value_usd", flag_points: float = 2.0) -> DataFrame:
    """Nine rows: observed and expected leading-digit shares (%) and their gap."""
    digit = leading_digit(amount)
    counts = ledger.agg(F.count(digit).alias("total"), *[F.count_if(digit == d).alias(f"d{d}") for d in range(1, 10)])
    rows = F.array(*[
        F.struct(F.lit(d).alias("digit"), F.col(f"d{d}").alias("n"), F.lit(100.0 * benford_expected(d)).alias("e"))
        for d in range(1, 10)
    ])
    long = counts.select("total", F.explode(rows).alias("r")).select("total", "r.*")
    observed = F.when(F.col("total") > 0, F.col("n") * 100.0 / F.col("total")).otherwise(F.lit(0.0))
    dev = F.abs(observed - F.col("e"))
    return long.select(
        F.col("digit").cast("int").alias("digit"),
        F.round(observed, 3).alias("observed"),
        F.round("e", 3).alias("expected"),
        F.round(dev, 3).alias("deviation"),
        (F.round(dev, 3) > flag_points).alias("flagged"),
    ).orderBy("digit")


def risk_heatmap(scored: DataFrame, commodities: list[str]) -> DataFrame:
    """Mean composite (rounded to 2) per vendor country, one column per listed commodity."""
    return scored.groupBy("vendor_country").agg(
        *[F.round(F.avg(F.when(F.col("commodity") == c, F.col("composite_risk_score"))), 2).alias(c) for c in commodities]
    ).orderBy("vendor_country")


def outlier_classes(ledger: DataFrame, outlier: Column, y_cap: float = 200.0) -> DataFrame:
    """Counts and mean coordinates of the outlier scatter's classes."""
    x = F.coalesce(log1p_pos("total_value_usd"), F.lit(0.0))
    y = F.coalesce(cap(price_deviation_pct(), y_cap), F.lit(0.0))
    cls = F.when(F.col("is_fraud") == 1, "fraud").when(outlier, "outlier").otherwise("normal")
    return (
        ledger.select(cls.alias("class"), x.alias("x"), y.alias("y"))
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"))
    )


def histogram(values: DataFrame, series: str, bins: int) -> DataFrame:
    """Equal-width bins of column ``v``; the maximum falls in the last bin, a constant gives one bin.

    The range is one aggregate row read on the driver; counting is one
    grouped aggregate over the bin index.
    """
    spark = values.sparkSession
    st = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean")).first()
    schema = "series string, bin int, lower double, upper double, count bigint, mean double"
    if st["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi, mean = float(st["lo"]), float(st["hi"]), float(st["mean"])
    nb = bins if hi > lo else 1
    w = (hi - lo) / nb
    idx = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)) if w > 0 else F.lit(0)
    idx = F.when(idx >= nb, F.lit(nb - 1)).otherwise(idx).cast("int")
    counts = values.where(F.col("v").isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(nb).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, on="bin", how="left").select(
        F.lit(series).alias("series"),
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.lit(mean).alias("mean"),
    )


def score_histogram(scored: DataFrame, distance: Column, score: str = "composite_risk_score",
                    score_bins: int = 60, distance_bins: int = 80) -> DataFrame:
    """Histogram rows of a score (60 bins) and of the outlier distance (80 bins)."""
    s = histogram(scored.select(F.col(score).alias("v")), "score", score_bins)
    d = histogram(scored.select(distance.alias("v")), "distance", distance_bins)
    return s.unionByName(d).orderBy("series", "bin")


def monthly_risk_trend(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy(month_key("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.round(F.avg("composite_risk_score"), 2).alias("avg_risk"))
        .orderBy("month")
    )


def fraud_type_breakdown(ledger: DataFrame) -> DataFrame:
    counts = (
        ledger.where((F.col("is_fraud") == 1) & F.col("fraud_type").isNotNull())
        .groupBy("fraud_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select("fraud_type", "count", _share().alias("pct")).orderBy(F.col("count").desc(), "fraud_type")


def country_risk_ranking(scored: DataFrame, score: str = "composite_risk_score") -> DataFrame:
    avg = F.round(F.avg(score), 2)
    ranked = scored.groupBy("vendor_country").agg(avg.alias("avg_score")).where(F.col("avg_score").isNotNull())
    band = F.when(F.col("avg_score") > 50, "HIGH").when(F.col("avg_score") > 25, "MEDIUM").otherwise("LOW")
    return ranked.select("vendor_country", "avg_score", band.alias("band")).orderBy("avg_score", "vendor_country")


def top_risk_vendors(scored: DataFrame, k: int = 50) -> DataFrame:
    cols = [*SCORE_COLUMNS, "composite_risk_score"]
    per_vendor = scored.groupBy("vendor_id", "vendor_country").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("total_value_usd").try_cast("bigint").alias("total_value_usd"),
        *[F.round(F.avg(c), 2).alias(f"avg_{c}") for c in cols],
    )
    return (
        per_vendor.withColumn("tier", risk_tier("avg_composite_risk_score"))
        .orderBy(F.col("avg_composite_risk_score").desc_nulls_last(), "vendor_id", "vendor_country")
        .limit(k)
    )


def vendor_risk_profile(scored: DataFrame, tbml: DataFrame) -> DataFrame:
    per_vendor = scored.groupBy("vendor_id").agg(
        F.max("smurfing_risk_score").alias("smurfing_risk_score"),
        F.max("benfords_law_risk_score").alias("benfords_law_risk_score"),
        F.max("ofac_risk_score").alias("max_ofac_score"),
        F.avg("composite_risk_score").alias("mean_composite"),
        F.max("composite_risk_score").alias("max_composite"),
        F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical_txns"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        F.count_distinct("vendor_country").alias("countries"),
    )
    return per_vendor.join(tbml.select("vendor_id", "tbml_risk_tier", "near_ctr_txns"), on="vendor_id", how="left").select(
        "vendor_id", "tbml_risk_tier", "near_ctr_txns", "smurfing_risk_score", "benfords_law_risk_score",
        "max_ofac_score", "mean_composite", "max_composite", "critical_txns", "fraud_txns", "countries",
    )


def ledger_slice(scored: DataFrame, countries=(), commodities=(), tiers=()) -> DataFrame:
    """Rows whose country, commodity and tier are in every non-empty list (exact match)."""
    out = scored
    for column, values in (("vendor_country", countries), ("commodity", commodities), ("risk_tier", tiers)):
        if values:
            out = out.where(F.col(column).isin(list(values)))
    return out


def slice_choices(scored: DataFrame) -> DataFrame:
    parts = [
        scored.select(F.lit(name).alias("filter"), F.col(column).alias("value")).where(F.col("value").isNotNull())
        for name, column in (("country", "vendor_country"), ("commodity", "commodity"), ("tier", "risk_tier"))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("filter", "value")
