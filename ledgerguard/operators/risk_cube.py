"""The dashboard's figures for every choice of country, commodity and risk tier, from one pass over the scored ledger.

The ledger is reduced to one *cell* per combination that occurs. A cell holds
sums and two mergeable sketches, of its vendors and of its composite scores, so
that any selection of cells gives the selection's own figures: distinct vendors
and percentiles too, which cannot be added up from the cells' results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("vendor_country", "commodity", "risk_tier")
#: Distinct vendors are off by about 1 % (one standard error) at this sketch size, and nearly exact below a thousand.
VENDOR_SKETCH_LOG_SIZE = 13
#: Ranks are off by less than 0.5 % at this sketch size.
SCORE_SKETCH_SIZE = 1000


def cube_cells(scored: DataFrame) -> DataFrame:
    """One row per vendor_country, commodity and risk_tier that occur together: sums, counts and sketches."""
    return scored.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("txn_count"),
        F.sum("total_value_usd").alias("total_value_usd"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        F.sum("composite_risk_score").alias("composite_sum"),
        F.count("composite_risk_score").alias("composite_count"),
        F.hll_sketch_agg("vendor_id", VENDOR_SKETCH_LOG_SIZE).alias("vendors"),
        F.kll_sketch_agg_double("composite_risk_score", SCORE_SKETCH_SIZE).alias("composites"),
    )


def _figures() -> list[Column]:
    """The figures of a group of cells."""
    scores, scored = F.kll_merge_agg_double("composites"), F.sum("composite_count")

    def percentile(share: float) -> Column:
        return F.when(scored > 0, F.kll_sketch_get_quantile_double(scores, F.lit(share)))

    return [
        F.coalesce(F.sum("txn_count"), F.lit(0)).alias("txn_count"),
        F.sum("total_value_usd").alias("total_value_usd"),
        F.coalesce(F.sum("fraud_txns"), F.lit(0)).alias("fraud_txns"),
        F.try_divide(F.sum("composite_sum"), scored).alias("mean_composite"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("vendors")), F.lit(0)).alias("approx_vendors"),
        percentile(0.50).alias("p50_composite"),
        percentile(0.95).alias("p95_composite"),
    ]


def risk_cube(cells: DataFrame) -> DataFrame:
    """Figures of every combination of the three dimensions and of every subset of them; NULL means all."""
    return cells.cube(*DIMENSIONS).agg(*_figures())


def selection_figures(cells: DataFrame, countries=(), commodities=(), tiers=()) -> DataFrame:
    """One row of figures for any choice of several countries, commodities and tiers; an empty choice means all."""
    for column, chosen in zip(DIMENSIONS, (countries, commodities, tiers)):
        if chosen:
            cells = cells.where(F.col(column).isin(list(chosen)))
    return cells.agg(*_figures())
