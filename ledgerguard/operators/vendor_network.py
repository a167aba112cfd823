"""Vendors tied together by the consignees they share: how much labelled fraud stands around each of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.sources.sinks import materialize


def shared_consignees(ledger: DataFrame, bills: DataFrame) -> DataFrame:
    """(vendor_id, consignee_id, trades): how many of the vendor's trades have a bill for the consignee."""
    named = bills.where("consignee_id IS NOT NULL").select("transaction_id", "consignee_id").distinct()
    return ledger.select("transaction_id", "vendor_id").join(named, "transaction_id").groupBy("vendor_id", "consignee_id").agg(
        F.count("*").alias("trades"))


def _weighted_mean(value: str) -> Column:
    return F.sum(F.col(value) * F.col("trades")) / F.sum("trades")


def network_fraud_exposure(ledger: DataFrame, bills: DataFrame, own_weight: float = 0.15, precision: float = 1e-8) -> DataFrame:
    """Per vendor: distinct consignees, its own fraud rate, and the exposure that its network gives it.

    A consignee's exposure is the mean of its vendors', weighted by trades; a
    vendor's is ``own_weight`` of its own fraud rate plus the rest of its
    consignees' mean. The one solution is approached in steps, each one pass
    over the links in both directions.

    Plain steps shrink the error by 1 - ``own_weight`` each. Since the means
    over both directions have eigenvalues between 0 and 1, Chebyshev's recurrence
    gets there in a fraction of them, with step sizes known in advance: no
    sums travel to the driver, and the number of steps does not depend on the
    data. Vendors without consignees, or whose consignees serve them alone, have
    their own rate and stay out of the steps.
    """
    rate = F.coalesce(F.avg(F.when(F.col("is_fraud").isNotNull(), (F.col("is_fraud") == 1).cast("double"))), F.lit(0.0))
    vendors = materialize(ledger.groupBy("vendor_id").agg(rate.alias("own_fraud_rate")), "vendor-rates")
    links = materialize(shared_consignees(ledger, bills), "vendor-links")
    crowded = links.groupBy("consignee_id").agg(F.count("*").alias("n")).where("n > 1").select("consignee_id")
    open_vendors = links.join(crowded, "consignee_id", "left_semi").select("vendor_id").distinct()
    inner = materialize(links.join(open_vendors, "vendor_id", "left_semi"), "vendor-links")

    def around(state: DataFrame) -> DataFrame:
        """Mean over each vendor's consignees of the means over their vendors."""
        consignees = inner.join(state.select("vendor_id", "exposure"), "vendor_id").groupBy("consignee_id").agg(
            _weighted_mean("exposure").alias("mean"))
        return inner.join(consignees, "consignee_id").groupBy("vendor_id").agg(_weighted_mean("mean").alias("around"))

    # The eigenvalues of "own share taken out" lie between own_weight and 1.
    middle, half = (1 + own_weight) / 2, (1 - own_weight) / 2
    shrink = (math.sqrt(1 / own_weight) - 1) / (math.sqrt(1 / own_weight) + 1)
    steps = math.ceil(math.log(precision / 2) / math.log(shrink))
    state = vendors.join(open_vendors, "vendor_id").select("vendor_id", "own_fraud_rate", F.col("own_fraud_rate").alias("exposure"),
                                                           F.lit(0.0).alias("move"))
    size = 0.0
    for step in range(steps):
        kept = (half * size) ** 2 * (0.5 if step == 1 else 0.25)
        size = 1 / (middle - kept / size) if step else 1 / middle
        residual = own_weight * F.col("own_fraud_rate") + (1 - own_weight) * F.col("around") - F.col("exposure")
        moved = state.join(around(state), "vendor_id").withColumn("move", residual + kept * F.col("move"))
        state = materialize(moved.select(
            "vendor_id", "own_fraud_rate", (F.col("exposure") + size * F.col("move")).alias("exposure"), "move"), "exposure-step")
    served = links.groupBy("vendor_id").agg(F.count("*").alias("consignees"))
    return vendors.join(served, "vendor_id", "left").join(state.select("vendor_id", "exposure"), "vendor_id", "left").select(
        "vendor_id", F.coalesce("consignees", F.lit(0)).alias("consignees"), "own_fraud_rate",
        F.coalesce("exposure", "own_fraud_rate").alias("fraud_exposure"))
