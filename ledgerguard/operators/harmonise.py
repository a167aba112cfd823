"""Standard spellings for the ledger's country, commodity and payment method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.functions.columns import col
from ledgerguard.functions.joins import broadcast_if_small
from ledgerguard.sources.ledger import LEDGER_COLUMNS

PAYMENT_METHODS = ("Wire", "Letter_of_Credit", "Open_Account")
HARMONISED = ("vendor_country", "commodity", "payment_method")


def spelling_form(text: str | Column) -> Column:
    """Lower case, with every run of white space, hyphens and underscores as one underscore and none at the ends."""
    return F.regexp_replace(F.regexp_replace(F.lower(col(text)), r"(?U)[\s_-]+", "_"), "^_|_$", "")


def standard_spellings(countries: DataFrame, commodities: DataFrame) -> DataFrame:
    """(field, form, standard): the spellings to use; of two with equal form, the first in order."""
    methods = countries.sparkSession.createDataFrame([(name,) for name in PAYMENT_METHODS], "standard string")
    named = [countries.select(F.col("country").alias("standard")), commodities.select(F.col("commodity").alias("standard")), methods]
    listed = None
    for field, names in zip(HARMONISED, named):
        rows = names.select(F.lit(field).alias("field"), spelling_form("standard").alias("form"), "standard")
        listed = rows if listed is None else listed.unionAll(rows)
    return listed.where("form IS NOT NULL").groupBy("field", "form").agg(F.min("standard").alias("standard"))


def harmonise_ledger(ledger: DataFrame, spellings: DataFrame) -> DataFrame:
    """The ledger with each harmonised field in its standard spelling, or as stored where there is none."""
    out = ledger
    for field in HARMONISED:
        known = spellings.where(F.col("field") == field).select(F.col("form").alias("_form"), F.col("standard").alias("_standard"))
        out = out.join(broadcast_if_small(known), spelling_form(field) == F.col("_form"), "left").withColumn(
            field, F.coalesce("_standard", field)).drop("_form", "_standard")
    return out.select(*LEDGER_COLUMNS)


def without_standard(harmonised: DataFrame, spellings: DataFrame) -> DataFrame:
    """(field, value, txns): values that no standard spelling covers, and how many trades carry them."""
    values = F.explode(F.array(*(F.struct(F.lit(field).alias("field"), F.col(field).alias("value")) for field in HARMONISED)))
    counts = harmonised.select(values.alias("entry")).select("entry.*").where("value IS NOT NULL").groupBy("field", "value").agg(
        F.count("*").alias("txns"))
    known = spellings.select("field", F.col("standard").alias("value"))
    return counts.join(broadcast_if_small(known), ["field", "value"], "left_anti")
