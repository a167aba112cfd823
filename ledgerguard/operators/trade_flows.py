"""Official trade statistics from landed responses, and their reconciliation with the ledger.

Response bodies are parsed with ``from_json``; each request's total is a
higher-order ``aggregate`` over its ``data`` array, so no record is exploded.
The grid is the screened countries times the HS chapters of the commodity
lookup; both are small lookup tables, and the chapter list is read from the
commodity lookup (a handful of values) so the grid is built with ``explode``
rather than by pairing two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.functions.joins import join_dimension

REQUEST_KEYS = ["reporter_code", "partner_code", "period", "flow_code", "hs_chapter"]
BODY_SCHEMA = T.StructType(
    [T.StructField("data", T.ArrayType(T.StructType([T.StructField("primaryValue", T.DoubleType())])))]
)


def trade_flow_totals(responses: DataFrame) -> DataFrame:
    """One total per distinct request; NULL without a successful response holding records."""
    data = F.from_json(F.col("body"), BODY_SCHEMA).getField("data")
    total = F.when(
        F.size(data) > 0,
        F.aggregate(data, F.lit(0.0), lambda acc, r: acc + F.coalesce(r.getField("primaryValue"), F.lit(0.0))),
    )
    return responses.groupBy(*REQUEST_KEYS).agg(
        F.max(F.when(F.col("status") == 200, total)).alias("trade_value_usd")
    )


def chapters(commodities: DataFrame) -> list[tuple[str, str]]:
    """Distinct (hs_chapter, description) pairs of the commodity lookup, sorted."""
    rows = commodities.groupBy("hs_chapter").agg(F.min("hs_description").alias("d")).orderBy("hs_chapter").collect()
    return [(r["hs_chapter"], r["d"]) for r in rows]


def trade_flow_grid(totals: DataFrame, countries: DataFrame, commodities: DataFrame,
                    reporter: int = 842, period: int = 2023, flow_code: str = "M") -> DataFrame:
    """Every screened country (with an M49 code) by HS chapter, with the official value."""
    chapter_list = chapters(commodities)
    chapter_structs = F.array(
        *[F.struct(F.lit(c).alias("hs_chapter"), F.lit(d).alias("hs_description")) for c, d in chapter_list]
    )
    grid = countries.where(F.col("m49").isNotNull()).select(
        "country", F.col("m49").cast("int").alias("m49_code"), F.explode(chapter_structs).alias("ch")
    ).select("country", "m49_code", "ch.hs_chapter", "ch.hs_description")
    wanted = totals.where(
        (F.col("reporter_code") == reporter) & (F.col("period") == period) & (F.col("flow_code") == flow_code)
    ).select(F.col("partner_code").alias("m49_code"), "hs_chapter", "trade_value_usd")
    flow = "Import" if flow_code == "M" else "Export"
    return grid.join(wanted, on=["m49_code", "hs_chapter"], how="left").select(
        "country",
        "m49_code",
        "hs_chapter",
        "hs_description",
        "trade_value_usd",
        F.lit(flow).alias("flow"),
        F.lit(period).cast("int").alias("period"),
    )


def trade_flow_pivot(grid: DataFrame, chapter_codes: list[str]) -> DataFrame:
    """Country by chapter matrix of summed values (a cell without data is 0)."""
    aggs = [
        F.round(F.sum(F.when(F.col("hs_chapter") == c, F.coalesce(F.col("trade_value_usd"), F.lit(0.0)))
                      .otherwise(F.lit(0.0))), 0).alias(f"hs_{c}")
        for c in chapter_codes
    ]
    return grid.groupBy("country").agg(*aggs).orderBy("country")


def trade_flow_reconciliation(ledger: DataFrame, grid: DataFrame, commodities: DataFrame) -> DataFrame:
    """Ledger value against official value per (country, chapter), flagged by their ratio."""
    chapter_of = commodities.select("commodity", "hs_chapter")
    ledger_sums = (
        join_dimension(ledger.select("vendor_country", "commodity", "total_value_usd"), chapter_of,
                       on="commodity", how="inner")
        .groupBy(F.col("vendor_country").alias("country"), "hs_chapter")
        .agg(F.sum("total_value_usd").alias("ledger_value_usd"))
    )
    official = grid.groupBy("country", "hs_chapter").agg(F.sum("trade_value_usd").alias("official_value_usd"))
    ratio = F.round(
        F.try_divide(F.col("ledger_value_usd"), F.when(F.col("official_value_usd") != 0, F.col("official_value_usd"))), 6
    )
    flag = F.when(ratio.isNull(), "NO_DATA").when(ratio > 0.05, "HIGH").otherwise("OK")
    return (
        ledger_sums.join(official, on=["country", "hs_chapter"], how="left")
        .select("country", "hs_chapter", "ledger_value_usd", "official_value_usd", ratio.alias("ratio"), flag.alias("flag"))
        .orderBy(F.col("ratio").desc_nulls_last(), "country", "hs_chapter")
    )


def official_country_totals(totals: DataFrame, countries: DataFrame, chapter_codes: list[str],
                            reporter: int = 842, period: int = 2023, flow_code: str = "M") -> DataFrame:
    """Per country (by M49): the official total over the given chapters, missing unless positive."""
    per_country = (
        totals.where(
            (F.col("reporter_code") == reporter) & (F.col("period") == period) & (F.col("flow_code") == flow_code)
            & F.col("hs_chapter").isin(chapter_codes)
        )
        .groupBy(F.col("partner_code").alias("m49"))
        .agg(F.sum("trade_value_usd").alias("official"))
    )
    return countries.select("country", "m49").join(per_country, on="m49", how="inner").select(
        "country", F.when(F.col("official") > 0, F.col("official")).alias("official")
    )
