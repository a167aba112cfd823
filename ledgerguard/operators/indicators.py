"""Country indicators from landed feed responses.

A response body is ``[meta, records]``. Records are flattened with
``from_json`` + ``explode``; values that are JSON numbers or numeric strings
are kept. The indicator feed is small and fixed in size (countries x
indicators), but nothing here depends on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.config import INDICATOR_SCALES
from ledgerguard.functions.columns import clamp

RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("country", T.StructType([T.StructField("id", T.StringType())])),
            T.StructField("date", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
)


def whole_number(text: str) -> F.Column:
    """The number that ``text`` is in full; NULL for any other text, such as ``12d``."""
    number = F.trim(F.col(text))
    return F.when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), number.try_cast("double"))


def indicator_records(responses: DataFrame) -> DataFrame:
    """Valid records of successful responses: indicator, iso2, year, value.

    A record is valid when its country id is a non-empty string and its value
    is a finite number (a JSON number or a string that reads fully as one).
    """
    records = F.from_json(F.get_json_object(F.col("body"), "$[1]"), RECORD_SCHEMA)
    flat = responses.where(F.col("status") == 200).select("indicator", F.explode(records).alias("r"))
    value = whole_number("r.value")
    return (
        flat.select(
            "indicator",
            F.col("r.country.id").alias("iso2"),
            F.col("r.date").try_cast("int").alias("year"),
            value.alias("value"),
        )
        .where(F.col("iso2").isNotNull() & (F.length("iso2") > 0))
        .where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    )


def indicator_latest(responses: DataFrame) -> DataFrame:
    """Per (indicator, iso2): the valid record with the greatest year; ties take the smallest value."""
    rec = indicator_records(responses)
    order = F.struct(F.coalesce(F.col("year"), F.lit(-(2**31))).alias("y"), (-F.col("value")).alias("v"))
    return (
        rec.groupBy("indicator", "iso2")
        .agg(F.max_by(F.struct("year", "value"), order).alias("b"))
        .select("indicator", "iso2", F.col("b.year").alias("year"), F.col("b.value").alias("value"))
    )


def newest_year_values(responses: DataFrame, indicator: str) -> DataFrame:
    """Per iso2: the value of the newest-year record, missing when that record has no number.

    This is the single-most-recent-value lookup of the country score: an older
    year never stands in for a missing newest one.
    """
    records = F.from_json(F.get_json_object(F.col("body"), "$[1]"), RECORD_SCHEMA)
    flat = responses.where((F.col("status") == 200) & (F.col("indicator") == indicator)).select(
        F.explode(records).alias("r")
    )
    rec = flat.select(
        F.col("r.country.id").alias("iso2"),
        F.col("r.date").try_cast("int").alias("year"),
        whole_number("r.value").alias("value"),
    ).where(F.col("iso2").isNotNull() & (F.length("iso2") > 0))
    rec = rec.withColumn("value", F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value")))
    newest = rec.groupBy("iso2").agg(F.max("year").alias("year"))
    return (
        rec.join(newest, on=["iso2", "year"], how="inner")
        .groupBy("iso2")
        .agg(F.max("value").alias("value"))
    )


def _scale_columns():
    lo = hi = is_log = worse_high = None
    for code, _short, s_lo, s_hi, s_log, s_worse in INDICATOR_SCALES:
        cond = F.col("indicator") == code
        lo = F.when(cond, F.lit(s_lo)) if lo is None else lo.when(cond, F.lit(s_lo))
        hi = F.when(cond, F.lit(s_hi)) if hi is None else hi.when(cond, F.lit(s_hi))
        is_log = F.when(cond, F.lit(s_log)) if is_log is None else is_log.when(cond, F.lit(s_log))
        worse_high = F.when(cond, F.lit(s_worse)) if worse_high is None else worse_high.when(cond, F.lit(s_worse))
    return lo, hi, is_log, worse_high


def indicator_risk(latest: DataFrame) -> DataFrame:
    """0-100 risk of each latest value on its indicator's fixed scale."""
    lo, hi, is_log, worse_high = _scale_columns()
    v = F.col("value")
    linear = F.try_divide(v - lo, hi - lo)
    logged = F.log10(F.when(v < 1, F.lit(1.0)).otherwise(v)) / F.log10(hi)
    norm = F.when(hi == lo, F.lit(0.5)).otherwise(clamp(F.when(is_log, logged).otherwise(linear), 0.0, 1.0))
    risk = F.when(worse_high, F.round(norm * 100.0, 2)).otherwise(F.round((F.lit(1.0) - norm) * 100.0, 2))
    return latest.where(lo.isNotNull()).select("indicator", "iso2", "value", risk.alias("risk"))


def country_indicator_composite(risks: DataFrame, countries: DataFrame) -> DataFrame:
    """Per screened country with an ISO code: five values, five risks and their mean."""
    aggs = []
    names = []
    for code, short, *_ in INDICATOR_SCALES:
        is_code = F.col("indicator") == code
        aggs.append(F.max(F.when(is_code, F.col("value"))).alias(f"{short}_value"))
        aggs.append(F.max(F.when(is_code, F.col("risk"))).alias(f"{short}_risk"))
        names.append(short)
    wide = risks.groupBy("iso2").agg(*aggs)
    listed = countries.where(F.col("iso2").isNotNull()).select("country", "iso2")
    joined = listed.join(wide, on="iso2", how="left")
    risk_cols = [F.col(f"{s}_risk") for s in names]
    present = F.array_compact(F.array(*risk_cols))
    used = F.size(present)
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / used
    cols = [F.col("country"), F.col("iso2")]
    for s in names:
        cols += [F.round(F.col(f"{s}_value"), 4).alias(f"{s}_value"), F.col(f"{s}_risk")]
    cols += [
        used.cast("int").alias("indicators_used"),
        F.when(used > 0, F.round(mean, 2)).otherwise(F.lit(0.0)).alias("composite_wb_risk"),
    ]
    return joined.select(*cols).orderBy("composite_wb_risk", "country")
