"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. NULL handling is explicit: Spark's ``least``/``greatest``
skip NULLs, which would turn a missing input into a maximal score, so clamps
are written with ``when``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, ScreenConfig


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so every later comparison follows SQL NULL rules."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """Infinite values and NaN become NULL."""
    return F.when(F.abs(col(c)) < float("inf"), col(c))


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None)).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def cap(c: Column, hi: float) -> Column:
    """min(c, hi) that keeps NULL as NULL."""
    return F.when(c > hi, F.lit(hi)).otherwise(c)


def price_deviation_pct(unit: str | Column = "unit_price_usd", spot: str | Column = "market_spot_price") -> Column:
    """|unit - spot| / spot * 100; NULL when a price is NULL or spot is 0."""
    u, s = col(unit), col(spot)
    return F.try_divide(F.abs(u - s), F.when(s != 0, s)) * F.lit(100.0)


def near_threshold(total: str | Column = "total_value_usd", cfg: ScreenConfig = DEFAULT) -> Column:
    """True for amounts in [0.75 * threshold, threshold), NULL for a NULL amount."""
    t = col(total)
    return (t >= F.lit(cfg.near_lower)) & (t < F.lit(cfg.ctr_threshold))


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both ends (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normalise_country(c: str | Column) -> Column:
    """Strip, lower-case, and turn each space and hyphen into an underscore."""
    return F.regexp_replace(F.lower(strip_ws(c)), "[ -]", "_")


def leading_digit(amount: str | Column = "total_value_usd") -> Column:
    """First digit of a positive amount in 10-decimal scientific notation; NULL otherwise."""
    a = col(amount)
    return F.when(a > 0, F.substring(F.format_string("%.10e", a), 1, 1).try_cast("int"))


def benford_expected(d: int) -> float:
    return math.log10(1.0 + 1.0 / d)


def risk_tier(score: str | Column = "composite_risk_score", cfg: ScreenConfig = DEFAULT) -> Column:
    """CRITICAL / HIGH / MEDIUM / LOW on inclusive cut-offs; NULL gives LOW."""
    s = col(score)
    expr = None
    for name, cut in cfg.tier_cuts:
        expr = F.when(s >= cut, F.lit(name)) if expr is None else expr.when(s >= cut, F.lit(name))
    return expr.otherwise(F.lit("LOW"))


def log1p_pos(c: str | Column) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL."""
    x = col(c)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def month_key(date: str | Column = "date") -> Column:
    return F.date_format(col(date), "yyyy-MM")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, date or ISO string (no local-zone shift)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") and hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")
