"""Distributed statistics that Spark has no single exact aggregate for.

``exact_order_statistics`` finds k-th smallest values of columns without
gathering the column anywhere: ``percentile_approx`` brackets the rank, one
counting pass confirms the bracket, and the search repeats inside it until
the bracket holds few enough rows to read (the whole column is never read,
however small). Each round shrinks the candidates by a
factor of about ``accuracy / 4``, so even a trillion rows need only a handful
of passes, and no task or the driver ever holds more than ``read_limit``
values. A run of ties ends the search early.

``quadratic_form`` turns a small mean vector and matrix (computed once on the
driver from one aggregate row) into a column expression, so per-row distances
stay in generated code.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ_LIMIT = 50_000
ACCURACY = 10_000


class _Target:
    """Search state for one (column, rank): the rank inside the current open/closed interval."""

    def __init__(self, column: str, rank: int, n: int):
        self.column, self.k, self.n = column, rank, n
        self.lo = self.hi = None          # interval bounds; None is unbounded
        self.lo_open = self.hi_open = True
        self.narrowed = False
        self.value = None
        self.done = n == 0

    def inside(self, x):
        cond = x.isNotNull()
        if self.lo is not None:
            cond = cond & ((x > self.lo) if self.lo_open else (x >= self.lo))
        if self.hi is not None:
            cond = cond & ((x < self.hi) if self.hi_open else (x <= self.hi))
        return cond


def exact_order_statistics(df: DataFrame, wanted: list[tuple[str, int]], counts: dict[str, int],
                           accuracy: int = ACCURACY, read_limit: int = READ_LIMIT) -> dict[tuple[str, int], float]:
    """Exact k-th smallest values for several (column, rank) pairs, sharing every pass.

    ``counts`` gives each column's non-NULL count. Each round is two aggregate
    passes for all open targets (sketch bounds, then four counts per target);
    targets whose interval has shrunk to at most ``read_limit`` values are
    then read in one further pass.
    """
    targets = [_Target(c, k, counts[c]) for c, k in wanted]
    while True:
        pending = [t for t in targets if not t.done]
        if not pending:
            break
        readable = [t for t in pending if t.narrowed and t.n <= read_limit]
        if readable:
            cols = [F.when(t.inside(F.col(t.column)), F.col(t.column)).alias(f"t{i}") for i, t in enumerate(readable)]
            any_in = None
            for i in range(len(readable)):
                cond = F.col(f"t{i}").isNotNull()
                any_in = cond if any_in is None else any_in | cond
            rows = df.select(*cols).where(any_in).collect()
            for i, t in enumerate(readable):
                vals = sorted(float(r[f"t{i}"]) for r in rows if r[f"t{i}"] is not None)
                t.value, t.done = vals[t.k], True
            continue
        # Neighbouring ranks lie in one interval and share its sketch, which is the dearest part of a pass.
        intervals = {}
        for t in pending:
            intervals.setdefault((t.column, t.lo, t.lo_open, t.hi, t.hi_open), []).append(t)
        aggs, margin = [], 4.0 / accuracy
        for i, shared in enumerate(intervals.values()):
            x = F.col(shared[0].column)
            middles = [(t.k + 0.5) / t.n for t in shared]
            aggs.append(F.percentile_approx(F.when(shared[0].inside(x), x), [
                q for p in middles for q in (max(0.0, p - margin), min(1.0, p + margin))], accuracy).alias(f"b{i}"))
        bounds = df.agg(*aggs).first()
        for i, shared in enumerate(intervals.values()):
            for j, t in enumerate(shared):
                t.round_lo, t.round_hi = (float(x) for x in bounds[f"b{i}"][2 * j:2 * j + 2])
        count_aggs = []
        for i, t in enumerate(pending):
            lo, hi = t.round_lo, t.round_hi
            x = F.col(t.column)
            inside = t.inside(x)
            count_aggs += [
                F.count_if(inside & (x < lo)).alias(f"lt_lo{i}"), F.count_if(inside & (x <= lo)).alias(f"le_lo{i}"),
                F.count_if(inside & (x < hi)).alias(f"lt_hi{i}"), F.count_if(inside & (x <= hi)).alias(f"le_hi{i}"),
            ]
        c = df.agg(*count_aggs).first()
        for i, t in enumerate(pending):
            lo, hi = t.round_lo, t.round_hi
            lt_lo, le_lo, lt_hi, le_hi = (int(c[f"{name}{i}"]) for name in ("lt_lo", "le_lo", "lt_hi", "le_hi"))
            t.narrowed = True
            if t.k < lt_lo:
                t.hi, t.hi_open, t.n = lo, True, lt_lo
            elif t.k >= le_hi:
                t.lo, t.lo_open, t.k, t.n = hi, True, t.k - le_hi, t.n - le_hi
            elif t.k < le_lo:
                t.value, t.done = lo, True
            elif t.k >= lt_hi:
                t.value, t.done = hi, True
            else:
                # Strictly between the bounds: boundary ties are excluded, so every round shrinks.
                t.lo, t.lo_open, t.hi, t.hi_open = lo, True, hi, True
                t.k, t.n = t.k - le_lo, lt_hi - le_lo
    return {(t.column, rank): t.value for t, (_, rank) in zip(targets, wanted)}


def exact_quantiles(df: DataFrame, columns: list[str], fractions: list[float],
                    counts: dict[str, int] | None = None) -> dict[tuple[str, float], float | None]:
    """Linearly interpolated quantiles (as numpy's default) of several columns."""
    if counts is None:
        row = df.agg(*[F.count(c).alias(c) for c in columns]).first()
        counts = {c: int(row[c]) for c in columns}
    wanted = []
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        for q in fractions:
            pos = q * (n - 1)
            for r in {int(pos // 1), min(n - 1, int(-(-pos // 1)))}:
                if (c, r) not in wanted:
                    wanted.append((c, r))
    found = exact_order_statistics(df, wanted, counts)
    out = {}
    for c in columns:
        n = counts[c]
        for q in fractions:
            if n == 0:
                out[(c, q)] = None
                continue
            pos = q * (n - 1)
            lo_r, hi_r = int(pos // 1), min(n - 1, int(-(-pos // 1)))
            lo, hi = found[(c, lo_r)], found[(c, hi_r)]
            out[(c, q)] = lo + (pos - lo_r) * (hi - lo)
    return out


def exact_medians(df: DataFrame, columns: list[str], counts: dict[str, int]) -> dict[str, float | None]:
    """Medians of several columns (mean of the two middle values for even counts)."""
    wanted = []
    for c in columns:
        n = counts[c]
        if n > 0:
            wanted += [(c, (n - 1) // 2), (c, n // 2)]
    found = exact_order_statistics(df, list(dict.fromkeys(wanted)), counts)
    return {
        c: None if counts[c] == 0 else (found[(c, (counts[c] - 1) // 2)] + found[(c, counts[c] // 2)]) / 2.0
        for c in columns
    }


def approx_median(df: DataFrame, column: str, accuracy: int = ACCURACY) -> float | None:
    row = df.agg(F.percentile_approx(column, 0.5, accuracy).alias("m")).first()
    return None if row["m"] is None else float(row["m"])


def moments(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray | None, np.ndarray | None]:
    """Row count, mean vector and sample covariance from one aggregate pass."""
    k = len(columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n < 2:
        return n, None, None
    mu = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    return n, mu, cov


def quadratic_form(columns: list[Column], mu: np.ndarray, matrix: np.ndarray) -> Column:
    """(x - mu)' M (x - mu) as a column expression with literal coefficients."""
    centred = [c - F.lit(float(m)) for c, m in zip(columns, mu)]
    total = None
    for i, ci in enumerate(centred):
        inner = None
        for j, cj in enumerate(centred):
            coef = float(matrix[i, j])
            if coef == 0.0:
                continue
            term = cj * F.lit(coef)
            inner = term if inner is None else inner + term
        if inner is None:
            continue
        part = ci * inner
        total = part if total is None else total + part
    return F.lit(0.0) if total is None else total
