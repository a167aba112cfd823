"""Straightforward single-machine versions of the screen's rules, used only as test references.

They read the test tables with pandas and follow the written rules row by
row, independently of the Spark plans.
"""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd

REQUIRED = ["date", "vendor_id", "vendor_country", "commodity", "volume_mt"]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def current_ledger(data_dir: str) -> pd.DataFrame:
    t = table(data_dir, "trade_ledger")
    t = t.sort_values(["transaction_id", "loaded_at"]).drop_duplicates("transaction_id", keep="last")
    t = t.dropna(subset=REQUIRED)
    for c in ("volume_mt", "market_spot_price", "unit_price_usd", "total_value_usd"):
        t[c] = t[c].astype(float)
    return t.drop(columns=["loaded_at"]).reset_index(drop=True)


def leading(x):
    if x is None or pd.isna(x) or x <= 0:
        return None
    return int(f"{x:.10e}"[0])


def newest_values(data_dir: str, code: str) -> dict:
    resp = table(data_dir, "indicator_responses")
    best = {}
    for body in resp[(resp.status == 200) & (resp.indicator == code)]["body"]:
        doc = json.loads(body)
        recs = doc[1] if isinstance(doc, list) and len(doc) > 1 and doc[1] else []
        for r in recs:
            iso = (r.get("country") or {}).get("id")
            if not iso:
                continue
            try:
                year = int(r.get("date"))
            except (TypeError, ValueError):
                continue
            v = r.get("value")
            try:
                v = float(v) if v is not None and not isinstance(v, bool) else None
                if v is not None and (math.isnan(v) or math.isinf(v)):
                    v = None
            except (TypeError, ValueError):
                v = None
            cur = best.get(iso)
            if cur is None or year > cur[0]:
                best[iso] = (year, v)
            elif year == cur[0] and v is not None and (cur[1] is None or v > cur[1]):
                best[iso] = (year, v)
    return {k: v for k, (_, v) in best.items()}


def trade_totals(data_dir: str) -> dict:
    resp = table(data_dir, "trade_responses")
    out = {}
    for r in resp.itertuples():
        key = (r.reporter_code, r.partner_code, r.period, r.flow_code, r.hs_chapter)
        out.setdefault(key, None)
        if r.status != 200:
            continue
        try:
            data = json.loads(r.body).get("data")
        except (ValueError, AttributeError):
            data = None
        if not data:
            continue
        total = sum((d.get("primaryValue") or 0.0) for d in data)
        out[key] = total if out[key] is None else max(out[key], total)
    return out


def mahalanobis(X: np.ndarray, threshold: float):
    X = X.astype(float).copy()
    for j in range(X.shape[1]):
        col = X[:, j]
        if np.isnan(col).any():
            col[np.isnan(col)] = np.nanmedian(col)
    mu = X.mean(axis=0)
    inv = np.linalg.pinv(np.cov(X, rowvar=False, ddof=1))
    diff = X - mu
    d = np.sqrt(np.maximum(0, np.einsum("ij,jk,ik->i", diff, inv, diff)))
    score = np.round(np.clip(d / threshold * 100, 0, 100), 4)
    return d, score
