"""Row-set comparison of a Spark result with a reference result (pandas frames)."""

from __future__ import annotations

import math
import datetime as dt

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _equal(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, columns=None) -> list[str]:
    """Differences between two row bags over ``columns`` (default: the expected columns)."""
    cols = list(columns or expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for i, (x, y) in enumerate(zip(a, e)):
        if not all(_equal(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 8:
                break
    return problems
