"""Comparing a Spark result with a reference result, order-insensitively."""

from __future__ import annotations

import math

import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    """Collect a (small) Spark result through Arrow, with plain Python-friendly types."""
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if hasattr(v, "isoformat") and type(v).__name__ == "date":
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results keyed by ``key``: missing, extra and unequal rows."""
    problems = []
    missing_cols = [c for c in expected.columns if c not in actual.columns]
    if missing_cols:
        problems.append(f"missing columns {missing_cols}")
        return problems
    cols = list(expected.columns)
    a = {tuple(_norm(r[k]) for k in key): r for r in actual[cols].to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected[cols].to_dict("records")}
    if len(a) != len(actual):
        problems.append(f"actual has repeated keys: {len(actual)} rows, {len(a)} keys")
    if len(e) != len(expected):
        problems.append(f"expected has repeated keys: {len(expected)} rows, {len(e)} keys")
    only_e = [k for k in e if k not in a]
    only_a = [k for k in a if k not in e]
    if only_e:
        problems.append(f"{len(only_e)} expected keys missing, e.g. {only_e[:limit]}")
    if only_a:
        problems.append(f"{len(only_a)} unexpected keys, e.g. {only_a[:limit]}")
    bad = []
    for k in e:
        if k in a:
            for c in cols:
                x, y = _norm(a[k][c]), _norm(e[k][c])
                if not _close(x, y, rel, abs_):
                    bad.append((k, c, x, y))
    if bad:
        problems.append(f"{len(bad)} unequal cells, e.g. {bad[:limit]}")
    return problems
