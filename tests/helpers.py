"""Comparison of a Spark result with an expected pandas frame, row order ignored."""

import math

import pandas as pd


def _is_missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def values_close(a, b, rel: float = 1e-6) -> bool:
    if _is_missing(a) or _is_missing(b):
        return _is_missing(a) and _is_missing(b)
    if hasattr(a, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(values_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        sample = df[c].dropna()
        if len(sample) and type(sample.iloc[0]).__name__ == "date":
            df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, x = _normalise(got), _normalise(expected)
    bad = []
    for c in g.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), x[c].tolist())):
            if not values_close(a, b, rel):
                bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} differing values, first {bad[:3]}"
