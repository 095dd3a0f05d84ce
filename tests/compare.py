"""Row-set comparison of a Spark result with an expected pandas frame."""

import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows(records, digits: int = 6) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _records(data):
    """(columns, tuples) from a Spark DataFrame, a pandas frame or a (columns, tuples) pair."""
    if hasattr(data, "collect") and hasattr(data, "schema"):
        return list(data.columns), [tuple(r) for r in data.collect()]
    if isinstance(data, pd.DataFrame):
        frame = data.astype(object).where(data.notna(), None)
        return list(data.columns), [tuple(r) for r in frame.itertuples(index=False)]
    return list(data[0]), [tuple(r) for r in data[1]]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(actual, expected, digits: int = 6, columns: bool = True) -> None:
    """Compare as multisets of rounded rows (null and NaN kept apart)."""
    ca, ra = _records(actual)
    cb, rb = _records(expected)
    if columns:
        assert ca == cb, (ca, cb)
    ra, rb = rows(ra, digits), rows(rb, digits)
    if ra != rb:
        sa, sb = set(ra), set(rb)
        raise AssertionError(
            f"{len(ra)} vs {len(rb)} rows; only actual: {sorted(sa - sb, key=str)[:5]}; "
            f"only expected: {sorted(sb - sa, key=str)[:5]}"
        )
