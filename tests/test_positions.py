"""Position simulation against a bar-by-bar brute-force walk."""

import math

import pandas as pd
import pytest

from barhouse.plans import rollups, sessions
from compare import assert_same

ROLLUP_SQL = {
    "5m": rollups.OHLCV_5M_SQL, "15m": rollups.OHLCV_15M_SQL, "30m": rollups.OHLCV_30M_SQL,
    "1h": rollups.OHLCV_1H_SQL, "4h": rollups.OHLCV_4H_SQL, "1d": rollups.OHLCV_1D_SESSION_SQL,
}
NAN = float("nan")


def _num(v):
    return NAN if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def _div(a, b):
    if math.isnan(a) or math.isnan(b):
        return NAN
    if b == 0:
        return math.inf if a > 0 else (-math.inf if a < 0 else NAN)
    return a / b


def _min(a, b):
    return NAN if math.isnan(a) or math.isnan(b) else min(a, b)


def _ok(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


@pytest.fixture(scope="module")
def walk(duck_any):
    plans = duck_any.execute("SELECT * FROM positions").fetchall()
    cols = [d[0] for d in duck_any.execute("SELECT * FROM positions LIMIT 0").description]
    scale = dict(duck_any.execute(
        "SELECT symbol, pricescale FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY save_id DESC) rn "
        "FROM settings_saves) WHERE rn = 1"
    ).fetchall())
    series = {}
    for tf, sql in ROLLUP_SQL.items():
        for sym, g in duck_any.execute(sql).fetchdf().groupby("symbol"):
            g = g.sort_values("ts")
            series[(sym, tf)] = [
                (t, None if pd.isna(h) else h, None if pd.isna(lo) else lo, None if pd.isna(c) else c)
                for t, h, lo, c in zip(g.ts, g.high, g.low, g.close)
            ]
    out = []
    for row in plans:
        p = dict(zip(cols, row))
        ps = scale.get(p["symbol"])
        ps = 100000 if ps is None else ps
        e = p["entry_price"]
        long = p["side"] == "long"
        stop = e - p["stop_level"] / ps if long else e + p["stop_level"] / ps
        target = e + p["profit_level"] / ps if long else e - p["profit_level"] / ps
        bars = series.get((p["symbol"], p["tf"]), [])
        last = len(bars) - 1
        hi = min(last, p["close_index"] - 1)
        entry = None
        for i in range(max(p["entry_index"], 0), hi + 1):
            _, h, lo, _ = bars[i]
            if h is not None and lo is not None and lo <= e <= h:
                entry = i
                break
        exit_ = None
        if entry is not None:
            for i in range(entry, hi + 1):
                _, h, lo, _ = bars[i]
                stop_hit = (lo is not None and lo <= stop) if long else (h is not None and h >= stop)
                tgt_hit = (h is not None and h >= target) if long else (lo is not None and lo <= target)
                if stop_hit or tgt_hit:
                    exit_ = (i, "stop" if stop_hit else "target", stop if stop_hit else target)
                    break
        acct, risk, pv = p["account_size"], p["risk"], p["point_value"]
        risk_size = acct * risk / 100 if p["risk_mode"] == "percents" else min(risk, acct)
        er, cr = _num(p["entry_rate"]), _num(p["close_rate"])
        qty = _min(_div(risk_size, abs(e - stop) * pv * er), _div(p["leverage"] * acct, e * pv * er))
        side = 1.0 if long else -1.0
        amount_t = acct + _div(side * (target - e) * qty * pv, cr)
        amount_s = acct + _div(side * (stop - e) * qty * pv, cr)
        price = None
        if entry is not None:
            if exit_ is not None:
                price = exit_[2]
            else:
                k = min(last, p["close_index"])
                price = bars[k][3] if 0 <= k <= last else None
        pnl = None if price is None else (price - e if long else e - price)
        outcome = "not_entered" if entry is None else (exit_[1] if exit_ else "open")
        out.append(dict(
            position_id=p["position_id"], pricescale=ps, stop_price=stop, target_price=target,
            entry_bar=entry, entry_ts=bars[entry][0] if entry is not None else None,
            fill_price=e if entry is not None else None,
            exit_bar=exit_[0] if exit_ else None, exit_ts=bars[exit_[0]][0] if exit_ else None,
            reason=exit_[1] if exit_ else None, exit_price=exit_[2] if exit_ else None,
            risk_size=risk_size, qty=qty, amount_target=amount_t, amount_stop=amount_s,
            status=None if entry is None else ("closed" if exit_ else "open"), price=price, pnl_per_unit=pnl,
            pnl_target=abs(target - e) * qty * pv if entry is not None else None,
            pnl_stop=-abs(stop - e) * qty * pv if entry is not None else None,
            outcome=outcome,
        ))
    return out


def _pick(records, cols, keep=lambda r: True):
    """(columns, rows) straight from the walk's dicts, so null and NaN stay apart."""
    return cols, [tuple(r[c] for c in cols) for r in records if keep(r)]


def test_position_entry(spark, folder, walk):
    cols = ["position_id", "entry_bar", "entry_ts", "fill_price"]
    assert_same(sessions.position_entry(spark, folder), _pick(walk, cols))


def test_position_exit(spark, folder, walk):
    cols = ["position_id", "exit_bar", "exit_ts", "reason", "exit_price"]
    assert_same(sessions.position_exit(spark, folder), _pick(walk, cols, lambda r: r["entry_bar"] is not None))


def test_position_sizing(spark, folder, walk):
    cols = ["position_id", "risk_size", "qty", "amount_target", "amount_stop"]
    actual = {r.position_id: r for r in sessions.position_sizing(spark, folder).collect()}
    assert len(actual) == len(walk)
    for w in walk:
        a = actual[w["position_id"]]
        for c in cols[1:]:
            x, y = getattr(a, c), w[c]
            if isinstance(y, float) and math.isnan(y):
                assert x is not None and math.isnan(x), (w["position_id"], c, x, y)
            elif math.isinf(y):
                assert x == y, (w["position_id"], c, x, y)
            else:
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (w["position_id"], c, x, y)


def test_position_pnl(spark, folder, walk):
    cols = ["position_id", "status", "price", "pnl_per_unit", "pnl_target", "pnl_stop"]
    assert_same(sessions.position_pnl(spark, folder), _pick(walk, cols, lambda r: r["entry_bar"] is not None), digits=4)


def test_position_simulation(spark, folder, walk):
    cols = ["position_id", "stop_price", "target_price", "entry_ts", "outcome", "exit_ts", "exit_price", "price",
            "pnl_per_unit", "qty"]
    actual = sessions.position_simulation(spark, folder)
    assert_same(actual, _pick(walk, cols), digits=4)
    for r in actual.collect():
        if r.entry_ts is not None and r.exit_ts is not None:
            assert r.entry_ts <= r.exit_ts
