"""History queries against a per-request brute-force replay of the chart feed rules."""

import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from barhouse.operators import history as H
from barhouse.plans import rollups

TF = {"1": "1m", "5": "5m", "15": "15m", "30": "30m", "60": "1h", "240": "4h", "D": "1d", "1D": "1d", "W": "1w", "1W": "1w"}
ROLLUP_SQL = {
    "5m": rollups.OHLCV_5M_SQL, "15m": rollups.OHLCV_15M_SQL, "30m": rollups.OHLCV_30M_SQL, "1h": rollups.OHLCV_1H_SQL,
    "4h": rollups.OHLCV_4H_SQL, "1d": rollups.OHLCV_1D_SESSION_SQL, "1w": rollups.OHLCV_1W_SESSION_SQL,
}


def _day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return None


def _utc(seconds):
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def _null(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _unix(ts):
    return int(pd.Timestamp(ts).tz_localize("UTC").timestamp() // 1)


@pytest.fixture(scope="module")
def replay(duck_any):
    req = duck_any.execute("SELECT * FROM history_requests").fetchdf()
    ses = duck_any.execute("SELECT * FROM backtest_sessions").fetchdf()
    sessions = {r.session_id: r for r in ses.itertuples(index=False)}
    bars = {"1m": duck_any.execute(
        "SELECT symbol, ts, open, high, low, close, volume, import_id, line_no FROM minute_bars WHERE ts IS NOT NULL"
    ).fetchdf()}
    for tf, sql in ROLLUP_SQL.items():
        b = duck_any.execute(sql).fetchdf()
        b["import_id"] = None
        b["line_no"] = None
        bars[tf] = b
    by = {tf: {s: g.sort_values(["ts"], kind="stable") for s, g in b.groupby("symbol")} for tf, b in bars.items()}
    windows, rows, nexts = [], [], {}
    for r in req.itertuples(index=False):
        tf = TF.get(r.resolution)
        if tf is None:
            windows.append((r.request_id, None, "bad_resolution", None, None, None, None))
            continue
        start = end = None
        s = sessions.get(r.session_id) if isinstance(r.session_id, str) else None
        if s is not None and not (pd.notna(s.all_time) and bool(s.all_time)):
            a, b = _day(s.time_start), _day(s.time_end)
            if a is not None and s.time_end:
                start, end = a, b
        g = by[tf].get(r.symbol)
        last = None if g is None or g.empty else g["ts"].max().to_pydatetime()
        present = [x for x in (last, end) if x is not None]
        cap = min(present) if present else None
        frm, to = _utc(r.from_ts), _utc(r.to_ts)
        if cap is not None and to > cap:
            frm, to = cap - (to - frm), cap
        if start is not None and frm < start:
            frm = start
        status = "no_data" if frm > to else "ok"
        windows.append((r.request_id, tf, status, frm, to, start, end))
        if status != "ok":
            continue
        got = []
        if g is not None:
            g = g.sort_values(["ts", "import_id", "line_no"], kind="stable", na_position="first")
            if pd.notna(r.countback) and r.countback > 0:
                c = g[(g.ts <= to) & ((g.ts >= start) if start is not None else True)]
                got = list(c.tail(int(r.countback)).itertuples(index=False))
            else:
                got = list(g[(g.ts >= frm) & (g.ts <= to)].itertuples(index=False))
        for b in got:
            rows.append((r.request_id, b.ts, b.open, b.high, b.low, b.close, 0.0 if pd.isna(b.volume) else b.volume,
                         b.import_id, b.line_no))
        if not got:
            nxt = None
            if g is not None:
                later = g[(g.ts > to) & ((g.ts <= cap) if cap is not None else True)]
                if not later.empty:
                    nxt = _unix(later.ts.min())
            nexts[r.request_id] = nxt
    return req, windows, rows, nexts


@pytest.mark.parametrize(
    ("time_start", "time_end", "expected"),
    [
        ("2024-01-10", "2024-01-20", (datetime(2024, 1, 10), datetime(2024, 1, 20))),
        ("2024-01-10", "soon", (datetime(2024, 1, 10), None)),
        ("soon", "2024-01-20", (None, None)),
        ("2024-01-10", "", (None, None)),
    ],
)
def test_sessions_clamp_by_readable_dates(spark, time_start, time_end, expected):
    """A made-up store of one bar a day in January, and a request for the whole month."""
    days = [("X", datetime(2024, 1, day), *[1.0] * 5, 1, day) for day in range(1, 31)]
    bars = spark.createDataFrame(
        days, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, import_id long, line_no long"
    )
    sessions = spark.createDataFrame(
        [("s", time_start, time_end, False)], "session_id string, time_start string, time_end string, all_time boolean"
    )
    requests = spark.createDataFrame(
        [(1, "X", "1", 1704067200, 1706659200, None, "s")],
        "request_id long, symbol string, resolution string, from_ts long, to_ts long, countback long, session_id string",
    )
    indexed = H.bars_by_timeframe(bars, ["1m"])
    buckets = H.bar_buckets(indexed)
    windows = H.request_windows(requests, sessions, H.last_bar_times(buckets))
    window = windows.first()
    assert (window.sess_start, window.sess_end) == expected
    last = min(filter(None, (expected[1], datetime(2024, 1, 30))))
    first = max(filter(None, (expected[0], last - timedelta(days=30))))
    assert (window.eff_from, window.eff_to) == (first, last)
    assert H.history_rows(windows, buckets, indexed).count() == sum(first <= row[1] <= last for row in days)
