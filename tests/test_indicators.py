"""Indicators on hourly bars against straightforward per-series pandas/numpy loops."""

import math

import numpy as np
import pandas as pd
import pytest

from barhouse.operators import indicators as I
from barhouse.plans import charts, rollups
from compare import assert_same


@pytest.fixture(autouse=True, params=[4096, 24], ids=["chunk4096", "chunk24"])
def chunk_size(request, monkeypatch):
    """Run every indicator with the default chunk and with chunks short enough to cross many boundaries."""
    monkeypatch.setattr(I, "CHUNK", request.param)
    return request.param


@pytest.fixture(scope="module")
def hourly(duck_any):
    h = duck_any.execute(rollups.OHLCV_1H_SQL).fetchdf()
    s = h.dropna(subset=["open", "high", "low", "close"]).copy()
    s["volume"] = s["volume"].fillna(0.0)
    return h, {sym: g.sort_values("ts").reset_index(drop=True) for sym, g in s.groupby("symbol")}


def _rows(series, fn, cols):
    out = []
    for sym, g in series.items():
        vals = fn(g)
        for i in range(len(g)):
            out.append((sym, g.ts[i], *[None if v[i] is None or (isinstance(v[i], float) and math.isnan(v[i])) else v[i] for v in vals]))
    return ["symbol", "ts", *cols], out


def _win(x, i, n):
    return x[i - n + 1:i + 1] if i >= n - 1 else None


def test_sma_20(spark, folder, hourly):
    def fn(g):
        c, v = g.close.to_numpy(), g.volume.to_numpy()
        sma, wma, vwma = [], [], []
        for i in range(len(g)):
            w = _win(c, i, 20)
            if w is None:
                sma.append(None), wma.append(None), vwma.append(None)
                continue
            vv = _win(v, i, 20)
            sma.append(w.mean())
            wma.append((w * np.arange(1, 21)).sum() / 210)
            vwma.append((w * vv).sum() / vv.sum() if vv.sum() != 0 else None)
        return sma, wma, vwma
    assert_same(charts.sma_20(spark, folder), _rows(hourly[1], fn, ["sma", "wma", "vwma"]), digits=5)


def test_bollinger_20(spark, folder, hourly):
    def fn(g):
        c = g.close.to_numpy()
        out = [[], [], [], []]
        for i in range(len(g)):
            w = _win(c, i, 20)
            if w is None:
                for o in out:
                    o.append(None)
                continue
            m, sd = w.mean(), w.std()
            out[0].append(m), out[1].append(m + 2 * sd), out[2].append(m - 2 * sd)
            out[3].append((4 * sd) / m if m != 0 else None)
        return out
    assert_same(charts.bollinger_20(spark, folder), _rows(hourly[1], fn, ["mid", "upper", "lower", "bandwidth"]), digits=5)


def test_stochastic_14(spark, folder, hourly):
    def fn(g):
        h, lo, c = g.high.to_numpy(), g.low.to_numpy(), g.close.to_numpy()
        k, wr = [], []
        for i in range(len(g)):
            if i < 13 or h[i - 13:i + 1].max() == lo[i - 13:i + 1].min():
                k.append(None), wr.append(None)
                continue
            hh, ll = h[i - 13:i + 1].max(), lo[i - 13:i + 1].min()
            k.append(100 * (c[i] - ll) / (hh - ll)), wr.append(-100 * (hh - c[i]) / (hh - ll))
        d = [None if i < 2 or any(x is None for x in k[i - 2:i + 1]) else sum(k[i - 2:i + 1]) / 3 for i in range(len(k))]
        return k, d, wr
    assert_same(charts.stochastic_14(spark, folder), _rows(hourly[1], fn, ["k", "d", "williams_r"]), digits=5)


def test_atr_14(spark, folder, hourly):
    def fn(g):
        h, lo, c = g.high.to_numpy(), g.low.to_numpy(), g.close.to_numpy()
        tr = [h[0] - lo[0]] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, len(g))]
        atr = [None if i < 13 else sum(tr[i - 13:i + 1]) / 14 for i in range(len(g))]
        return tr, atr
    assert_same(charts.atr_14(spark, folder), _rows(hourly[1], fn, ["true_range", "atr"]), digits=5)


def test_volume_flow(spark, folder, hourly):
    def fn(g):
        h, lo, c, v = (g[k].to_numpy() for k in ("high", "low", "close", "volume"))
        obv, pvt, ad, net = [], [], [], []
        o = p = a = 0.0
        for i in range(len(g)):
            step = 0.0 if i == 0 else (v[i] if c[i] > c[i - 1] else (-v[i] if c[i] < c[i - 1] else 0.0))
            o += step
            p += 0.0 if i == 0 or c[i - 1] == 0 else v[i] * (c[i] - c[i - 1]) / c[i - 1]
            a += 0.0 if h[i] == lo[i] else v[i] * ((c[i] - lo[i]) - (h[i] - c[i])) / (h[i] - lo[i])
            obv.append(o), pvt.append(p), ad.append(a), net.append(step)
        return obv, pvt, ad, net
    assert_same(charts.volume_flow(spark, folder), _rows(hourly[1], fn, ["obv", "pvt", "ad", "net_volume"]), digits=4)


def test_cci_20(spark, folder, hourly):
    def fn(g):
        tp = ((g.high + g.low + g.close) / 3).to_numpy()
        out = []
        for i in range(len(g)):
            w = _win(tp, i, 20)
            if w is None:
                out.append(None)
                continue
            m = w.mean()
            md = np.abs(w - m).mean()
            out.append((tp[i] - m) / (0.015 * md) if md != 0 else None)
        return (out,)
    assert_same(charts.cci_20(spark, folder), _rows(hourly[1], fn, ["cci"]), digits=4)


def test_mfi_14(spark, folder, hourly):
    def fn(g):
        tp = ((g.high + g.low + g.close) / 3).to_numpy()
        flow = tp * g.volume.to_numpy()
        pos = [0.0] + [flow[i] if tp[i] > tp[i - 1] else 0.0 for i in range(1, len(g))]
        neg = [0.0] + [flow[i] if tp[i] < tp[i - 1] else 0.0 for i in range(1, len(g))]
        out = []
        for i in range(len(g)):
            if i < 14:
                out.append(None)
                continue
            p, n = sum(pos[i - 13:i + 1]), sum(neg[i - 13:i + 1])
            out.append(100 * p / (p + n) if p + n != 0 else None)
        return (out,)
    assert_same(charts.mfi_14(spark, folder), _rows(hourly[1], fn, ["mfi"]), digits=4)


def test_linreg_slope_20(spark, folder, hourly):
    btc = hourly[1].get("BTCUSD")
    ref = dict(zip(btc.ts, btc.close)) if btc is not None else {}

    def fn(g):
        c = g.close.to_numpy()
        slope, corr = [], []
        for i in range(len(g)):
            if i < 19:
                slope.append(None), corr.append(None)
                continue
            x = np.arange(i - 19, i + 1, dtype=float)
            y = c[i - 19:i + 1]
            slope.append(((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum())
            r = [ref.get(t) for t in g.ts[i - 19:i + 1]]
            if any(v is None for v in r) or np.std(y) == 0 or np.std(r) == 0:
                corr.append(None)
            else:
                corr.append(float(np.corrcoef(y, np.array(r, dtype=float))[0, 1]))
        return slope, corr
    assert_same(charts.linreg_slope_20(spark, folder), _rows(hourly[1], fn, ["slope", "corr_btc"]), digits=4)


@pytest.mark.parametrize("still", ["BTCUSD", "EURUSD"])
def test_no_correlation_while_a_price_stands_still(spark, still):
    hours = pd.date_range("2024-01-01", periods=25, freq="h")
    rows = [(symbol, ts, 5.0 if symbol == still else float(i)) for symbol in ("BTCUSD", "EURUSD") for i, ts in enumerate(hours.to_pydatetime())]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    series = I.series(bars.selectExpr("*", "close AS open", "close AS high", "close AS low", "1D AS volume"))
    result = I.regression(series, series.where("symbol = 'BTCUSD'"))
    found = {row.symbol: (row.slope, row.corr_btc) for row in result.where("ts = '2024-01-02 00:00:00'").collect()}
    moving = ({"BTCUSD", "EURUSD"} - {still}).pop()
    assert found[still] == (0.0, None)
    assert found[moving] == (pytest.approx(1.0), pytest.approx(1.0) if moving == "BTCUSD" else None)


def _ema(x, n, a):
    out = [None] * len(x)
    if len(x) < n:
        return out
    e = sum(x[:n]) / n
    out[n - 1] = e
    for i in range(n, len(x)):
        e = a * x[i] + (1 - a) * e
        out[i] = e
    return out


def test_ema_20(spark, folder, hourly):
    assert_same(charts.ema_20(spark, folder), _rows(hourly[1], lambda g: (_ema(list(g.close), 20, 2 / 21),), ["ema"]), digits=5)


def test_macd_12_26_9(spark, folder, hourly):
    def fn(g):
        c = list(g.close)
        e12, e26 = _ema(c, 12, 2 / 13), _ema(c, 26, 2 / 27)
        macd = [None if a is None or b is None else a - b for a, b in zip(e12, e26)]
        start = next((i for i, m in enumerate(macd) if m is not None), None)
        sig = [None] * len(c)
        if start is not None:
            sig[start:] = _ema(macd[start:], 9, 2 / 10)
        hist = [None if m is None or s is None else m - s for m, s in zip(macd, sig)]
        return macd, sig, hist
    assert_same(charts.macd_12_26_9(spark, folder), _rows(hourly[1], fn, ["macd", "signal", "hist"]), digits=5)


def test_rsi_14(spark, folder, hourly):
    def fn(g):
        c = list(g.close)
        out = [None] * len(c)
        if len(c) < 15:
            return (out,)
        ch = [c[i] - c[i - 1] for i in range(1, len(c))]
        gain, loss = [max(x, 0.0) for x in ch], [max(-x, 0.0) for x in ch]
        ag, al = sum(gain[:14]) / 14, sum(loss[:14]) / 14
        for i in range(14, len(c)):
            if i > 14:
                ag = (ag * 13 + gain[i - 1]) / 14
                al = (al * 13 + loss[i - 1]) / 14
            out[i] = 50.0 if ag == 0 and al == 0 else (100.0 if al == 0 else 100 - 100 / (1 + ag / al))
        return (out,)
    assert_same(charts.rsi_14(spark, folder), _rows(hourly[1], fn, ["rsi"]), digits=5)


def test_price_round(spark, folder, duck_any, hourly):
    scale = dict(duck_any.execute(
        "SELECT symbol, pricescale FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY save_id DESC) rn "
        "FROM settings_saves) WHERE rn = 1"
    ).fetchall())
    rows = []
    for r in hourly[0].itertuples(index=False):
        ps = scale.get(r.symbol)
        ps = 100000 if ps is None or ps <= 0 else ps

        def rnd(v):
            if v is None or (isinstance(v, float) and math.isnan(v)):
                return None
            x = v * ps
            return math.copysign(math.floor(abs(x) + 0.5), x) / ps

        rows.append((r.symbol, r.ts, ps, rnd(r.open), rnd(r.high), rnd(r.low), rnd(r.close)))
    assert_same(charts.price_round(spark, folder), (["symbol", "ts", "pricescale", "open", "high", "low", "close"], rows), digits=8)


def test_bar_change(spark, folder, duck_any):
    from compare import duck_rows

    assert_same(charts.bar_change(spark, folder), duck_rows(duck_any, charts.BAR_CHANGE_SQL))
