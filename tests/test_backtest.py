"""Backtest summaries, crossovers and the newer indicators against plain loops over made-up series."""

import math
import random
from datetime import datetime, timedelta

import pytest

from barhouse.operators import backtest, catalog, indicators
from compare import assert_same

START = datetime(2024, 1, 1)
BARS = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def made_up_series(count, seed, step=timedelta(minutes=5)):
    rng, rows = random.Random(seed), []
    for symbol, size in (("A", count), ("B", 37), ("C", 1)):
        close = 100.0
        for i in range(size):
            close *= rng.choice([0.99, 1.0, 1.012])
            high, low = close * rng.choice([1, 1.01]), close * rng.choice([1, 0.98])
            rows.append((symbol, START + i * step, close, high, low, close, float(rng.choice([0, 5, 7]))))
    return rows


@pytest.fixture
def short_chunks(monkeypatch):
    monkeypatch.setattr(indicators, "CHUNK", 128)


def test_performance_equals_a_running_total(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(6)
    trades = [
        (symbol, tf, START + timedelta(hours=rng.randint(0, 300)), i, rng.choice([0.0, 4.0, -3.5, 10.0, -9.0]))
        for i, (symbol, tf) in enumerate([("A", "1h")] * 900 + [("A", "4h")] * 40 + [("B", "1h")] * 2)
    ] + [("won", "1h", START, 5000, 2.0), ("lost", "1h", START, 5001, -2.0)]
    expected = []
    for key in {t[:2] for t in trades}:
        total = peak = fall = 0.0
        profits = [t[4] for t in sorted(trades, key=lambda t: t[2:4]) if t[:2] == key]
        for profit in profits:
            total += profit
            peak = max(peak, total)
            fall = max(fall, peak - total)
        won, lost = [p for p in profits if p > 0], [p for p in profits if p < 0]
        expected.append((*key, len(profits), len(won), len(lost), total, sum(won) / -sum(lost) if lost else None, fall))
    try:
        frame = spark.createDataFrame(trades, "symbol string, tf string, exit_ts timestamp_ntz, position_id long, profit double")
        columns = ["symbol", "tf", "trades", "wins", "losses", "net_profit", "profit_factor", "max_drawdown"]
        assert_same(backtest.performance(frame), (columns, expected))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_only_closed_trades_with_a_finite_profit_count(spark):
    rows = [(i, outcome, 1.0, qty, 2.0) for i, (outcome, qty) in enumerate(
        [("stop", 3.0), ("target", math.inf), ("target", math.nan), ("target", None), ("open", 3.0), ("not_entered", 3.0)])]
    frame = spark.createDataFrame(rows, "position_id long, outcome string, pnl_per_unit double, qty double, point_value double")
    frame = frame.selectExpr("*", "'A' as symbol", "'1h' as tf", "timestamp_ntz'2024-01-01' as exit_ts")
    assert [(r.position_id, r.profit) for r in backtest.closed_trades(frame).collect()] == [(0, 6.0)]


def test_crossovers_equal_a_loop(spark, short_chunks):
    rows = made_up_series(700, 2)
    unusable = [("A", START - timedelta(minutes=5 * i), *[1.0] * 3, value, 1.0) for i, value in enumerate([None, math.nan, 0.0, -1.0], 1)]
    expected = []
    for symbol in "ABC":
        closes = [r[5] for r in rows if r[0] == symbol]
        for fast in (3, 10):
            for slow in (20, 60):
                held = []
                for i in range(len(closes) - 1):
                    quick, calm = (sum(closes[max(0, i + 1 - n) : i + 1]) / n for n in (fast, slow))
                    held.append(i + 1 >= slow and quick - calm > 1e-9 * calm)
                growth = math.prod(closes[i + 1] / closes[i] for i, on in enumerate(held) if on)
                runs = sum(on and not (i and held[i - 1]) for i, on in enumerate(held))
                expected.append((symbol, fast, slow, runs, sum(held), growth, closes[-1] / closes[0]))
    assert sum(row[3] for row in expected) > 10
    result = backtest.crossover_sweep(spark.createDataFrame(rows + unusable, BARS), "5m", [3, 10], [20, 60])
    assert_same(result, (["symbol", "fast", "slow", "trades", "bars_held", "growth", "hold_growth"], expected))


def test_newer_indicators_equal_loops(spark, short_chunks):
    rows = made_up_series(300, 3, timedelta(hours=1))
    series = indicators.series(spark.createDataFrame(rows, BARS))
    aroon, flow, ease = [], [], []
    for symbol in "ABC":
        own = [r for r in rows if r[0] == symbol]
        steps = [None]
        for a, b in zip(own, own[1:]):
            move = (b[3] + b[4]) / 2 - (a[3] + a[4]) / 2
            steps.append(10_000 * move * (b[3] - b[4]) / b[6] if b[6] else None)
        for i, row in enumerate(own):
            last = own[max(0, i - 14) : i + 1][::-1]
            since = [[r[at] for r in last].index(best(r[at] for r in last)) for at, best in ((3, max), (4, min))]
            aroon.append((*row[:2], *(100 * (14 - n) / 14 if i >= 14 else None for n in since)))
            window = own[max(0, i - 19) : i + 1]
            weighed = sum(v * ((c - lo) - (h - c)) / (h - lo) for *_, h, lo, c, v in window if h != lo)
            volume = sum(r[6] for r in window)
            flow.append((*row[:2], weighed / volume if i >= 19 and volume else None))
            recent = steps[max(0, i - 2) : i + 1]
            ease.append((*row[:2], sum(recent) / 3 if len(recent) == 3 and None not in recent else None))
    assert_same(indicators.aroon(series, 14), (["symbol", "ts", "up", "down"], aroon))
    assert_same(indicators.chaikin_money_flow(series, 20), (["symbol", "ts", "cmf"], flow))
    assert_same(indicators.ease_of_movement(series, 3), (["symbol", "ts", "eom"], ease))
    assert any(row[2] for row in ease)


def test_yearly_range_counts_calendar_days(spark):
    days = [(0, 9.0, 1.0), (1, 5.0, None), (363, 4.0, 3.0), (364, 3.0, 2.0), (365, None, 2.5), (900, None, None)]
    rows = [("A", START + timedelta(days=d), 1.0, high, low, 1.0, 1.0) for d, high, low in days]
    result = indicators.yearly_range(spark.createDataFrame(rows, BARS)).orderBy("ts").collect()
    assert [(r.high_52w, r.low_52w) for r in result] == [(9, 1), (9, 1), (9, 1), (5, 2), (4, 2), (None, None)]


def test_logos(spark):
    records = [("x:XAUUSD", True, "XAUUSD", ""), ("BTCUSD", True, "BTCUSD", "./own.png"), ("E", True, "E", "./logos/default.png"), ("?", False, None, None)]
    frame = spark.createDataFrame(records, "raw_symbol string, found boolean, symbol string, symbol_logo string")
    logos = {r.raw_symbol: r.logo for r in catalog.chart_logos(frame).collect()}
    assert logos == {"x:XAUUSD": "./logos/gold.svg", "BTCUSD": "./own.png", "E": "./logos/default.png"}
