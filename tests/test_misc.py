"""Sessions summaries, streaming rollup, seeding laws, drawings, export and edge cases on hand-made bars."""

import math
import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barhouse.operators import rollup as R
from barhouse.operators.ranking import global_rank
from barhouse.plans import charts, rollups, seed, sessions
from barhouse.streaming.rollup import current_bars, start_hourly_rollup
from compare import assert_same, duck_rows

BAR_SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, import_id long, line_no long"


def test_session_backtest_summary(spark, sf001, duck):
    ok = duck.execute(sessions.SESSION_VALIDATE_SQL).fetchdf()
    ok = ok[ok.status == "ok"]
    parsed = duck.execute(sessions._PARSED_SESSIONS).fetchdf().set_index("session_id")
    daily = duck.execute(rollups.OHLCV_1D_SESSION_SQL).fetchdf()
    rows = []
    for sid, sym in zip(ok.session_id, ok.symbol):
        s = parsed.loc[sid]
        d = daily[(daily.symbol == sym) & (daily.ts >= s.start) & (daily.ts <= s["end"])].sort_values("ts")
        if d.empty:
            rows.append((sid, sym, 0, None, None, None, None, None))
        else:
            rows.append((sid, sym, len(d), d.open.iloc[0], d.high.max(), d.low.min(), d.close.iloc[-1], d.volume.sum()))
    cols = ["session_id", "symbol", "days", "open", "high", "low", "close", "volume"]
    assert_same(sessions.session_backtest_summary(spark, sf001), (cols, rows))


def test_session_positions(spark, sf001, duck):
    sim = {r.position_id: r for r in sessions.position_simulation(spark, sf001).collect()}
    plans = dict(duck.execute("SELECT position_id, symbol FROM positions").fetchall())
    parsed = duck.execute(sessions._PARSED_SESSIONS).fetchdf()
    parsed = parsed[parsed.start.notna() & parsed["end"].notna()]
    agg = {}
    for pid, r in sim.items():
        if r.entry_ts is None:
            continue
        for s in parsed.itertuples(index=False):
            if (s.all_instruments or plans[pid] == s.symbol) and s.start <= r.entry_ts <= s.end:
                a = agg.setdefault(s.session_id, [0, 0, 0, 0, None])
                a[0] += 1
                a[1] += r.outcome == "stop"
                a[2] += r.outcome == "target"
                a[3] += r.outcome == "open"
                if r.pnl_per_unit is not None and r.qty is not None and not math.isnan(r.pnl_per_unit * r.qty):
                    a[4] = (a[4] or 0.0) + r.pnl_per_unit * r.qty
    rows = [(k, *v) for k, v in agg.items()]
    cols = ["session_id", "positions", "stops", "targets", "open", "pnl_sum"]
    assert_same(sessions.session_positions(spark, sf001), (cols, rows), digits=4)


def test_streaming_rollup_late_rows_and_restart(spark, sf001, duck):
    root = tempfile.mkdtemp(prefix="hourly-stream-test-")
    src = os.path.join(root, "src")
    bars = spark.read.parquet(os.path.join(sf001, "minute_bars.parquet"))
    # Newest rows first: every later file is late data for buckets already published.
    chunks = bars.withColumn("_part", F.ntile(3).over(Window.orderBy(F.col("ts").desc_nulls_first())))
    for p in (1, 2, 3):
        chunks.where(F.col("_part") == p).drop("_part").write.parquet(os.path.join(src, f"p{p}"))
        q = start_hourly_rollup(
            spark.readStream.schema(bars.schema).option("recursiveFileLookup", "true").parquet(src),
            f"{root}/bars", f"{root}/ckpt",
        )
        q.awaitTermination()
    assert_same(current_bars(spark, f"{root}/bars"), duck_rows(duck, rollups.OHLCV_1H_SQL))


def test_seeded_bars_laws(spark):
    syms = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    a = seed.random_walk(syms).toPandas()
    b = seed.random_walk(syms).toPandas()
    pd.testing.assert_frame_equal(a.sort_values(["symbol", "ts"]).reset_index(drop=True),
                                  b.sort_values(["symbol", "ts"]).reset_index(drop=True))
    assert len(a) == 2 * 10080
    for _, g in a.groupby("symbol"):
        g = g.sort_values("ts").reset_index(drop=True)
        assert g.ts.iloc[0] == pd.Timestamp("2025-06-24 00:00") and g.ts.iloc[-1] == pd.Timestamp("2025-06-30 23:59")
        assert g.open.iloc[0] == 100.0
        assert (g.open.iloc[1:].to_numpy() == g.close.iloc[:-1].to_numpy()).all()
        assert (g.close >= 0.01).all() and (g.low > 0).all()
        assert (g.high >= g[["open", "close"]].max(axis=1)).all() and (g.low <= g[["open", "close"]].min(axis=1)).all()
        assert g.volume.between(10, 500).all() and (g.volume == g.volume.round()).all()
        assert (g.close.apply(math.log).diff().abs().mean()) < 0.01


def test_global_rank_matches_row_number(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    ranked = global_rank(df.repartition(7), [F.col("k")]).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, 5001))
    assert (ranked.sort_values("rank")["k"].to_numpy() == sorted(ranked["k"])).all()


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_session_days_split_at_new_york_17_00_across_dst(spark):
    # Made-up bars around the 2024 US daylight-saving changes.
    rows = [
        ("X", datetime(2024, 3, 8, 21, 59), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1),   # Fri 16:59 EST -> 03-08
        ("X", datetime(2024, 3, 8, 22, 0), 2.0, 2.0, 2.0, 2.0, 1.0, 1, 2),    # Fri 17:00 EST -> 03-09
        ("X", datetime(2024, 3, 11, 20, 59), 3.0, 3.0, 3.0, 3.0, 1.0, 1, 3),  # Mon 16:59 EDT -> 03-11
        ("X", datetime(2024, 3, 11, 21, 0), 4.0, 4.0, 4.0, 4.0, 1.0, 1, 4),   # Mon 17:00 EDT -> 03-12
        ("X", datetime(2024, 11, 4, 21, 59), 5.0, 5.0, 5.0, 5.0, None, 1, 5), # Mon 16:59 EST -> 11-04
        ("X", datetime(2024, 11, 4, 22, 0), None, 6.0, 6.0, 6.0, None, 1, 6), # 17:00 EST -> 11-05
        ("X", datetime(2024, 11, 4, 22, 1), 7.0, 7.0, 7.0, None, None, 1, 7),
    ]
    days = {r.ts: r for r in R.rollup_session_days(_bars(spark, rows)).collect()}
    assert sorted(days) == [datetime(2024, 3, 8), datetime(2024, 3, 9), datetime(2024, 3, 11), datetime(2024, 3, 12),
                            datetime(2024, 11, 4), datetime(2024, 11, 5)]
    d = days[datetime(2024, 11, 5)]
    assert d.open == 7.0 and d.close == 6.0 and d.volume == 0.0          # skip-null rules
    assert days[datetime(2024, 11, 4)].volume == 0.0
    cascade = {r.ts: r for r in R.rollup_all(_bars(spark, rows))["1d"].collect()}
    assert cascade == days
    hours = {r.ts: r for r in R.rollup_intraday(_bars(spark, rows), 60).collect()}
    h = hours[datetime(2024, 11, 4, 22, 0)]
    assert h.open is None and h.close is None and h.volume is None      # intraday keeps nulls


def test_iso_week_of_year_turn_and_ties(spark):
    # Made-up bars: 2024-12-30 (Monday) is in ISO week 1 of 2025; two conflicting rows share one minute.
    rows = [
        ("Y", datetime(2024, 12, 27, 12, 0), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1),
        ("Y", datetime(2024, 12, 30, 12, 0), 2.0, 2.0, 2.0, 2.0, 1.0, 1, 2),
        ("Y", datetime(2025, 1, 2, 12, 0), 3.0, 3.0, 3.0, 3.0, 1.0, 1, 3),
        ("Y", datetime(2025, 1, 2, 12, 0), 9.0, 9.0, 0.5, 8.0, 1.0, 2, 1),
    ]
    weeks = sorted((r.ts, r.open, r.close, r.volume) for r in R.rollup_session_weeks(_bars(spark, rows)).collect())
    assert weeks == [(datetime(2024, 12, 27), 1.0, 1.0, 1.0), (datetime(2024, 12, 30), 2.0, 8.0, 3.0)]
    assert sorted((r.ts, r.open, r.close) for r in R.rollup_all(_bars(spark, rows))["1w"].collect()) == \
        [(w[0], w[1], w[2]) for w in weeks]
    h4 = {r.ts: r for r in R.rollup_intraday(_bars(spark, rows), 240).collect()}
    assert h4[datetime(2025, 1, 2, 10, 0)].open == 3.0 and h4[datetime(2025, 1, 2, 10, 0)].close == 8.0
    utc_w = sorted(r.ts for r in R.rollup_utc_weeks(_bars(spark, rows)).collect())
    assert utc_w == [datetime(2024, 12, 23), datetime(2024, 12, 30)]


def test_vwap_session(spark, sf001, duck):
    b = duck.execute(rollups.OHLCV_5M_SQL).fetchdf().dropna(subset=["high", "low", "close"])
    b["sd"] = b.ts.apply(lambda t: (pd.Timestamp(t).tz_localize("UTC").tz_convert("America/New_York").tz_localize(None)
                                    + timedelta(hours=7)).date())
    rows = []
    for (sym, sd), g in b.sort_values("ts").groupby(["symbol", "sd"]):
        pv = v = 0.0
        for r in g.itertuples(index=False):
            vol = 0.0 if pd.isna(r.volume) else r.volume
            pv += (r.high + r.low + r.close) / 3 * vol
            v += vol
            rows.append((sym, r.ts, sd, pv / v if v != 0 else None))
    assert_same(charts.vwap_session(spark, sf001), (["symbol", "ts", "session_date", "vwap"], rows))


def test_export_bars(spark, sf001, duck):
    h = duck.execute(rollups.OHLCV_1H_SQL).fetchdf()
    btc = {t: r for t, r in zip(h.ts, h.itertuples(index=False)) if r.symbol == "BTCUSD"}
    eth = {t: r for t, r in zip(h.ts, h.itertuples(index=False)) if r.symbol == "ETHUSD"}
    nan = float("nan")

    def val(v):
        return None if pd.isna(v) else v

    rows = []
    for t in set(btc) | set(eth):
        m, c = btc.get(t), eth.get(t)
        rows.append((int(pd.Timestamp(t).tz_localize("UTC").timestamp()),
                     *( [val(m.open), val(m.high), val(m.low), val(m.close)] if m else [nan] * 4),
                     val(c.close) if c else nan))
    assert_same(charts.export_bars(spark, sf001), (["time", "open", "high", "low", "close", "ethusd_close"], rows))


def test_drawings_over_request_windows(spark, sf001, duck):
    req = duck.execute("SELECT request_id, symbol, from_ts, to_ts FROM history_requests").fetchdf()
    bars = duck.execute("SELECT * FROM minute_bars WHERE ts IS NOT NULL").fetchdf()
    dr = {r.request_id: r for r in charts.date_range_volume(spark, sf001).collect()}
    reg = {r.request_id: r for r in charts.regression_trend(spark, sf001).collect()}
    prof = charts.volume_profile(spark, sf001).toPandas()
    vwap = {}
    for v in charts.anchored_vwap(spark, sf001).collect():
        vwap.setdefault(v.request_id, []).append(v)
    for r in req.head(60).itertuples(index=False):
        lo = pd.Timestamp(r.from_ts, unit="s")
        hi = pd.Timestamp(r.to_ts, unit="s")
        g = bars[(bars.symbol == r.symbol) & (bars.ts >= lo) & (bars.ts <= hi)].sort_values(["ts", "import_id", "line_no"])
        d = dr[r.request_id]
        assert d.bars == len(g)
        assert math.isclose(d.volume, g.volume.fillna(0).sum(), rel_tol=1e-9, abs_tol=1e-9)
        if len(g):
            first_open = g.open.iloc[0]
            assert (d.first_open is None and pd.isna(first_open)) or math.isclose(d.first_open, first_open)
        # x is the bar's number on the chart: bars without a close keep their place.
        ok = g.assign(x=range(len(g))).dropna(subset=["close"])
        if len(ok) >= 2 and ok.x.var() > 0:
            x = ok.x.astype(float).reset_index(drop=True)
            slope = pd.Series(ok.close.to_numpy()).cov(x) / x.var()
            assert math.isclose(reg[r.request_id].slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        full_rows = g.dropna(subset=["high", "low", "close"])
        got = sorted(vwap.get(r.request_id, []), key=lambda v: (v.ts, v.import_id, v.line_no))
        assert len(got) == len(full_rows)
        pv = vol = 0.0
        for v, b in zip(got, full_rows.itertuples(index=False)):
            w = 0.0 if pd.isna(b.volume) else b.volume
            pv += (b.high + b.low + b.close) / 3 * w
            vol += w
            assert (v.vwap is None and vol == 0) or math.isclose(v.vwap, pv / vol, rel_tol=1e-9)
            assert v.anchor_ts == full_rows.ts.iloc[0]
        p = prof[prof.request_id == r.request_id]
        full = g.dropna(subset=["high", "low", "close"])
        if len(full):
            assert math.isclose(p.volume.sum(), full.volume.fillna(0).sum(), rel_tol=1e-9, abs_tol=1e-9)
            assert p.is_poc.sum() == 1
            covered = p[p.in_value_area].volume.sum()
            assert covered >= 0.7 * p.volume.sum() - 1e-9
