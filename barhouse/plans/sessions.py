"""Backtest session queries and position simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import backtest as B
from barhouse.operators import history as H
from barhouse.operators import positions as P
from barhouse.operators import rollup as R
from barhouse.operators import sessions as S
from barhouse.operators.settings import current_settings
from barhouse.session import checkpoint_dir, materialize
from barhouse.sources.tables import minute_bars, read_table

POSITION_TIMEFRAMES = ["5m", "15m", "30m", "1h", "4h", "1d"]


def _sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "backtest_sessions")


def session_validate(spark: SparkSession, base: str) -> DataFrame:
    """Validation status of every backtest session against the one-minute store."""
    return S.validate(_sessions(spark, base), minute_bars(spark, base))


def session_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars inside each backtest session's symbol and date range."""
    return S.coverage(_sessions(spark, base), minute_bars(spark, base))


def session_list(spark: SparkSession, base: str) -> DataFrame:
    """Backtest sessions newest first."""
    return S.listing(_sessions(spark, base))


def session_backtest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily-bar summary inside each session that validates."""
    sessions = _sessions(spark, base)
    bars = minute_bars(spark, base)
    ok = S.validate(sessions, bars).where(F.col("status") == "ok").select("session_id")
    ranges = S.parsed_sessions(sessions).join(ok, "session_id", "left_semi").select("session_id", "symbol", "start", "end")
    daily = R.rollup_session_days(bars.join(ranges.select("symbol").distinct(), "symbol", "left_semi"))
    return S.daily_summary(ranges, daily)


def _numbered_position_bars(spark: SparkSession, base: str, plans: DataFrame) -> DataFrame:
    rows = minute_bars(spark, base).join(plans.select("symbol").distinct(), "symbol", "left_semi")
    bars = H.bars_by_timeframe(rows, POSITION_TIMEFRAMES).join(
        plans.select("symbol", "tf").distinct(), ["symbol", "tf"], "left_semi"
    )
    checkpoint_dir(spark)
    # Read by the entry, exit and mark searches: computed once.
    return materialize(H.numbered_bars(bars), "numbered-bars")


def _simulation(spark: SparkSession, base: str) -> DataFrame:
    plans = read_table(spark, base, "positions")
    settings = current_settings(read_table(spark, base, "settings_saves"))
    return P.simulate(plans, settings, _numbered_position_bars(spark, base, plans))


def _levels(spark: SparkSession, base: str) -> DataFrame:
    plans = read_table(spark, base, "positions")
    settings = current_settings(read_table(spark, base, "settings_saves"))
    return P.with_levels(plans, settings)


def position_levels(spark: SparkSession, base: str) -> DataFrame:
    """Stop and target prices of each position plan."""
    return _levels(spark, base).select("position_id", "pricescale", "stop_price", "target_price")


def position_sizing(spark: SparkSession, base: str) -> DataFrame:
    """Risk amount, quantity and balances after target and stop of each position plan."""
    return P.sizing(_levels(spark, base)).select("position_id", "risk_size", "qty", "amount_target", "amount_stop")


def position_entry(spark: SparkSession, base: str) -> DataFrame:
    """Actual entry bar of each position plan."""
    return _simulation(spark, base).select(
        "position_id", "entry_bar", "entry_ts", F.when(F.col("entry_bar").isNotNull(), F.col("entry_price")).alias("fill_price")
    )


def position_exit(spark: SparkSession, base: str) -> DataFrame:
    """Exit per entered position; all exit columns null when neither level is hit."""
    return _simulation(spark, base).where(F.col("entry_bar").isNotNull()).select(
        "position_id", "exit_bar", "exit_ts", "reason", "exit_price"
    )


def position_pnl(spark: SparkSession, base: str) -> DataFrame:
    """Price, P/L per unit and money result at target and stop of each entered position."""
    return _simulation(spark, base).where(F.col("entry_bar").isNotNull()).select(
        "position_id", "status", "price", "pnl_per_unit", "pnl_target", "pnl_stop"
    )


def position_simulation(spark: SparkSession, base: str) -> DataFrame:
    """Every position plan simulated over stored bars: levels, entry, exit or mark, size, result."""
    return _simulation(spark, base).select(
        "position_id", "stop_price", "target_price", "entry_ts", "outcome", "exit_ts", "exit_price",
        "price", "pnl_per_unit", "qty",
    )


def session_positions(spark: SparkSession, base: str) -> DataFrame:
    """Simulated positions grouped by the sessions whose symbol (or all instruments) and dates hold the entry."""
    sim = _simulation(spark, base).where(F.col("entry_ts").isNotNull()).withColumn("_day", F.to_date("entry_ts"))
    sessions = S.parsed_sessions(_sessions(spark, base)).where(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end"))
    )
    # Each session expands to the days of its range (bounded by its length) and
    # joins positions on (symbol, entry day), or on the entry day alone when it
    # covers all instruments: only matching pairs are ever formed.
    days = sessions.withColumn("_day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    by_symbol = sim.join(days.where(~F.col("all_instruments")), ["symbol", "_day"])
    everyone = sim.join(days.where(F.col("all_instruments")).drop("symbol"), "_day")
    cols = ["session_id", "outcome", "pnl_per_unit", "qty", "entry_ts", "start", "end"]
    matched = by_symbol.select(*cols).unionByName(everyone.select(*cols))
    matched = matched.where((F.col("start") <= F.col("entry_ts")) & (F.col("entry_ts") <= F.col("end")))
    pnl = F.col("pnl_per_unit") * F.col("qty")
    return matched.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("outcome") == "stop", 1)).alias("stops"),
        F.count(F.when(F.col("outcome") == "target", 1)).alias("targets"),
        F.count(F.when(F.col("outcome") == "open", 1)).alias("open"),
        F.sum(F.when(pnl.isNotNull(), pnl)).alias("pnl_sum"),
    )


def backtest_report(spark: SparkSession, base: str) -> DataFrame:
    """Trades, wins, net profit, profit factor and largest drawdown of all simulated positions per symbol and timeframe."""
    return B.performance(B.closed_trades(_simulation(spark, base)))


def ma_cross_sweep(spark: SparkSession, base: str) -> DataFrame:
    """A moving-average crossover on five-minute bars of every symbol over a grid of lengths, against buying and holding."""
    return B.crossover_sweep(R.rollup_intraday(minute_bars(spark, base), 5), "5m", fast=[5, 10], slow=[20, 50, 100])


# ---------------------------------------------------------------------------
# DuckDB statements.

_PARSE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d') END"
)

_PARSED_SESSIONS = f"""
SELECT session_id, upper(symbol) AS symbol, coalesce(all_time, false) AS all_time,
       coalesce(all_instruments, false) AS all_instruments,
       {_PARSE.format(c='time_start')} AS start, {_PARSE.format(c='time_end')} AS "end", created_at, name
FROM backtest_sessions
"""

SESSION_COVERAGE_SQL = f"""
WITH s AS ({_PARSED_SESSIONS})
SELECT s.session_id, s.symbol, s.start, s."end",
       (SELECT count(*) FROM minute_bars b WHERE b.symbol = s.symbol AND b.ts IS NOT NULL
          AND b.ts BETWEEN s.start AND s."end") AS bar_count
FROM s WHERE s.start IS NOT NULL AND s."end" IS NOT NULL
"""

SESSION_VALIDATE_SQL = f"""
WITH s AS ({_PARSED_SESSIONS}),
c AS (
  SELECT s.*, CASE WHEN all_time OR all_instruments THEN 'skipped'
                   WHEN start IS NULL OR "end" IS NULL THEN 'bad_date'
                   WHEN NOT (start < "end") THEN 'not_before' END AS stage
  FROM s
),
n AS (
  SELECT c.*, CASE WHEN stage IS NULL THEN
     (SELECT count(*) FROM minute_bars b WHERE b.symbol = c.symbol AND b.ts IS NOT NULL
        AND b.ts BETWEEN c.start AND c."end") END AS bar_count
  FROM c
)
SELECT session_id, symbol, coalesce(stage, CASE WHEN bar_count > 0 THEN 'ok' ELSE 'no_data' END) AS status, bar_count
FROM n
"""

SESSION_LIST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, session_id) AS rank, session_id, name, symbol, created_at
FROM backtest_sessions
"""

_CURRENT_SCALE = """
SELECT symbol, pricescale FROM (
  SELECT symbol, pricescale, row_number() OVER (PARTITION BY symbol ORDER BY save_id DESC) AS rn FROM settings_saves
) WHERE rn = 1
"""

POSITION_LEVELS_SQL = f"""
SELECT p.position_id, coalesce(c.pricescale, 100000) AS pricescale,
  CASE WHEN side = 'long' THEN entry_price - stop_level / coalesce(c.pricescale, 100000)
       ELSE entry_price + stop_level / coalesce(c.pricescale, 100000) END AS stop_price,
  CASE WHEN side = 'long' THEN entry_price + profit_level / coalesce(c.pricescale, 100000)
       ELSE entry_price - profit_level / coalesce(c.pricescale, 100000) END AS target_price
FROM positions p LEFT JOIN ({_CURRENT_SCALE}) c ON c.symbol = p.symbol
"""
