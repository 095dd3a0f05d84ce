"""Catalogue queries: symbols, settings and quotes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions import symbols as S
from barhouse.operators import catalog as C
from barhouse.operators import settings as ST
from barhouse.session import scratch_path
from barhouse.sources.tables import minute_bars, read_table


def current_settings(spark: SparkSession, base: str, fields: list[str] | None = None) -> DataFrame:
    """Current symbol settings: the latest save of every exact key (optionally only some fields)."""
    return ST.current_settings(read_table(spark, base, "settings_saves"), fields)


def settings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge all saves into the settings table, write it, and read it back.

    The merge is a pure function of the saves, so a rerun writes the same table.
    """
    merged = current_settings(spark, base).select(
        "symbol", "save_id", "saved_at", "name", "ticker", "description", "type",
        "exchange", "session", "timezone", "symbol_logo", "pricescale",
    )
    path = scratch_path(spark, f"settings-{uuid.uuid4().hex}")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def active_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Sorted list of the symbols present in the one-minute store, with their 1-based position."""
    return C.active_symbols(minute_bars(spark, base))


def symbol_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: first and last bar date and the number of one-minute bars."""
    return C.symbol_metadata(minute_bars(spark, base))


def symbols_overview(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue overview: time range, bar counts in all eight timeframes and settings with defaults per symbol."""
    return C.symbols_overview(minute_bars(spark, base), current_settings(spark, base))


def symbol_search(spark: SparkSession, base: str) -> DataFrame:
    """Search for 'usd': stored symbols containing it, first 30 in binary order, with exchange, type and description."""
    settings = current_settings(spark, base, ["description", "type", "exchange"])
    return C.symbol_search(minute_bars(spark, base), settings, query="usd", limit=30)


def symbol_info(spark: SparkSession, base: str) -> DataFrame:
    """Resolve every symbol text the charts ask for to its symbol record, or mark it not found."""
    return C.symbol_info(
        read_table(spark, base, "history_requests"), minute_bars(spark, base), current_settings(spark, base)
    )


def chart_logos(spark: SparkSession, base: str) -> DataFrame:
    """The logo that the chart shows for every symbol it asks for."""
    return C.chart_logos(symbol_info(spark, base))


def symbol_classify(spark: SparkSession, base: str) -> DataFrame:
    """Default description, exchange, type and pricescale derived from each stored symbol's name."""
    return C.symbol_classify(minute_bars(spark, base))


def symbol_normalize(spark: SparkSession, base: str) -> DataFrame:
    """How each raw symbol text of uploads and chart requests is cleaned by the lookup and by the importer."""
    return C.symbol_normalize(read_table(spark, base, "bar_imports"), read_table(spark, base, "history_requests"))


def quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quote board: latest one-minute bar of every requested symbol, an error row for unknown ones."""
    return C.quotes(
        read_table(spark, base, "history_requests"),
        minute_bars(spark, base),
        current_settings(spark, base, ["description", "exchange"]),
    )


# ---------------------------------------------------------------------------
# DuckDB statements.

CURRENT_SETTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY save_id DESC) AS rn FROM settings_saves
) WHERE rn = 1
"""

SETTINGS_UPSERT_SQL = f"""
SELECT symbol, save_id, saved_at, name, ticker, description, type, exchange, session, timezone,
       symbol_logo, pricescale
FROM ({CURRENT_SETTINGS_SQL})
"""

ACTIVE_SYMBOLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY symbol COLLATE "C") AS INTEGER) AS pos, symbol
FROM (SELECT DISTINCT symbol FROM minute_bars)
"""

SYMBOL_METADATA_SQL = """
SELECT symbol, strftime(min(ts), '%Y-%m-%d') AS first_date, strftime(max(ts), '%Y-%m-%d') AS last_date,
       count(*) AS bar_count
FROM minute_bars WHERE ts IS NOT NULL GROUP BY symbol
"""

SYMBOL_CLASSIFY_SQL = """
SELECT symbol,
       symbol || CASE WHEN crypto THEN ' Mock Crypto Feed' ELSE ' Mock Forex Feed' END AS description,
       CASE WHEN crypto AND symbol <> 'XAUUSD' THEN 'CRYPTO' ELSE 'FOREX' END AS exchange,
       CASE WHEN crypto AND symbol <> 'XAUUSD' THEN 'crypto' ELSE 'forex' END AS type,
       CAST(CASE WHEN contains(symbol, 'JPY') OR symbol IN ('BTCUSD', 'ETHUSD') THEN 100 ELSE 100000 END AS BIGINT)
         AS pricescale
FROM (SELECT DISTINCT symbol, contains(symbol, 'USD') AND symbol <> 'EURUSD' AS crypto FROM minute_bars)
"""

SYMBOL_SEARCH_SQL = f"""
WITH cur AS ({CURRENT_SETTINGS_SQL}),
hits AS (
  SELECT symbol FROM (SELECT DISTINCT symbol FROM minute_bars)
  WHERE contains(upper(symbol), 'USD') ORDER BY symbol COLLATE "C" LIMIT 30
)
SELECT CAST(row_number() OVER (ORDER BY h.symbol COLLATE "C") AS INTEGER) AS rank, h.symbol,
       coalesce(c.exchange, 'FOREX') || ':' || h.symbol AS full_name,
       coalesce(c.description, h.symbol || ' - Local') AS description,
       coalesce(c.exchange, 'FOREX') AS exchange, coalesce(c.type, 'forex') AS type, h.symbol AS ticker
FROM hits h LEFT JOIN cur c ON c.symbol = h.symbol
"""

SYMBOL_METADATA_COLUMNS = ["symbol", "first_date", "last_date", "bar_count"]

SYMBOLS_OVERVIEW_SQL = f"""
WITH cur AS ({CURRENT_SETTINGS_SQL}),
b AS (SELECT * FROM minute_bars WHERE ts IS NOT NULL),
sd AS (SELECT symbol, CAST(timezone('America/New_York', ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS d FROM b),
cnt AS (
  SELECT symbol,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '2000-01-02 22:00:00')) AS c5,
    count(DISTINCT time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '2000-01-02 22:00:00')) AS c15,
    count(DISTINCT time_bucket(INTERVAL 30 MINUTE, ts, TIMESTAMP '2000-01-02 22:00:00')) AS c30,
    count(DISTINCT time_bucket(INTERVAL 60 MINUTE, ts, TIMESTAMP '2000-01-02 22:00:00')) AS c60,
    count(DISTINCT time_bucket(INTERVAL 240 MINUTE, ts, TIMESTAMP '2000-01-02 22:00:00')) AS c240
  FROM b GROUP BY symbol
),
days AS (SELECT symbol, count(DISTINCT d) AS cd, count(DISTINCT (isoyear(d), week(d))) AS cw FROM sd GROUP BY symbol),
s AS (
  SELECT symbol, min(ts) AS a, max(ts) AS z, count(ts) AS c1 FROM minute_bars GROUP BY symbol
)
SELECT s.symbol,
  coalesce(strftime(a, '%Y-%m-%d %H:%M:%S'), 'N/A') AS first_ts,
  coalesce(strftime(z, '%Y-%m-%d %H:%M:%S'), 'N/A') AS last_ts,
  c1 AS count_1m, coalesce(c5, 0) AS count_5m, coalesce(c15, 0) AS count_15m, coalesce(c30, 0) AS count_30m,
  coalesce(c60, 0) AS count_1h, coalesce(c240, 0) AS count_4h, coalesce(cd, 0) AS count_1d,
  coalesce(cw, 0) AS count_1w,
  coalesce(cur.description, s.symbol || ' - Local') AS description, coalesce(cur.type, 'forex') AS type,
  coalesce(cur.exchange, 'FOREX') AS exchange, coalesce(cur.pricescale, 100000) AS pricescale,
  coalesce(cur.session, '24x7') AS session, coalesce(cur.timezone, 'Etc/UTC') AS timezone,
  coalesce(cur.symbol_logo, './logos/default.png') AS symbol_logo
FROM s LEFT JOIN cnt USING (symbol) LEFT JOIN days USING (symbol) LEFT JOIN cur ON cur.symbol = s.symbol
"""

SYMBOL_INFO_SQL = f"""
WITH cur AS ({CURRENT_SETTINGS_SQL}),
r AS (SELECT raw_symbol, upper(split_part(raw_symbol, ':', -1)) AS clean
      FROM (SELECT DISTINCT symbol AS raw_symbol FROM history_requests)),
st AS (SELECT DISTINCT symbol FROM minute_bars WHERE ts IS NOT NULL),
j AS (SELECT r.*, st.symbol IS NOT NULL AS found FROM r LEFT JOIN st ON st.symbol = r.clean)
SELECT raw_symbol, found,
  CASE WHEN found THEN clean END AS symbol,
  CASE WHEN found THEN coalesce(c.name, clean) END AS name,
  CASE WHEN found THEN coalesce(c.ticker, clean) END AS ticker,
  CASE WHEN found THEN coalesce(c.description, clean || ' - Local') END AS description,
  CASE WHEN found THEN coalesce(c.type, 'forex') END AS type,
  CASE WHEN found THEN coalesce(c.exchange, 'FOREX') END AS exchange,
  CASE WHEN found THEN coalesce(c.session, '24x7') END AS session,
  CASE WHEN found THEN coalesce(c.timezone, 'Etc/UTC') END AS timezone,
  CASE WHEN found THEN coalesce(c.pricescale, 100000) END AS pricescale,
  CASE WHEN found THEN coalesce(c.symbol_logo, './logos/default.png') END AS symbol_logo
FROM j LEFT JOIN cur c ON c.symbol = j.clean
"""

QUOTES_SQL = f"""
WITH cur AS ({CURRENT_SETTINGS_SQL}),
w AS (SELECT DISTINCT symbol FROM history_requests WHERE symbol IS NOT NULL),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, import_id DESC, line_no DESC) AS rn
    FROM minute_bars WHERE ts IS NOT NULL AND symbol IN (SELECT symbol FROM w)
  ) WHERE rn = 1
)
SELECT w.symbol, CASE WHEN l.ts IS NOT NULL THEN 'ok' ELSE 'error' END AS status,
  l.ts, l.open, l.high, l.low, l.close,
  CASE WHEN l.ts IS NOT NULL THEN coalesce(l.volume, 0.0) END AS volume,
  CASE WHEN l.ts IS NOT NULL THEN 0.0 END AS ch, CASE WHEN l.ts IS NOT NULL THEN 0.0 END AS chp,
  l.close AS prev_close_price,
  CASE WHEN l.ts IS NOT NULL THEN coalesce(c.description, w.symbol || ' - Local') END AS description,
  CASE WHEN l.ts IS NOT NULL THEN coalesce(c.exchange, 'FOREX') END AS exchange
FROM w LEFT JOIN l USING (symbol) LEFT JOIN cur c ON c.symbol = w.symbol
"""

SYMBOL_NORMALIZE_SQL = """
SELECT raw_symbol, upper(split_part(raw_symbol, ':', -1)) AS lookup_symbol, upper(trim(raw_symbol)) AS import_symbol
FROM (SELECT symbol AS raw_symbol FROM bar_imports UNION SELECT symbol FROM history_requests)
WHERE raw_symbol IS NOT NULL
"""
