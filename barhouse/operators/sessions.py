"""Backtest sessions: validation, bar coverage, listing and per-session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.timeframes import parse_day
from barhouse.operators.asof import asof_floor
from barhouse.operators.ranking import global_rank


def parsed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with upper-cased symbol, flags (null = false) and parsed start/end dates at 00:00."""
    return sessions.select(
        "session_id",
        F.upper(F.col("symbol")).alias("symbol"),
        F.coalesce(F.col("all_time"), F.lit(False)).alias("all_time"),
        F.coalesce(F.col("all_instruments"), F.lit(False)).alias("all_instruments"),
        parse_day(F.col("time_start")).alias("start"),
        parse_day(F.col("time_end")).alias("end"),
    )


def bars_between_days(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count bars with start <= ts <= end per range (id, symbol, start, end at 00:00).

    Bars are summarised per (symbol, day) with a running count; each range
    reads two running counts by as-of lookup (the day before start and the day
    before end) and adds the bars stamped exactly at end.  Work grows with the
    number of bar days and ranges, never with their product.
    """
    b = bars.where(F.col("ts").isNotNull()).select("symbol", "ts", F.to_date("ts").alias("d"))
    daily = b.groupBy("symbol", "d").agg(F.count(F.lit(1)).alias("n"))
    daily = daily.withColumn(
        "cum", F.sum("n").over(Window.partitionBy("symbol").orderBy("d").rowsBetween(Window.unboundedPreceding, 0))
    )
    r = ranges.select("id", "symbol", "start", "end")
    probes = r.select("id", "symbol", F.date_sub(F.to_date("start"), 1).alias("pd"), F.lit(-1).alias("sign")).unionByName(
        r.select("id", "symbol", F.date_sub(F.to_date("end"), 1).alias("pd"), F.lit(1).alias("sign"))
    )
    looked = asof_floor(daily.select("symbol", "d", "cum"), probes, ["symbol"], "d", "pd", ["cum"], ["id", "sign"])
    days = looked.groupBy("id").agg(F.sum(F.col("sign") * F.coalesce(F.col("cum"), F.lit(0))).alias("days_n"))
    at_midnight = (
        b.where(F.col("ts") == F.col("d").cast("timestamp_ntz"))
        .groupBy("symbol", "ts")
        .agg(F.count(F.lit(1)).alias("end_n"))
    )
    edge = r.join(at_midnight, (r.symbol == at_midnight.symbol) & (r.end == at_midnight.ts)).select("id", "end_n")
    out = r.join(days, "id", "left").join(edge, "id", "left")
    n = F.coalesce(F.col("days_n"), F.lit(0)) + F.coalesce(F.col("end_n"), F.lit(0))
    valid = F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end"))
    return out.select("id", F.when(valid, n).otherwise(F.lit(0)).cast("bigint").alias("bar_count"))


def validate(sessions: DataFrame, bars: DataFrame) -> DataFrame:
    """Status per session: skipped, bad_date, not_before, no_data or ok, with bar_count when counted."""
    s = parsed_sessions(sessions)
    skipped = F.col("all_time") | F.col("all_instruments")
    bad = F.col("start").isNull() | F.col("end").isNull()
    not_before = ~(F.col("start") < F.col("end"))
    s = s.withColumn(
        "_stage",
        F.when(skipped, F.lit("skipped")).when(bad, F.lit("bad_date")).when(not_before, F.lit("not_before")),
    )
    to_count = s.where(F.col("_stage").isNull()).select(F.col("session_id").alias("id"), "symbol", "start", "end")
    counts = bars_between_days(bars, to_count).withColumnRenamed("id", "session_id")
    out = s.join(counts, "session_id", "left")
    status = F.coalesce(
        F.col("_stage"), F.when(F.col("bar_count") > 0, F.lit("ok")).otherwise(F.lit("no_data"))
    )
    return out.select(
        "session_id", "symbol", status.alias("status"), F.when(F.col("_stage").isNull(), F.col("bar_count")).alias("bar_count")
    )


def coverage(sessions: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars inside each session's symbol and date range, for sessions whose dates parse."""
    s = parsed_sessions(sessions).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    counts = bars_between_days(bars, s.select(F.col("session_id").alias("id"), "symbol", "start", "end"))
    return s.join(counts.withColumnRenamed("id", "session_id"), "session_id", "left").select(
        "session_id", "symbol", "start", "end", F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count")
    )


def listing(sessions: DataFrame) -> DataFrame:
    """Sessions newest first (created_at descending, then session_id)."""
    ranked = global_rank(
        sessions.select("session_id", "name", "symbol", "created_at"),
        [F.col("created_at").desc(), F.col("session_id").asc()],
    )
    return ranked.select(F.col("rank").cast("bigint"), "session_id", "name", "symbol", "created_at")


def daily_summary(ok_sessions: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Summarise daily bars inside each session (session_id, symbol, start, end).

    Each session expands to its calendar days (bounded by the session's length)
    and equi-joins the daily bars on (symbol, day).
    """
    days = ok_sessions.where(F.col("start") <= F.col("end"))
    days = days.withColumn("_day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    days = days.withColumn("ts", F.col("_day").cast("timestamp_ntz")).drop("_day")
    inside = days.join(daily_bars, ["symbol", "ts"])
    agg = inside.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("open", F.col("ts")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.col("ts")).alias("close"),
        F.sum("volume").alias("volume"),
    )
    out = ok_sessions.select("session_id", "symbol").join(agg, "session_id", "left")
    return out.select(
        "session_id", "symbol", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        "open", "high", "low", "close", "volume",
    )
