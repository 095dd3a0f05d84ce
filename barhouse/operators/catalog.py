"""Symbol catalogue: listings, metadata, overview, search, lookup and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions import symbols as S
from barhouse.functions.timeframes import ALL_TIMEFRAMES, INTRADAY_MINUTES, session_bucket, session_date
from barhouse.operators import rollup as R
from barhouse.operators import settings as ST
from barhouse.operators.ranking import global_rank

TS_TEXT = "yyyy-MM-dd HH:mm:ss"


def _latest_order():
    return F.struct(F.col("ts"), F.col("import_id"), F.col("line_no"))


def active_symbols(bars: DataFrame) -> DataFrame:
    """Distinct stored symbols (even those whose rows all lack ts), ranked in binary order."""
    symbols = bars.select("symbol").distinct()
    return global_rank(symbols, [F.col("symbol")], "pos").select(F.col("pos").cast("int"), "symbol")


def symbol_metadata(bars: DataFrame) -> DataFrame:
    """First and last bar date and the row count per symbol (rows with ts only)."""
    return (
        bars.where(F.col("ts").isNotNull())
        .groupBy("symbol")
        .agg(F.min("ts").alias("a"), F.max("ts").alias("b"), F.count(F.lit(1)).alias("bar_count"))
        .select(
            "symbol",
            F.date_format("a", "yyyy-MM-dd").alias("first_date"),
            F.date_format("b", "yyyy-MM-dd").alias("last_date"),
            "bar_count",
        )
    )


def timeframe_counts(bars: DataFrame) -> DataFrame:
    """Bars per symbol in each session timeframe, in one pass over the minute rows.

    A rollup bar exists exactly where a bucket holds a row, so each minute row
    is turned into its seven (timeframe, bucket) keys, the keys are
    de-duplicated (map-side first, so repeated and hot-symbol rows collapse
    before the shuffle) and counted per symbol.
    """
    ts = F.col("ts")
    sd = session_date(ts)
    week = R.iso_week_key(sd)
    keys = [F.struct(F.lit(tf).alias("tf"), F.unix_seconds(session_bucket(ts, m).cast("timestamp")).alias("k"))
            for tf, m in INTRADAY_MINUTES.items()]
    keys.append(F.struct(F.lit("1d").alias("tf"), F.unix_date(sd).cast("bigint").alias("k")))
    keys.append(F.struct(F.lit("1w").alias("tf"), (week["iso_year"] * 100 + week["iso_week"]).cast("bigint").alias("k")))
    exploded = bars.where(ts.isNotNull()).select("symbol", F.explode(F.array(*keys)).alias("x"))
    distinct = exploded.select("symbol", "x.tf", "x.k").distinct()
    counts = distinct.groupBy("symbol").pivot("tf", ALL_TIMEFRAMES[1:]).count()
    return counts.select("symbol", *[F.col(tf).alias(f"count_{tf}") for tf in ALL_TIMEFRAMES[1:]])


def symbols_overview(bars: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per stored symbol: time range, bar counts per timeframe, settings with defaults."""
    has_ts = F.col("ts").isNotNull()
    stats = bars.groupBy("symbol").agg(
        F.min("ts").alias("a"), F.max("ts").alias("b"), F.count(F.when(has_ts, F.lit(1))).alias("count_1m")
    )
    joined = stats.join(timeframe_counts(bars), "symbol", "left")
    joined = ST.attach_settings(joined, F.col("symbol"), settings)
    rec = ST.with_defaults(F.col("symbol"))
    counts = [F.coalesce(F.col(f"count_{tf}"), F.lit(0)).cast("bigint").alias(f"count_{tf}") for tf in ALL_TIMEFRAMES[1:]]
    return joined.select(
        "symbol",
        F.coalesce(F.date_format("a", TS_TEXT), F.lit("N/A")).alias("first_ts"),
        F.coalesce(F.date_format("b", TS_TEXT), F.lit("N/A")).alias("last_ts"),
        "count_1m",
        *counts,
        *[rec[c].alias(c) for c in ["description", "type", "exchange", "pricescale", "session", "timezone", "symbol_logo"]],
    )


def symbol_search(bars: DataFrame, settings: DataFrame, query: str = "", limit: int = 30,
                  type_: str = "", exchange: str = "") -> DataFrame:
    """Stored symbols containing the trimmed, upper-cased query; first ``limit`` in binary order.

    ``type_`` and ``exchange`` are accepted for interface compatibility and do not filter.
    """
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    needle = query.strip().upper()
    symbols = bars.select("symbol").distinct()
    if needle:
        symbols = symbols.where(F.upper("symbol").contains(needle))
    top = symbols.orderBy("symbol").limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(_single_window()).cast("int"))
    ranked = ST.attach_settings(ranked, F.col("symbol"), settings)
    rec = ST.with_defaults(F.col("symbol"))
    return ranked.select(
        "rank",
        "symbol",
        F.concat(rec["exchange"], F.lit(":"), F.col("symbol")).alias("full_name"),
        rec["description"].alias("description"),
        rec["exchange"].alias("exchange"),
        rec["type"].alias("type"),
        F.col("symbol").alias("ticker"),
    )


def _single_window():
    from pyspark.sql import Window

    # Only used on a bounded (limit <= 100) result.
    return Window.orderBy("symbol")


def symbol_info(raw_symbols: DataFrame, bars: DataFrame, settings: DataFrame) -> DataFrame:
    """Resolve raw symbol texts to symbol records with defaults, or not found."""
    raw = raw_symbols.select(F.col("symbol").alias("raw_symbol")).distinct()
    raw = raw.withColumn("clean", S.lookup_symbol(F.col("raw_symbol")))
    stored = bars.where(F.col("ts").isNotNull()).select(F.col("symbol").alias("clean")).distinct()
    stored = stored.withColumn("found", F.lit(True))
    resolved = raw.join(stored, "clean", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    resolved = ST.attach_settings(resolved, F.col("clean"), settings)
    rec = ST.with_defaults(F.col("clean"))
    found = F.col("found")
    fields = ["name", "ticker", "description", "type", "exchange", "session", "timezone", "pricescale", "symbol_logo"]
    return resolved.select(
        "raw_symbol",
        "found",
        F.when(found, F.col("clean")).alias("symbol"),
        *[F.when(found, rec[c]).alias(c) for c in fields],
    )


def chart_logos(records: DataFrame) -> DataFrame:
    """The logo shown for each found symbol record: its own, else the built-in one of known instruments."""
    known = F.create_map(*(F.lit(text) for pair in S.BUILT_IN_LOGOS.items() for text in pair))
    own = F.when(~F.col("symbol_logo").isin("", S.DEFAULT_LOGO), F.col("symbol_logo"))
    logo = F.coalesce(own, F.try_element_at(known, F.col("symbol")), F.lit(S.DEFAULT_LOGO))
    return records.where("found").select("raw_symbol", "symbol", logo.alias("logo"))


def symbol_classify(bars: DataFrame) -> DataFrame:
    symbols = bars.select("symbol").distinct()
    attrs = S.classify(F.col("symbol"))
    return symbols.select("symbol", *[attrs[c].alias(c) for c in ["description", "exchange", "type", "pricescale"]])


def symbol_normalize(*raw_columns: DataFrame) -> DataFrame:
    """Each distinct raw symbol text with its lookup and import cleaning."""
    raw = None
    for df in raw_columns:
        part = df.select(F.col("symbol").alias("raw_symbol"))
        raw = part if raw is None else raw.unionByName(part)
    raw = raw.where(F.col("raw_symbol").isNotNull()).distinct()
    return raw.select(
        "raw_symbol",
        S.lookup_symbol(F.col("raw_symbol")).alias("lookup_symbol"),
        S.import_symbol(F.col("raw_symbol")).alias("import_symbol"),
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Latest row per symbol by (ts, import_id, line_no); partial aggregation keeps hot symbols cheap."""
    row = F.struct(*[F.col(c) for c in R.BAR_OUT[1:]])
    return (
        bars.where(F.col("ts").isNotNull())
        .groupBy("symbol")
        .agg(F.max_by(row, _latest_order()).alias("r"))
        .select("symbol", "r.*")
    )


def quotes(requests: DataFrame, bars: DataFrame, settings: DataFrame) -> DataFrame:
    """Quote board for the distinct requested symbols (exact text); unknown ones give an error row."""
    wanted = requests.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    # Aggregate first: partial aggregation leaves one row per symbol before any
    # shuffle, so a symbol holding most rows costs no more than any other.
    board = wanted.join(latest_bars(bars), "symbol", "left")
    board = ST.attach_settings(board, F.col("symbol"), settings)
    ok = F.col("ts").isNotNull()
    return board.select(
        "symbol",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        "ts",
        "open",
        "high",
        "low",
        "close",
        F.when(ok, F.coalesce("volume", F.lit(0.0))).alias("volume"),
        F.when(ok, F.lit(0.0)).alias("ch"),
        F.when(ok, F.lit(0.0)).alias("chp"),
        F.col("close").alias("prev_close_price"),
        F.when(ok, F.coalesce(F.col("s_description"), S.default_description(F.col("symbol")))).alias("description"),
        F.when(ok, F.coalesce(F.col("s_exchange"), F.lit(S.DEFAULT_EXCHANGE))).alias("exchange"),
    )
