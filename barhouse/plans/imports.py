"""Upload jobs: profile, parse, reject report, symbol replacement, import with rollups, purge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.symbols import BLOCKED_SYMBOLS, import_symbol
from barhouse.operators import rollup as R
from barhouse.operators.quality import latest_rows
from barhouse.session import checkpoint_dir, scratch_path
from barhouse.sources import uploads as U
from barhouse.sources.bar_store import STORE_COLUMNS, BarStore
from barhouse.sources.tables import minute_bars, read_table


def _uploads(spark: SparkSession, base: str):
    return read_table(spark, base, "bar_imports"), read_table(spark, base, "csv_lines")


def import_mt4_files(spark: SparkSession, base: str) -> DataFrame:
    """Bars parsed from pending MT4 (tab-separated) uploads."""
    imports, lines = _uploads(spark, base)
    return U.parsed_bars(imports, lines, mt4=True)


def import_standard_files(spark: SparkSession, base: str) -> DataFrame:
    """Bars parsed from pending comma-separated uploads with aliased headers and epoch or text times."""
    imports, lines = _uploads(spark, base)
    return U.parsed_bars(imports, lines, mt4=False)


def import_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank upload lines that do not become bars, with the reason (header or time)."""
    imports, lines = _uploads(spark, base)
    return U.rejects(imports, lines)


def csv_profile(spark: SparkSession, base: str) -> DataFrame:
    """Pre-import profile of each pending upload: format, missing columns, rows, first/last time, symbol."""
    imports, lines = _uploads(spark, base)
    return U.profile(imports, lines)


def winning_loads(outcomes: DataFrame) -> DataFrame:
    """Per (symbol, tf): the valid load with the largest import_id (later loads replace earlier ones)."""
    return (
        outcomes.where(F.col("header_ok"))
        .groupBy("symbol", "tf")
        .agg(F.max("import_id").alias("import_id"))
    )


def replaced_minute_store(stored: DataFrame, parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One-minute store after each symbol's latest valid 1m load replaced all its rows."""
    winners = winning_loads(outcomes).where(F.col("tf") == "1m")
    new_rows = parsed.join(winners.select("import_id"), "import_id", "left_semi")
    untouched = stored.join(winners.select("symbol"), "symbol", "left_anti")
    return untouched.select(*STORE_COLUMNS).unionByName(new_rows.select(*STORE_COLUMNS))


def _parse_all(spark: SparkSession, imports: DataFrame, lines: DataFrame):
    """Classify every upload line once (checkpointed), then derive rows and per-file outcomes."""
    checkpoint_dir(spark)
    classified = U.classify_lines(imports, lines).checkpoint()
    parsed = U.parsed_bars(imports, lines, classified=classified)
    outcomes = U.file_outcomes(imports, lines, classified=classified).checkpoint()
    return parsed, outcomes


def write_store(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a store snapshot; Spark commits the job atomically, so a failure leaves no partial snapshot.

    The rebalance hint lets adaptive execution gather each partition's rows
    into few files while splitting a hot symbol over several tasks.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def replace_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Apply pending 1m loads: write the replaced symbols' partitions, return the resulting minute store.

    Only the partitions of symbols with a winning load are written (dynamic
    partition overwrite), so the write follows the uploads, not the store; the
    returned store is the untouched symbols' stored rows plus the written ones.
    """
    imports, lines = _uploads(spark, base)
    parsed, outcomes = _parse_all(spark, imports, lines)
    winners = winning_loads(outcomes).where(F.col("tf") == "1m")
    path = scratch_path(spark, f"minute-store-{uuid.uuid4().hex}")
    write_store(parsed.join(winners.select("import_id"), "import_id", "left_semi").select(*STORE_COLUMNS), path, ["symbol"])
    untouched = minute_bars(spark, base).join(winners.select("symbol"), "symbol", "left_anti").select(*STORE_COLUMNS)
    return untouched.unionByName(read_minute_store(spark, path))


def read_minute_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a minute store written by these jobs (partitioned by symbol)."""
    return spark.read.schema(_STORE_SCHEMA).parquet(path).select(*STORE_COLUMNS)


_STORE_SCHEMA = (
    "ts timestamp_ntz, open double, high double, low double, close double, volume double, "
    "import_id bigint, line_no bigint, symbol string"
)


def apply_uploads(store: BarStore, imports: DataFrame, lines: DataFrame) -> DataFrame:
    """Load pending uploads into the bar store and return one outcome row per file.

    Files are validated before anything is replaced: a file whose header lacks
    a required column is reported 'rejected' and changes nothing.  The result is
    that of applying the valid files one after another by import_id.  A file
    replaces all rows of its symbol and timeframe, also when none of its lines
    could be read; a one-minute file replaces the seven higher timeframes too, by
    the rollups of its rows.  So the latest one-minute file counts, and of daily
    and weekly files the latest, if it came after that.  All of it becomes
    visible at once, and running it again gives the same bars.
    """
    parsed, outcomes = _parse_all(store.spark, imports, lines)
    winners = winning_loads(outcomes)
    minute = winners.where(F.col("tf") == "1m").drop("tf")
    direct = winners.where(F.col("tf") != "1m").join(minute.withColumnRenamed("import_id", "minute_id"), "symbol", "left")
    direct = direct.where(F.col("minute_id").isNull() | (F.col("import_id") > F.col("minute_id"))).drop("minute_id")

    uploaded = parsed.select("tf", *STORE_COLUMNS)
    minute_rows = uploaded.join(minute.select("import_id"), "import_id", "left_semi")
    rolled = with_lineage(R.rollup_all_tagged(minute_rows)).join(direct, ["tf", "symbol"], "left_anti")
    direct_rows = uploaded.join(direct.select("import_id"), "import_id", "left_semi")

    timeframes = F.explode(F.array(*map(F.lit, R.TIMEFRAMES))).alias("tf")
    replaced = minute.select(timeframes, "symbol").unionByName(direct.select("tf", "symbol"))
    store.replace(replaced, minute_rows.unionByName(rolled).unionByName(direct_rows))
    return outcomes.select("import_id", "symbol", "tf", "status", "rows_loaded", "rows_dropped")


def with_lineage(bars: DataFrame) -> DataFrame:
    """Rolled-up bars as store rows: they come from no single line."""
    none = F.lit(None).cast("bigint")
    return bars.select("tf", *R.BAR_OUT, none.alias("import_id"), none.alias("line_no"))


def import_and_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Apply every pending upload to a bar store folder and report each file's outcome."""
    store = BarStore(spark, scratch_path(spark, f"bar-store-{uuid.uuid4().hex}"))
    return apply_uploads(store, *_uploads(spark, base))


def import_preview(spark: SparkSession, base: str) -> DataFrame:
    """What each pending upload would add to, change in and delete from the stored bars; nothing is changed.

    An import replaces a symbol's whole history, so a short file can delete
    most of it.
    """
    parsed, outcomes = _parse_all(spark, *_uploads(spark, base))
    files = outcomes.where("status = 'loaded'").select("import_id", "symbol", "tf")
    stored = minute_bars(spark, base).select(*STORE_COLUMNS)

    def of(tf: str) -> DataFrame:
        return stored.join(files.where(F.col("tf") == tf).select("symbol"), "symbol", "left_semi")

    direct = [with_lineage(R.session_rollup(of(tf), tf).withColumn("tf", F.lit(tf))) for tf in ("1d", "1w")]
    return previewed(files, parsed, of("1m").withColumn("tf", F.lit("1m")).unionByName(direct[0]).unionByName(direct[1]))


def previewed(files: DataFrame, parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each file (import_id, symbol, tf) alone with the stored bars of its symbol and timeframe.

    Bars without a time are ignored, and of several bars at one time the latest
    load counts.  The store is not repeated for each file: what a file would
    delete follows from the number of stored bars and of common times.
    """
    series = ["tf", "symbol", "ts"]
    new = latest_rows(parsed.where("ts is not null").withColumn("file", F.col("import_id")), ["file", *series], R.OHLCV)
    old = latest_rows(stored.where("ts is not null"), series, R.OHLCV)
    held = old.groupBy("tf", "symbol").agg(F.count(F.lit(1)).alias("held"))
    old = old.select(*series, F.struct(*R.OHLCV).alias("old"))
    same = F.col("old").eqNullSafe(F.struct(*R.OHLCV))
    times = (
        new.join(old, series, "left")
        .groupBy(F.col("file").alias("import_id"))
        .agg(
            F.count(F.when(F.col("old").isNull(), 1)).alias("added"),
            F.count(F.when(F.col("old").isNotNull() & ~same, 1)).alias("changed"),
            F.count(F.when(F.col("old").isNotNull() & same, 1)).alias("unchanged"),
        )
    )
    compared = files.join(times, "import_id", "left").join(held, ["tf", "symbol"], "left").na.fill(0)
    deleted = F.col("held") - F.col("changed") - F.col("unchanged")
    return compared.select("import_id", "symbol", "tf", "added", "changed", "unchanged", deleted.alias("deleted"))


def stored_bars(spark: SparkSession, base: str) -> BarStore:
    """A bar store of all eight timeframes, filled from the one-minute table and its session rollups."""
    store = BarStore(spark, scratch_path(spark, f"bar-store-{uuid.uuid4().hex}"))
    bars = minute_bars(spark, base).select(*STORE_COLUMNS)
    rows = bars.select(F.lit("1m").alias("tf"), "*").unionByName(with_lineage(R.rollup_all_tagged(bars)))
    store.replace(store.series(), rows)
    return store


def import_store_state(spark: SparkSession, base: str) -> DataFrame:
    """All eight stored timeframes after every pending upload has been applied."""
    store = stored_bars(spark, base)
    apply_uploads(store, *_uploads(spark, base))
    return store.bars().select("tf", *R.BAR_OUT)


def purge_bar_store(spark: SparkSession, base: str) -> DataFrame:
    """Remove the blocklisted symbols from all eight stored timeframes; rows removed and kept in each."""
    return purge_store(stored_bars(spark, base), BLOCKED_SYMBOLS)


def purge_store(store: BarStore, symbols: list[str]) -> DataFrame:
    """Remove symbols (exact text) from every timeframe of a store.

    Returns ``tf``, ``rows_removed`` and ``rows_kept``, one row for each of the
    eight timeframes.  The bars of other symbols are neither read nor rewritten
    for the removal; only the report counts them.
    """
    blocked = F.col("symbol").isin(symbols)
    before = store.bars().select("tf", blocked.alias("blocked"))
    store.remove(blocked)
    counts = before.groupBy("tf").agg(F.count_if("blocked").alias("removed"), F.count_if(~F.col("blocked")).alias("kept"))
    timeframes = store.spark.createDataFrame([(tf,) for tf in R.TIMEFRAMES], "tf string")
    none = F.lit(0).cast("bigint")
    return timeframes.join(counts, "tf", "left").select(
        "tf", F.coalesce("removed", none).alias("rows_removed"), F.coalesce("kept", none).alias("rows_kept")
    )


def purge_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Remove blocklisted symbols from bars, settings and sessions; write purged copies; count removals."""
    blocked = F.array(*[F.lit(s) for s in BLOCKED_SYMBOLS])
    tables = {
        "minute_bars": (minute_bars(spark, base), F.array_contains(blocked, F.col("symbol"))),
        "settings_saves": (
            read_table(spark, base, "settings_saves"),
            F.array_contains(blocked, import_symbol(F.col("symbol"))),
        ),
        "backtest_sessions": (
            read_table(spark, base, "backtest_sessions"),
            F.array_contains(blocked, import_symbol(F.col("symbol"))),
        ),
    }
    root = scratch_path(spark, f"purged-{uuid.uuid4().hex}")
    counts = None
    for name, (df, hit) in tables.items():
        flagged = df.withColumn("_hit", F.coalesce(hit, F.lit(False)))
        flagged.where(~F.col("_hit")).drop("_hit").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        removed = flagged.agg(F.count(F.when(F.col("_hit"), 1)).alias("rows_removed")).select(
            F.lit(name).alias("table_name"), F.col("rows_removed").cast("bigint")
        )
        counts = removed if counts is None else counts.unionByName(removed)
    return counts


# ---------------------------------------------------------------------------
# DuckDB statements.

PURGE_SYMBOLS_SQL = """
SELECT 'minute_bars' AS table_name, count(*) FILTER (WHERE symbol = '5YESES') AS rows_removed FROM minute_bars
UNION ALL SELECT 'settings_saves', count(*) FILTER (WHERE upper(trim(symbol)) = '5YESES') FROM settings_saves
UNION ALL SELECT 'backtest_sessions', count(*) FILTER (WHERE upper(trim(symbol)) = '5YESES') FROM backtest_sessions
"""
