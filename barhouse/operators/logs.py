"""Log store queries: viewer, level normalisation, context flattening, dashboard tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.levels import LOG_ENDPOINT, frontend_level, json_kind, level_by_source
from barhouse.sources.logs import strict_object


def tail(records: DataFrame, level: str | None = None, source: str | None = None, limit: int = 200) -> DataFrame:
    """The last ``limit`` records in file order (largest seq first), optionally filtered by level/source."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    r = records
    if level is not None:
        r = r.where(F.col("level") == level)
    if source is not None:
        r = r.where(F.col("source") == source)
    top = r.orderBy(F.col("seq").desc()).limit(limit)
    from pyspark.sql import Window

    # Bounded by ``limit`` rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("seq").desc())).cast("int"))


def normalised_levels(records: DataFrame) -> DataFrame:
    return records.select("seq", "source", "level", level_by_source(F.col("level"), F.col("source")).alias("level_norm"))


_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?$"


def iso_time(text: Column) -> Column:
    """UTC time of an ISO text with optional fraction and offset (UTC without one); null when it isn't a valid time."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp")).cast("timestamp_ntz")


def error_groups(records: DataFrame) -> DataFrame:
    """Errors that differ only in their numbers, counted together, with their first and last readable time.

    ``kind`` is the message with # for every number; errors without a message
    are one group.
    """
    errors = records.where(level_by_source(F.col("level"), F.col("source")) == "error")
    other = F.when(~F.col("source").eqNullSafe("backend"), 1)
    at = iso_time(F.col("timestamp"))
    return errors.groupBy(F.regexp_replace("message", "[0-9]+", "#").alias("kind")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(other).alias("frontend"),
        F.min(at).alias("first_at"),
        F.max(at).alias("last_at"),
    )


def context_entries(records: DataFrame) -> DataFrame:
    """One row per record and top-level context key with the value's JSON type and text."""
    objs = records.select("seq", "context", strict_object(F.col("context")).alias("_c")).where(F.col("_c").isNotNull())
    as_map = F.from_json(F.to_json(F.col("_c")), "map<string, variant>")
    texts = F.from_json("context", "map<string, string>")
    kv = objs.select("seq", texts.alias("texts"), F.explode(as_map).alias("key", "v"))
    # The texts keep numbers as they were written.
    return kv.select("seq", "key", json_kind(F.col("v")).alias("value_type"), F.col("texts")[F.col("key")].alias("value"))


def dashboard(sessions: DataFrame, saves: DataFrame, records: DataFrame, window: int = 500) -> DataFrame:
    """One row: session count, configured symbols, alerts (error/warning) among the latest records."""
    a = sessions.agg(F.count(F.lit(1)).alias("sessions"))
    b = saves.agg(F.countDistinct("symbol").alias("configured_symbols"))
    latest = records.orderBy(F.col("seq").desc()).limit(window)
    c = latest.agg(F.count(F.when(F.col("level").isin("error", "warning"), 1)).alias("alerts"))
    one = [x.withColumn("_k", F.lit(0)) for x in (a, b, c)]
    return one[0].join(one[1], "_k").join(one[2], "_k").select(
        F.col("sessions").cast("bigint"), F.col("configured_symbols").cast("bigint"), F.col("alerts").cast("bigint")
    )


def frontend_records(batches: DataFrame) -> DataFrame:
    """Flatten frontend log batches into normalised records, dropping log-endpoint chatter."""
    e = batches.select("batch_id", F.posexplode("entries").alias("p", "e"))
    is_obj = strict_object(F.col("e.context")).isNotNull()
    rec = e.select(
        "batch_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("e.timestamp").alias("timestamp"),
        F.lit("frontend").alias("source"),
        frontend_level(F.col("e.level")).alias("level"),
        F.col("e.message").alias("message"),
        F.when(is_obj, F.col("e.context")).otherwise(F.lit("{}")).alias("context"),
        F.col("e.stack").alias("stack"),
    )
    chatter = F.coalesce(F.col("message").contains(LOG_ENDPOINT), F.lit(False))
    return rec.where(~chatter)
