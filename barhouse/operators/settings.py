"""Symbol settings: saves, the current record per key, and defaulted views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import symbols as S

SETTING_FIELDS = ["name", "ticker", "description", "type", "exchange", "session", "timezone", "symbol_logo", "pricescale"]


def current_settings(saves: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Merge saves in save_id order: each save replaces the whole record of its exact key.

    One row per distinct symbol text with the fields of its latest save, plus
    that save's save_id and saved_at.  No defaults are filled in.  ``fields``
    limits the record to the fields a query needs, so the scan reads no others.
    """
    record = F.struct(*[F.col(c) for c in ["save_id", "saved_at", *(fields or SETTING_FIELDS)]])
    return (
        saves.groupBy("symbol")
        .agg(F.max_by(record, F.col("save_id")).alias("r"))
        .select("symbol", "r.*")
    )


def with_defaults(symbol: Column, prefix: str = "s_") -> dict[str, Column]:
    """Record fields of a (left-joined) settings row with the documented defaults."""

    def field(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "name": F.coalesce(field("name"), symbol),
        "ticker": F.coalesce(field("ticker"), symbol),
        "description": F.coalesce(field("description"), S.default_description(symbol)),
        "type": F.coalesce(field("type"), F.lit(S.DEFAULT_TYPE)),
        "exchange": F.coalesce(field("exchange"), F.lit(S.DEFAULT_EXCHANGE)),
        "session": F.coalesce(field("session"), F.lit(S.DEFAULT_SESSION)),
        "timezone": F.coalesce(field("timezone"), F.lit(S.DEFAULT_TIMEZONE)),
        "pricescale": F.coalesce(field("pricescale"), F.lit(S.DEFAULT_PRICESCALE).cast("bigint")),
        "symbol_logo": F.coalesce(field("symbol_logo"), F.lit(S.DEFAULT_LOGO)),
    }


def prefixed(settings: DataFrame, prefix: str = "s_") -> DataFrame:
    """Current settings with every field prefixed, keyed by ``<prefix>key``; absent fields are null."""
    have = set(settings.columns)
    return settings.select(
        F.col("symbol").alias(prefix + "key"),
        *[(F.col(c) if c in have else F.lit(None).cast("bigint" if c == "pricescale" else "string")).alias(prefix + c)
          for c in SETTING_FIELDS],
    )


def attach_settings(df: DataFrame, key: Column, settings: DataFrame, prefix: str = "s_") -> DataFrame:
    """Left-join the current settings record whose key equals ``key`` exactly."""
    right = prefixed(settings, prefix)
    return df.join(right, key == F.col(prefix + "key"), "left").drop(prefix + "key")


def pricescale_of(settings: DataFrame) -> DataFrame:
    """(symbol, pricescale) with the default for null or non-positive scales."""
    ps = F.col("pricescale")
    return settings.select(
        "symbol",
        F.when(ps.isNotNull() & (ps > 0), ps).otherwise(F.lit(S.DEFAULT_PRICESCALE).cast("bigint")).alias("pricescale"),
    )
