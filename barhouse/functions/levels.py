"""Log level normalisation rules (result is one of info, warning, error)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Endpoint that receives frontend logs; records quoting it are dropped as chatter.
LOG_ENDPOINT = "/1.1/logs"


def frontend_level(level: Column) -> Column:
    """info/warning/error kept; warn -> warning; critical, err -> error; anything else -> info."""
    lv = F.lower(level)
    return (
        F.when(lv.isin("info", "warning", "error"), lv)
        .when(lv == "warn", F.lit("warning"))
        .when(lv.isin("critical", "err"), F.lit("error"))
        .otherwise(F.lit("info"))
    )


def backend_level(level: Column) -> Column:
    """warning, warn -> warning; error, critical -> error; anything else -> info."""
    lv = F.lower(level)
    return (
        F.when(lv.isin("warning", "warn"), F.lit("warning"))
        .when(lv.isin("error", "critical"), F.lit("error"))
        .otherwise(F.lit("info"))
    )


def level_by_source(level: Column, source: Column) -> Column:
    """Backend rule for records whose source is exactly 'backend', frontend rule otherwise."""
    return F.when(source == "backend", backend_level(level)).otherwise(frontend_level(level))


def json_kind(v: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
