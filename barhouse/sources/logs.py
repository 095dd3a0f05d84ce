"""JSON-lines application log: typed records from raw lines.

Each line is parsed strictly as a variant; lines that are blank, torn, carry
trailing text or hold JSON other than an object are skipped.  Field values are
kept as written (strings as themselves, other JSON as its text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_FIELDS = ["timestamp", "source", "level", "message", "stack"]
RECORD_COLUMNS = ["seq", "timestamp", "source", "level", "message", "context", "stack"]


def _text(v: Column) -> Column:
    """A variant value as text: strings as themselves, JSON null as null, others as JSON."""
    return F.when(F.schema_of_variant(v) == "STRING", v.try_cast("string")).when(
        ~F.is_variant_null(v), F.to_json(v)
    )


def strict_object(text: Column) -> Column:
    """The variant of a text that is one whole JSON object, else null.

    The parser stops after the first JSON value.  Text after the object cannot
    be valid both inside an array and inside another object.
    """
    v = F.try_parse_json(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"x":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(whole & F.schema_of_variant(v).startswith("OBJECT"), v)


def parse_records(lines: DataFrame) -> DataFrame:
    """(seq, line) -> one typed record per line holding a JSON object."""
    parsed = lines.select("seq", "line", strict_object(F.col("line")).alias("_v")).where(F.col("_v").isNotNull())
    fields = [_text(F.try_variant_get(F.col("_v"), f"$['{f}']", "variant")).alias(f) for f in LOG_FIELDS]
    # The context as JSON text; null only when the field is absent (a JSON null reads 'null').
    context = F.try_variant_get(F.col("_v"), "$['context']", "variant")
    # Objects are taken from the line, which keeps numbers as they were written.
    written = F.from_json("line", "context string")["context"]
    context = F.when(F.schema_of_variant(context).startswith("OBJECT"), written).otherwise(F.to_json(context))
    return parsed.select("seq", *fields, context.alias("context")).select(*RECORD_COLUMNS)
