"""Symbol text rules.

Two cleanings exist: the symbol lookup keeps the text after the last ':' and
upper-cases it (white space kept); the importer trims outer white space and
upper-cases (':' kept).  Settings keys are compared exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of a symbol record when settings give no value.
DEFAULT_TYPE = "forex"
DEFAULT_EXCHANGE = "FOREX"
DEFAULT_SESSION = "24x7"
DEFAULT_TIMEZONE = "Etc/UTC"
DEFAULT_PRICESCALE = 100000
DEFAULT_LOGO = "./logos/default.png"
# Logos of instruments that need no settings.
BUILT_IN_LOGOS = {
    "XAUUSD": "./logos/gold.svg",
    "XAGUSD": "./logos/silver.svg",
    "BTCUSD": "./logos/XTVCBTC.svg",
}
DESCRIPTION_SUFFIX = " - Local"

# Symbol removed from every table by the purge job.
BLOCKED_SYMBOLS = ["5YESES"]


def lookup_symbol(raw: Column) -> Column:
    """Symbol lookup cleaning: text after the last ':', upper-cased."""
    return F.upper(F.element_at(F.split(raw, ":"), -1))


# Every character Python counts as white space (29 code points), built from the rule.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (character-set trim, no regular expression)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def import_symbol(raw: Column) -> Column:
    """Importer cleaning: outer white space removed, upper-cased."""
    return F.upper(strip_space(raw))


def default_description(symbol: Column) -> Column:
    return F.concat(symbol, F.lit(DESCRIPTION_SUFFIX))


def classify(symbol: Column) -> dict[str, Column]:
    """Attributes the seeding tool derives from substrings of a symbol name."""
    crypto_like = symbol.contains("USD") & (symbol != F.lit("EURUSD"))
    exchange = F.when(crypto_like & (symbol != F.lit("XAUUSD")), F.lit("CRYPTO")).otherwise(F.lit("FOREX"))
    return {
        "description": F.concat(
            symbol, F.when(crypto_like, F.lit(" Mock Crypto Feed")).otherwise(F.lit(" Mock Forex Feed"))
        ),
        "exchange": exchange,
        "type": F.when(exchange == F.lit("CRYPTO"), F.lit("crypto")).otherwise(F.lit("forex")),
        "pricescale": F.when(
            symbol.contains("JPY") | symbol.isin("BTCUSD", "ETHUSD"), F.lit(100).cast("bigint")
        ).otherwise(F.lit(100000).cast("bigint")),
    }
