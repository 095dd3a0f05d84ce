"""The bar store: its states, and uploads applied to it against a replay file by file."""

from datetime import datetime

import pytest

from barhouse.operators import rollup as R
from barhouse.plans import imports
from compare import assert_same

BARS = "tf string, symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, import_id long, line_no long"
HEADER = "time,open,high,low,close,volume"


def bar(tf, symbol, minute, price=1.0, load=1, line=1):
    ts = None if minute is None else datetime(2024, 1, 2, 10, minute)
    return (tf, symbol, ts, price, price, price, price, 5.0, load, line)


def replayed(spark, stored, kept, outcomes):
    """The eight tables after applying each file in turn: replace its series, then roll up a one-minute file."""
    tables = {}
    for row in stored:
        tables.setdefault((row[0], row[1]), []).append(row)
    by_file = {}
    for row in kept:
        by_file.setdefault(row[0], []).append(row)
    rolled = {}
    minute_rows = [("1m", k[2], *k[4:10], k[0], k[1]) for k in kept if k[3] == "1m"]
    for import_id in {r[8] for r in minute_rows}:
        own = spark.createDataFrame([r for r in minute_rows if r[8] == import_id], BARS)
        for row in R.rollup_all_tagged(own).collect():
            rolled.setdefault(import_id, []).append(tuple(row))
    for import_id, symbol, tf, status, _, _ in sorted(outcomes):
        if status == "rejected":
            continue
        tables[tf, symbol] = [(tf, symbol, *k[4:10]) for k in by_file.get(import_id, [])]
        if tf == "1m":
            for higher in R.TIMEFRAMES[1:]:
                tables[higher, symbol] = [r for r in rolled.get(import_id, []) if r[0] == higher]
    return [row[:8] for series in tables.values() for row in series]


def test_purge_bar_store(spark, folder):
    bars = imports.minute_bars(spark, folder)
    before = {"1m": bars} | R.rollup_all(bars)
    expected = [(tf, df.where("symbol = '5YESES'").count(), df.where("symbol <> '5YESES'").count()) for tf, df in before.items()]
    store = imports.stored_bars(spark, folder)
    columns = ["tf", "rows_removed", "rows_kept"]
    assert_same(imports.purge_store(store, ["5YESES"]), (columns, expected))
    assert_same(imports.purge_store(store, ["5YESES"]), (columns, [(tf, 0, kept) for tf, _, kept in expected]))
    assert_same(imports.purge_bar_store(spark, folder), (columns, expected))
