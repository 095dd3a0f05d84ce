"""Upload parsing against a line-by-line Python reading of the same files, plus hand-made files."""

import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from barhouse.plans import imports
from compare import assert_same

MT4_REQ = ["<DATE>", "<TIME>", "<OPEN>", "<HIGH>", "<LOW>", "<CLOSE>"]
ALIASES = {
    "time": ["time", "timestamp", "date", "datetime", "ts"], "open": ["open", "o"], "high": ["high", "h"],
    "low": ["low", "l"], "close": ["close", "c"], "volume": ["volume", "v", "vol"],
}
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MT4_TS = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?")
EPOCH = datetime(1970, 1, 1)


def _num(t):
    t = t.strip()
    return float(t) if NUM.fullmatch(t) else None


def _mt4_time(text):
    m = MT4_TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        ts = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    return ts + timedelta(microseconds=round(float(frac) * 1e6)) if frac else ts


def _std_time(text):
    if re.fullmatch(r"[0-9]+", text):
        n = int(text)
        if n <= 9_999_999_999:
            return EPOCH + timedelta(seconds=n)
        if n <= 253_402_300_799_999:
            return EPOCH + timedelta(milliseconds=n)
        return None
    for pat, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
                     (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(pat, text):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def read_files(bar_imports, csv_lines):
    """(kept rows, rejects, outcomes) by reading every pending file line by line."""
    kept, rejects, outcomes = [], [], []
    lines = {}
    for r in csv_lines.itertuples(index=False):
        lines.setdefault(r.import_id, {})[r.line_no] = r.line[:-1] if r.line.endswith("\r") else r.line
    for f in bar_imports.itertuples(index=False):
        if f.import_id not in lines:
            continue
        file_lines = lines[f.import_id]
        mt4 = f.format_type == "mt4"
        symbol = f.symbol.strip().upper()
        tf = "1d" if f.resolution == "1D" else ("1w" if f.resolution == "1W" else "1m")
        header = file_lines.get(0)
        if mt4:
            cols = header.split("\t") if header is not None else []
            pos = {k: cols.index(k) if k in cols else None for k in MT4_REQ}
            ok = header is not None and all(v is not None for v in pos.values())
            vpos = cols.index("<VOL>") if "<VOL>" in cols else (cols.index("<TICKVOL>") if "<TICKVOL>" in cols else None)
        else:
            cols = [c.strip().lower() for c in header.split(",")] if header is not None else []
            pos = {k: next((cols.index(a) for a in al if a in cols), None) for k, al in ALIASES.items()}
            vpos = pos.pop("volume")
            ok = header is not None and all(v is not None for v in pos.values())
        n_ok = n_bad = 0
        for no in sorted(k for k in file_lines if k >= 1):
            text = file_lines[no]
            if text.strip() == "":
                continue
            if not ok:
                rejects.append((f.import_id, no, "header"))
                n_bad += 1
                continue
            fields = text.split("\t") if mt4 else [x.strip() for x in text.split(",")]
            ts = None
            if len(fields) >= len(cols):
                if mt4:
                    ts = _mt4_time(fields[pos["<DATE>"]].replace(".", "-") + " " + fields[pos["<TIME>"]])
                else:
                    ts = _std_time(fields[pos["time"]])
            if ts is None:
                rejects.append((f.import_id, no, "time"))
                n_bad += 1
                continue
            names = ["<OPEN>", "<HIGH>", "<LOW>", "<CLOSE>"] if mt4 else ["open", "high", "low", "close"]
            prices = [_num(fields[pos[k]]) for k in names]
            vol = _num(fields[vpos]) if vpos is not None else 0.0
            kept.append((f.import_id, no, symbol, tf, ts, *prices, vol, mt4))
            n_ok += 1
        outcomes.append((f.import_id, symbol, tf, "loaded" if ok else "rejected", n_ok, n_bad))
    return kept, rejects, outcomes


@pytest.fixture(scope="module")
def reading(duck_any):
    return read_files(duck_any.execute("SELECT * FROM bar_imports").fetchdf(), duck_any.execute("SELECT * FROM csv_lines").fetchdf())


COLS = ["import_id", "line_no", "symbol", "tf", "ts", "open", "high", "low", "close", "volume"]


def test_import_mt4_files(spark, folder, reading):
    kept, _, _ = reading
    assert_same(imports.import_mt4_files(spark, folder), (COLS, [k[:10] for k in kept if k[10]]))


def test_import_standard_files(spark, folder, reading):
    kept, _, _ = reading
    assert_same(imports.import_standard_files(spark, folder), (COLS, [k[:10] for k in kept if not k[10]]))


def test_import_rejects(spark, folder, reading):
    _, rejects, _ = reading
    assert_same(imports.import_rejects(spark, folder), (["import_id", "line_no", "reason"], rejects))


def test_import_and_rollup_report(spark, folder, reading):
    _, _, outcomes = reading
    cols = ["import_id", "symbol", "tf", "status", "rows_loaded", "rows_dropped"]
    assert_same(imports.import_and_rollup(spark, folder), (cols, outcomes))


def test_replace_symbol(spark, folder, duck_any, reading):
    kept, _, outcomes = reading
    valid_1m = {}
    for imp, sym, tf, status, _, _ in outcomes:
        if tf == "1m" and status == "loaded":
            valid_1m[sym] = max(valid_1m.get(sym, imp), imp)
    winners = set(valid_1m.values())
    bars = duck_any.execute("SELECT symbol, ts, open, high, low, close, volume, import_id, line_no FROM minute_bars").fetchall()
    rows = [b for b in bars if b[0] not in valid_1m]
    rows += [(k[2], k[4], k[5], k[6], k[7], k[8], k[9], k[0], k[1]) for k in kept if k[0] in winners]
    cols = ["symbol", "ts", "open", "high", "low", "close", "volume", "import_id", "line_no"]
    assert_same(imports.replace_symbol(spark, folder), (cols, rows))


def _files(spark, files):
    """Made-up uploads for the test: [(import_id, symbol, resolution, format_type, file_name, [lines])]."""
    imp = spark.createDataFrame(
        [(i, name, sym, res, fmt, datetime(2024, 1, 1)) for i, sym, res, fmt, name, _ in files],
        "import_id long, file_name string, symbol string, resolution string, format_type string, uploaded_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(i, n, text) for i, *_, body in files for n, text in enumerate(body)], "import_id long, line_no long, line string"
    )
    return imp, lines


def test_csv_profile(spark, folder, duck_any):
    imp = duck_any.execute("SELECT * FROM bar_imports WHERE import_id IN (SELECT import_id FROM csv_lines)").fetchdf()
    lines = duck_any.execute("SELECT * FROM csv_lines ORDER BY import_id, line_no").fetchdf()
    rows = []
    for f in imp.itertuples(index=False):
        fl = lines[lines.import_id == f.import_id]
        text = {n: (t[:-1] if t.endswith("\r") else t) for n, t in zip(fl.line_no, fl.line)}
        header = text.get(0)
        mt4 = header is not None and "\t" in header
        if mt4:
            cols = header.split("\t")
            missing = [c for c in MT4_REQ if c not in cols]
        else:
            cols = [c.strip().lower() for c in header.split(",")] if header is not None else []
            missing = [k for k in ["time", "open", "high", "low", "close"] if not any(a in cols for a in ALIASES[k])]
        data = sorted(n for n in text if n >= 1)
        non_blank = [n for n in data if text[n].strip() != ""]
        first = re.split("[\t,]", text[non_blank[0]])[0].strip() if non_blank else None
        last = re.split("[\t,]", text[non_blank[-1]])[0].strip() if non_blank else None
        sym = re.sub("[^A-Z0-9]", "", f.file_name.split(".")[0].upper())
        rows.append((f.import_id, "mt4" if mt4 else "standard", missing, len(data), first, last, sym))
    cols = ["import_id", "guessed_format", "missing_columns", "data_rows", "first_time", "last_time", "suggested_symbol"]
    assert_same(imports.csv_profile(spark, folder), (cols, rows))


def test_preview_of_uploads(spark):
    bars = "import_id long, line_no long, symbol string, tf string, ts timestamp_ntz, open double, high double, low double, close double, volume double"

    def bar(load, line, day, price, symbol="X", tf="1m"):
        return (load, line, symbol, tf, day and datetime(2024, 1, day), price, price, price, price, None)

    nan = float("nan")
    stored = [bar(1, 1, 1, 5.0), bar(1, 2, 2, 5.0), bar(2, 1, 2, 6.0), bar(1, 3, 3, nan), bar(1, 4, None, 1.0), bar(1, 5, 4, 1.0)]
    stored += [bar(None, None, 1, 1.0, tf="1d"), bar(1, 6, 1, 1.0, symbol="x")]
    new = [bar(7, 1, 2, 5.0), bar(7, 2, 2, 6.0), bar(7, 3, 3, nan), bar(7, 4, 1, None), bar(7, 5, 9, 1.0), bar(7, 6, None, 1.0)]
    new += [bar(8, 1, 4, 1.0)]
    files = [(7, "X", "1m"), (8, "X", "1m"), (9, "X", "1d"), (10, "Y", "1w")]
    found = imports.previewed(
        spark.createDataFrame(files, "import_id long, symbol string, tf string"),
        spark.createDataFrame(new, bars),
        spark.createDataFrame(stored, bars),
    )
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in found.collect()) == [
        (7, 1, 1, 2, 1), (8, 0, 0, 1, 3), (9, 0, 0, 0, 1), (10, 0, 0, 0, 0)
    ]


def test_preview_counts_every_bar(spark, folder, duck_any):
    found = imports.import_preview(spark, folder).collect()
    loaded = {r.import_id for r in imports.import_and_rollup(spark, folder).collect() if r.status == "loaded"}
    assert {r.import_id for r in found} == loaded
    stored = dict(duck_any.execute("SELECT symbol, count(DISTINCT ts) FROM minute_bars GROUP BY 1").fetchall())
    for r in found:
        assert min(r.added, r.changed, r.unchanged, r.deleted) >= 0
        if r.tf == "1m":
            assert r.changed + r.unchanged + r.deleted == stored.get(r.symbol, 0)
