"""Log queries against Python's json reading of the same lines; the log stream and its restart."""

import json
import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest

from barhouse.functions.levels import LOG_ENDPOINT
from barhouse.operators import logs as L
from barhouse.plans import logs, streams
from barhouse.sources.logs import parse_records
from barhouse.streaming.logs import read_log_store, start_log_stream
from compare import assert_same


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _front(level):
    lv = level.lower() if isinstance(level, str) else None
    if lv in ("info", "warning", "error"):
        return lv
    return "warning" if lv == "warn" else ("error" if lv in ("critical", "err") else "info")


def _back(level):
    lv = level.lower() if isinstance(level, str) else None
    return "warning" if lv in ("warning", "warn") else ("error" if lv in ("error", "critical") else "info")


@pytest.fixture(scope="module")
def records(duck_any):
    out = []
    for seq, line in duck_any.execute("SELECT seq, line FROM log_lines").fetchall():
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if isinstance(o, dict):
            out.append((seq, o))
    return out


def test_log_file_load(spark, folder, records):
    got = {r.seq: r for r in logs.log_file_load(spark, folder).collect()}
    assert set(got) == {s for s, _ in records}
    for seq, o in records:
        r = got[seq]
        for f in ("timestamp", "source", "level", "message", "stack"):
            assert getattr(r, f) == _text(o.get(f)), (seq, f)
        if "context" not in o:
            assert r.context is None
        else:
            assert json.loads(r.context) == o["context"], seq


def test_log_levels(spark, folder, records):
    rows = [(s, _text(o.get("source")), _text(o.get("level")),
             (_back if o.get("source") == "backend" else _front)(_text(o.get("level")))) for s, o in records]
    assert_same(logs.log_levels(spark, folder), (["seq", "source", "level", "level_norm"], rows))


def test_log_query(spark, folder, records):
    errs = sorted([(s, o) for s, o in records if o.get("level") == "error"], key=lambda x: -x[0])[:200]
    rows = [(i + 1, s, _text(o.get("timestamp")), _text(o.get("source")), _text(o.get("message"))) for i, (s, o) in enumerate(errs)]
    assert_same(logs.log_query(spark, folder), (["rank", "seq", "timestamp", "source", "message"], rows))


def test_log_context(spark, folder, records):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    want = {}
    for s, o in records:
        if isinstance(o.get("context"), dict):
            for k, v in o["context"].items():
                want[(s, k)] = (kinds[type(v)], v)
    got = logs.log_context(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        kind, v = want[(r.seq, r.key)]
        assert r.value_type == kind
        if kind == "string":
            assert r.value == v
        elif kind == "null":
            assert r.value is None
        else:
            assert json.loads(r.value) == v


def test_dashboard_counts(spark, folder, duck_any, records):
    latest = sorted(records, key=lambda x: -x[0])[:500]
    alerts = sum(1 for _, o in latest if o.get("level") in ("error", "warning"))
    sessions = duck_any.execute("SELECT count(*) FROM backtest_sessions").fetchone()[0]
    symbols = duck_any.execute("SELECT count(DISTINCT symbol) FROM settings_saves").fetchone()[0]
    assert_same(logs.dashboard_counts(spark, folder), (["sessions", "configured_symbols", "alerts"], [(sessions, symbols, alerts)]))


def test_parse_odd_lines(spark):
    # Made-up log lines for the test, including torn, trailing and non-object ones.
    lines = [
        (1, '{"timestamp":"2024-01-01T00:00:00Z","level":"ERROR","message":"x","context":{"a":1},"stack":null}'),
        (2, '{"timestamp":"2024", "level": 5'), (3, "[1,2]"), (4, ""), (5, '"str"'), (6, "{}"),
        (7, '{"level":"warn"} trailing'), (8, '  {"message":"caf\\u00e9", "level": 5, "context": "plain"}  '),
        (9, '{"context": null, "stack": null}'),
    ]
    got = {r.seq: r for r in parse_records(spark.createDataFrame(lines, "seq long, line string")).collect()}
    assert set(got) == {1, 6, 8, 9}
    assert got[9].context == "null" and got[9].stack is None and got[6].context is None
    assert got[1].context == '{"a":1}' and got[1].stack is None and got[1].level == "ERROR"
    assert got[8].message == "café" and got[8].level == "5" and got[8].context == '"plain"'


def test_log_stream_restart(spark, folder, duck_any):
    """Two runs on one checkpoint append each committed batch once; the result equals the batch job."""
    root = tempfile.mkdtemp(prefix="log-stream-test-")
    src = os.path.join(root, "src")
    batches = spark.read.parquet(os.path.join(folder, "log_batches.parquet")).orderBy("batch_id")
    ids = [r.batch_id for r in batches.select("batch_id").collect()]
    half = ids[len(ids) // 2]
    batches.where(batches.batch_id < half).write.parquet(os.path.join(src, "part1"))
    schema = batches.schema

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)

    start_log_stream(stream(), f"{root}/logs", f"{root}/ckpt").awaitTermination()
    first = read_log_store(spark, f"{root}/logs").count()
    batches.where(batches.batch_id >= half).write.parquet(os.path.join(src, "part2"))
    start_log_stream(stream(), f"{root}/logs", f"{root}/ckpt").awaitTermination()
    start_log_stream(stream(), f"{root}/logs", f"{root}/ckpt").awaitTermination()
    out = read_log_store(spark, f"{root}/logs")
    assert 0 < first < out.count()
    assert_same(out, L.frontend_records(batches))
    assert out.where(out.message.contains(LOG_ENDPOINT)).count() == 0


def test_only_whole_objects_are_records(spark):
    # Made-up lines for the test: text after the object, repeated keys, white space around it.
    good = ['{"level":"a"}\r', '\t{"level":"a"}\t', '{"level":"b","level":"a"}', ' {"level":"a"}']
    bad = ['{"level":"a"}{"level":"b"}', '{"level":"a"} junk}', '{"level":"a"}}', '{"level":"a"},{"level":"b"}', '{"level":"a"}]', None]
    lines = list(enumerate(good + bad))
    got = parse_records(spark.createDataFrame(lines, "seq long, line string")).collect()
    assert [(r.seq, r.level) for r in sorted(got)] == [(i, "a") for i in range(len(good))]


def test_context_numbers_keep_their_digits(spark):
    number = "123456789012345678901234567890123456789012345"
    lines = [(1, f'{{"context":{{"n":{number},"s":"1.50","f":1.5,"o":{{"a":[1,2]}},"z":null}}}}')]
    got = {r.key: r.value for r in L.context_entries(parse_records(spark.createDataFrame(lines, "seq long, line string"))).collect()}
    assert got == {"n": number, "s": "1.50", "f": "1.5", "o": '{"a":[1,2]}', "z": None}


def test_streams_read_tables_stored_as_folders(spark, folder, tmp_path):
    for name in ("log_batches", "minute_bars"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (logs.log_stream, streams.streaming_rollup_1h):
        want = query(spark, folder)
        assert want.count() > 0
        assert_same(query(spark, str(tmp_path)), want)


def test_errors_are_grouped_by_kind(spark):
    # Made-up records.
    def line(level, message, at, source="frontend"):
        return json.dumps({"timestamp": at, "source": source, "level": level, "message": message})

    lines = [
        line("error", "Order 12 failed after 3.5 s", "2024-05-01T10:00:00Z"),
        line("err", "Order 7 failed after 12.25 s", "2024-05-01T10:00:00.5+02:00"),
        line("critical", "Order 7 failed after 1.0 s", "2024-02-30T10:00:00", "backend"),
        line("err", "Order 7 failed after 1.0 s", "2024-05-01T10:00:00", "backend"),
        line("error", "order 7 failed after 1.0 s", "yesterday", None),
        line("Error", None, "2024-05-02T00:00:00"),
        line("info", "Order 7", "2024-05-02T00:00:00"),
        "torn {",
    ]
    found = L.error_groups(parse_records(spark.createDataFrame(list(enumerate(lines)), "seq long, line string")))
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("Order # failed after #.# s", 3, 2, datetime(2024, 5, 1, 8, 0, 0, 500000), datetime(2024, 5, 1, 10)),
        ("order # failed after #.# s", 1, 1, None, None),
        (None, 1, 1, datetime(2024, 5, 2), datetime(2024, 5, 2)),
    ]
