"""JSON file sources: keyed records, documents and JSON-lines logs written by the test."""

import json
import os
import tempfile

from barhouse.sources.json_store import (
    SESSION_RECORD,
    SETTINGS_RECORD,
    read_documents,
    read_keyed_records,
    read_log_file,
)


def test_keyed_records_and_documents(spark):
    root = tempfile.mkdtemp(prefix="json-store-test-")
    # Made-up settings and sessions files for the test.
    with open(os.path.join(root, "settings.json"), "w") as f:
        json.dump({"BTCUSD": {"description": "Bitcoin", "pricescale": 100}, "eurusd ": {"name": ""}}, f)
    with open(os.path.join(root, "sessions.json"), "w") as f:
        json.dump({"00ab12cd": {"id": "00ab12cd", "symbol": "BTCUSD", "all_time": False, "time_start": "2024-01-01",
                                "time_end": "2024-02-01", "created_at": 1700000000}}, f)
    settings = {r.key: r for r in read_keyed_records(spark, os.path.join(root, "settings.json"), SETTINGS_RECORD).collect()}
    assert settings["BTCUSD"].pricescale == 100 and settings["BTCUSD"].exchange is None
    assert settings["eurusd "].name == ""
    sessions = read_keyed_records(spark, os.path.join(root, "sessions.json"), SESSION_RECORD, key="session_id").collect()
    assert sessions[0].session_id == "00ab12cd" and sessions[0].time_end == "2024-02-01"
    docs = os.path.join(root, "charts")
    os.makedirs(docs)
    with open(os.path.join(docs, "a.json"), "w") as f:
        json.dump({"id": "a", "name": "Main", "content": "{}", "timestamp": 1, "clientId": "", "userId": ""}, f, indent=2)
    with open(os.path.join(docs, "b.json"), "w") as f:
        f.write("{not json")
    got = read_documents(spark, docs).collect()
    assert [(r.id, r.name) for r in got] == [("a", "Main")]


def test_log_file_in_order(spark):
    root = tempfile.mkdtemp(prefix="json-log-test-")
    path = os.path.join(root, "app.log")
    # Made-up log lines for the test, one of them torn.
    with open(path, "w") as f:
        f.write('{"level": "info", "message": "a"}\n\n{"level": "err"\n{"level": "error", "message": "b"}\n')
    got = read_log_file(spark, path).orderBy("seq").collect()
    assert [r.message for r in got] == ["a", "b"]
