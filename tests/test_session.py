"""Session helpers: the checkpoint folder is read from the session and reused."""

import os

from barhouse.session import checkpoint_dir, materialize, temporary_tables


def test_checkpoint_folder_is_reused(spark):
    first = checkpoint_dir(spark)
    assert checkpoint_dir(spark) == first
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    df = materialize(spark.range(10), "session-test")
    assert df.count() == 10
    local = first[len("file:"):] if first.startswith("file:") else first
    assert any(name.startswith("session-test-") for name in os.listdir(local))


def test_temporary_tables_go_and_results_stay(spark):
    with temporary_tables(spark) as save:
        kept = save(spark.range(10), "on-the-way")
        folder = os.path.dirname(kept.inputFiles()[0])[len("file:") :]
        kept = materialize(kept.groupBy((kept.id % 3).alias("k")).count(), "session-result")
    assert not os.path.exists(folder)
    assert {tuple(row) for row in kept.collect()} == {(0, 4), (1, 3), (2, 3)}
