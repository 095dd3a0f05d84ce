"""Rollup laws on made-up random minute rows: volume kept, counts shrink with width, cascade equals direct."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from barhouse.operators import rollup as R


def _rows(seed=3, n=3000):
    rnd = random.Random(seed)
    start = datetime(2024, 3, 1)
    out = []
    for i in range(n):
        ts = start + timedelta(minutes=rnd.randrange(0, 60 * 24 * 300))  # spans both 2024 daylight-saving changes
        def price():
            return None if rnd.random() < 0.05 else round(rnd.uniform(1, 2), 4)

        out.append((rnd.choice(["A", "B", "C "]), ts if rnd.random() > 0.01 else None, price(), price(), price(), price(),
                    None if rnd.random() < 0.1 else float(rnd.randrange(0, 100)), rnd.randrange(1, 4), i))
    return out


def test_laws(spark):
    df = spark.createDataFrame(
        _rows(),
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, "
        "import_id long, line_no long",
    )
    minute_volume = {r.symbol: r.v for r in df.where(F.col("ts").isNotNull()).groupBy("symbol").agg(
        F.sum(F.coalesce("volume", F.lit(0.0))).alias("v")).collect()}
    cascade = R.rollup_all(df)
    counts = {}
    for tf in ["5m", "15m", "30m", "1h", "4h", "1d", "1w"]:
        direct = R.session_rollup(df, tf)
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, cascade[tf].collect())), tf
        vol = {r.symbol: r.v for r in direct.groupBy("symbol").agg(F.sum(F.coalesce("volume", F.lit(0.0))).alias("v")).collect()}
        assert vol.keys() == minute_volume.keys()
        assert all(abs(vol[s] - minute_volume[s]) < 1e-6 for s in vol), tf
        counts[tf] = direct.count()
    assert counts["5m"] >= counts["15m"] >= counts["30m"] >= counts["1h"] >= counts["4h"]
    assert counts["1d"] >= counts["1w"]
