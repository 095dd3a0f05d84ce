"""As-of lookup: plain and salted (hot key) paths against a brute-force search."""

import random

from barhouse.operators.asof import asof_floor, probe_salts


def _brute(ref, probes):
    out = []
    for key, pid, at in probes:
        best = None
        for k, b, v in ref:
            if k == key and at is not None and b <= at and (best is None or b >= best[0]):
                best = (b, v)
        out.append((key, pid, None if best is None else best[1]))
    return sorted(out, key=str)


def test_asof_plain_and_salted(spark):
    rnd = random.Random(7)
    # Made-up mark rows: distinct positions per key; key 'hot' carries most probes.
    ref = [(k, b, f"{k}-{b}") for k in ("hot", "cold", "lone") for b in rnd.sample(range(0, 1000), 40)]
    probes = [("hot", i, rnd.randrange(-50, 1100)) for i in range(400)]
    probes += [("cold", 1000 + i, rnd.randrange(-50, 1100)) for i in range(20)]
    probes += [("none", 2000, 5), ("cold", 2001, None)]
    rdf = spark.createDataFrame(ref, "k string, b long, v string")
    pdf = spark.createDataFrame(probes, "k string, pid long, at long")
    want = _brute(ref, probes)

    def run(salts):
        got = asof_floor(rdf, pdf, ["k"], "b", "at", ["v"], ["pid"], salts)
        return sorted(((r.k, r.pid, r.v) for r in got.collect()), key=str)

    assert run(None) == want
    hot = probe_salts(pdf, ["k"], probes_per_task=50)
    assert {r.k: r._salts for r in hot.collect()} == {"hot": 8}
    assert run(hot) == want
