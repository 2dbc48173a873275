"""Exact nearest-rank quantiles against a brute-force model."""

import math
import random

from txscreen.operators.quantiles import exact_quantiles


def test_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [("a", rnd.randint(-(10**12), 10**12)) for _ in range(2000)]
    rows += [("b", 5)] * 10 + [("b", -7)] * 3
    rows += [("c", rnd.choice([1, 2, 3, 2**40, -(2**50)])) for _ in range(300)]
    rows += [("d", 42)]
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: (r.n, r.p50, r.p90, r.p99, r.max_value) for r in exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", qs).collect()}
    for g in "abcd":
        vs = sorted(v for k, v in rows if k == g)
        want = (len(vs), *[vs[max(1, math.ceil(q * len(vs) - 1e-9)) - 1] for q in qs.values()], vs[-1])
        assert got[g] == want, g
