"""Sketch-based queries against their exact counterparts on the sf0.01 tables."""

import bisect

from dealclock.operators.extract import target_population
from dealclock.plans import quality
from dealclock.plans.context import context


def test_approx_quantiles_are_observed_values_near_the_rank(spark, sf001):
    pop = target_population(context(spark, sf001).deal_facts())
    values = {}
    for r in pop.select("process", "minutes_total").collect():
        values.setdefault(r.process, []).append(r.minutes_total)
    values["(all)"] = [v for vs in values.values() for v in vs]
    values.pop(None, None)
    rows = quality.approx_process_quantiles(spark, sf001).collect()
    qs = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    for r in rows:
        vs = sorted(values[r.process])
        n = len(vs)
        assert r.n == n and r.max == vs[-1]
        for col, q in qs.items():
            v = getattr(r, col)
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v) - 1
            assert lo <= hi, (r.process, col, v)  # an observed value
            target = q * (n - 1)
            # nearest achievable rank: within 1 % of n, or the closest integer rank
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= max(0.01 * n, 0.5), (r.process, col, dist, n)
