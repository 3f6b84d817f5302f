"""Physical-plan checks over every batch job: no row-at-a-time Python UDF, no cartesian
product or nested-loop join, and no window without a partition key except the final
ranking of a top-k report (a handful of rows after the per-task top-k)."""

from __future__ import annotations

import contextlib
import io

import pytest

from careflow.plans import jobs

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(jobs, n).__module__ == jobs.__name__)
RANKED_TOP_K = {"top_chat_phones"}


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_or_quadratic_operators(spark, sf0001, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, sf0001).explain()
    plan = out.getvalue()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    if name not in RANKED_TOP_K:
        for line in plan.splitlines():
            if "Window [" in line:
                assert "], [" in line.split("Window [", 1)[1] and "], [], [" not in line, f"{name}: {line.strip()[:200]}"
