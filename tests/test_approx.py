"""Approximate reports stay within their stated accuracy of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from agentlens.plans import analytics as AN
from tests.conftest import data_root, dataset_dirs
from tests.helpers import duck

ROOTS = dataset_dirs() + [f"{data_root()}/sf0.1"]


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_daily_sessions_within_five_percent(spark, root):
    got = AN.daily_active_sessions_approx(spark, root).toPandas()
    exact = duck(root).execute(
        "SELECT CAST(timezone('UTC', emitted_at) AS DATE) AS day, COUNT(*) AS events, "
        "COUNT(DISTINCT session_id) AS sessions FROM agent_events GROUP BY 1").df()
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    merged = got.merge(exact, on="day", suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged.events == merged.events_exact).all()
    assert ((merged.sessions - merged.sessions_exact).abs() <= 0.05 * merged.sessions_exact).all()


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_approximate_percentiles_within_one_percent_of_rank(spark, root):
    metrics = AN.tool_call_metrics(spark, root).select("tool_name", "agent_role", "latency_ms", "status").toPandas()
    got = AN.latency_percentiles_approx(spark, root).toPandas()
    for row in got.itertuples():
        group = metrics[(metrics.tool_name.fillna("\0") == (row.tool_name or "\0"))
                        & (metrics.agent_role == row.agent_role)]
        values = sorted(group.latency_ms.dropna())
        n = len(values)
        assert row.total_calls == len(group) and row.failed_calls == int((group.status == "failed").sum())
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (row.tool_name, q, value)
            assert min(abs(r - target) for r in ranks) <= max(1.0, math.ceil(0.01 * n)), (row.tool_name, q)
    assert isinstance(got, pd.DataFrame)
