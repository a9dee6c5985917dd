"""Physical plans: filters and column selection reach the scan, batch plans stay in the JVM,
and ordered per-session work is not a single-partition window."""

from __future__ import annotations

from agentlens.plans import analytics as AN
from agentlens.plans import state as ST
from agentlens.plans import transcripts as TP


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_and_type_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(AN.tool_stats(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("PushedFilters" in s for s in scan)
    pushed = " ".join(scan)
    assert "emitted_at" in pushed and "event_type" in pushed


def read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_unused_columns_are_not_read(spark, sf0001):
    schemas = read_schemas(plan_of(ST.list_sessions(spark, sf0001)))
    assert schemas and all("metadata" not in s and "task_graph_id" not in s for s in schemas)
    schemas = read_schemas(plan_of(AN.recent_sessions(spark, sf0001)))
    assert schemas and all("payload" not in s for s in schemas)


def test_batch_plans_have_no_python_udfs(spark, sf0001):
    for job in (AN.session_cost, AN.session_latency, AN.session_replay, AN.slo_report, AN.regression_report,
                ST.task_waves, ST.dependency_inputs, TP.tool_spans, TP.parse_role_outputs):
        plan = plan_of(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_no_unpartitioned_windows_over_events(spark, sf0001):
    for job in (AN.session_trace, AN.session_replay, AN.session_latency):
        plan = plan_of(job(spark, sf0001))
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = line.split("windowspecdefinition(")[1]
                assert not spec.startswith("specifiedwindowframe") or "_pid" in line, line
