"""Hand cases for percentiles, SLOs, regressions, audit rules, sessions and replays."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from agentlens.operators import analytics as A
from agentlens.operators import audit as AU
from agentlens.operators import replay as RP
from agentlens.operators import sessions as SS
from agentlens.operators.events import tool_call_metrics
from agentlens.plans import analytics
from tests.conftest import dataset_dirs

T0 = dt.datetime(2026, 10, 31, 12, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
EVENT_SCHEMA = ("event_id string, session_id string, agent_id string, agent_role string, event_type string, "
                "sequence_number bigint, emitted_at timestamp, server_received_at timestamp, payload string")


def events(spark, rows):
    """Event-log rows from ``(event_id, session, role, type, seconds after T0, payload dict)``."""
    data = [(eid, sid, f"{role}-x", role, et, 0, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 1),
             json.dumps(p)) for eid, sid, role, et, s, p in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def call_rows(session, role, tool, latencies, failures=0, start=0, prefix="e"):
    rows = [(f"{prefix}{session}{i}", session, role, "tool_call_finished", start + i,
             {"tool_name": tool, "latency_ms": lat, "cost_usd": 0.001, "completion_tokens": 10})
            for i, lat in enumerate(latencies)]
    rows += [(f"{prefix}{session}f{i}", session, role, "tool_call_failed", start + 100 + i,
              {"tool_name": tool, "error_type": "tool_error", "error_message": "boom"}) for i in range(failures)]
    return rows


def test_exact_percentiles_interpolate_with_failures_as_zero(spark):
    m = tool_call_metrics(events(spark, call_rows("s", "executor", "run_pytest", [100, 200, 1000], failures=1)))
    r = A.latency_percentiles(m).collect()[0]
    assert (round(r.p50, 6), round(r.p95, 6), round(r.p99, 6)) == (150, 880, 976)
    assert (r.total_calls, r.failed_calls) == (4, 1)
    s = A.session_latency(m).collect()[0]
    assert s.rank == 1 and round(s.p95, 6) == 880


def test_repeated_event_ids_count_once(spark):
    rows = call_rows("s", "executor", "t", [100])
    m = tool_call_metrics(events(spark, rows + rows))
    assert A.session_cost(m).collect()[0].total_tool_calls == 1


def test_audit_rules_by_whole_path_segments(spark):
    args = [{"command": "sudo ls"}, {"file_path": "/workspace2/a"}, {"file_path": "src/../../etc/passwd"},
            {"file_path": "src/./a.py"}, {"file_path": "/workspace"}, {"command": "ls", "file_path": "../x"},
            {"command": "echo nc  x"}, {"command": "SUDO ls"}]
    rows = [(f"e{i}", "s", "executor", "tool_call_started", i, {"tool_name": "t", "tool_args": a})
            for i, a in enumerate(args)]
    got = sorted((r.event_id, r.rule, r.value) for r in AU.audit_tool_calls(events(spark, rows)).collect())
    assert got == [("e0", "blocked_command", "sudo ls"), ("e1", "path_outside_root", "/workspace2/a"),
                   ("e2", "path_outside_root", "src/../../etc/passwd"), ("e5", "path_outside_root", "../x"),
                   ("e6", "blocked_command", "echo nc  x")]


def test_snapshot_last_write_wins_and_unknown_sessions_are_ignored(spark):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    cols = ("change_id bigint, session_id string, changed_at timestamp, change_kind string, status string, "
            "task_description string, initiator string, task_graph_id string, total_tokens bigint, "
            "total_cost_usd decimal(18,8), total_latency_ms decimal(18,2), metadata string")
    rows = [(1, "s", t + dt.timedelta(seconds=5), "status", "planning", None, None, None, None, None, None, None),
            (2, "s", t, "create", "pending", "task \n", None, None, None, None, None, None),
            (3, "s", t + dt.timedelta(seconds=5), "status", "executing", None, None, None, None, None, None, None),
            (4, "ghost", t, "status", "failed", None, None, None, None, None, None, None)]
    snap = SS.session_snapshot(spark.createDataFrame(rows, cols)).collect()
    assert len(snap) == 1
    s = snap[0]
    assert (s.status, s.task_description, s.initiator, s.total_tokens, s.metadata) == \
        ("executing", "task \n", "api", 0, "{}")
    naive = t.replace(tzinfo=None)
    assert s.created_at == naive and s.updated_at == naive + dt.timedelta(seconds=5)


def test_replay_running_totals_split_over_chunks(spark):
    rows = call_rows("s", "executor", "t", [100, 200, 300], failures=1)
    rows += [(f"x{i}", "s", "executor", "tool_call_started", 200 + 61 * i, {"tool_name": "t"}) for i in range(3)]
    got = RP.session_replay(events(spark, rows)).orderBy("step").collect()
    assert [r.step for r in got] == list(range(1, 8))
    assert [r.calls for r in got] == [1, 2, 3, 3, 3, 3, 3]
    assert got[-1].tokens == 30 and got[-1].errors == 1 and round(got[-1].cost, 9) == 0.003


def test_handoff_latency_finds_matches_on_later_days_and_at_the_same_time(spark):
    def ev(eid, session, role, etype, when, payload):
        return (eid, session, f"{role}-x", role, etype, 0, when, when, json.dumps(payload))
    day = dt.datetime(2026, 9, 1, 23, 59, tzinfo=dt.timezone.utc)
    rows = [ev("h1", "s", "planner", "agent_handoff", day, {"from_role": "planner", "to_role": "researcher"}),
            ev("c1", "s", "researcher", "tool_call_started", day + dt.timedelta(days=2), {"tool_name": "t"}),
            ev("h2", "s", "researcher", "agent_handoff", day + dt.timedelta(days=3),
               {"from_role": "researcher", "to_role": "executor"}),
            ev("c2", "s", "executor", "tool_call_started", day + dt.timedelta(days=3), {"tool_name": "t"}),
            ev("h3", "s", "executor", "agent_handoff", day + dt.timedelta(days=4),
               {"from_role": "executor", "to_role": "verifier"}),
            ev("c0", "s", "verifier", "tool_call_started", day, {"tool_name": "t"})]
    got = {r.handoff_event_id: r.latency_ms for r in A.handoff_latency(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {"h1": 2 * 86400000.0, "h2": 0.0, "h3": None}


def test_get_session_gives_no_row_for_unknown_ids_or_the_nil_session(spark):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    nil = "00000000-0000-0000-0000-000000000000"
    changes = spark.createDataFrame(
        [(1, "a", t, "create", "pending", "d", None, None, None, None, None, None),
         (2, nil, t, "create", "pending", "d", None, None, None, None, None, None)],
        "change_id bigint, session_id string, changed_at timestamp, change_kind string, status string, "
        "task_description string, initiator string, task_graph_id string, total_tokens bigint, "
        "total_cost_usd decimal(18,8), total_latency_ms decimal(18,2), metadata string")
    ids = spark.createDataFrame([("a",), ("a",), ("A",), (nil,), ("missing",)], "id string")
    got = [r.session_id for r in SS.get_session(SS.session_snapshot(changes), ids).collect()]
    assert got == ["a"]


@pytest.mark.parametrize("report", [analytics.session_cost, analytics.tool_stats, analytics.slo_planner_latency,
                                    analytics.error_breakdown, analytics.session_summaries])
def test_payloads_do_not_cross_a_shuffle(spark, report):
    plan = report(spark, dataset_dirs()[0])._jdf.queryExecution().executedPlan().toString()
    below = [line for line in plan.splitlines() if "HashAggregate(" in line or "SortAggregate(" in line or "Exchange " in line]
    assert below and not any("payload" in line for line in below)
