"""Record reading, validation, the ingest report, batch ingestion and the hook mapping."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from tests import bruteforce as BF
from tests.conftest import dataset_dirs

ROOTS = dataset_dirs()[1:]
UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
ROLES = {"planner", "researcher", "executor", "verifier"}
TYPES = {"session_started", "tool_call_started", "tool_call_finished", "tool_call_failed", "agent_retry",
         "agent_handoff", "session_completed", "session_failed"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?([zZ]|[+-]\d{2}(:?\d{2})?)?$")


def _is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
        isinstance(v, str) and re.fullmatch(r"\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*", v) is not None)


def _whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)) and float(v).is_integer():
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def py_valid(text: str) -> bool:
    """The event schema as plain Python."""
    try:
        e = BF.strict_loads(text)
    except (ValueError, TypeError):
        return False
    if not isinstance(e, dict):
        return False

    def s(k):
        return isinstance(e.get(k), str)

    def uuid(k):
        return s(k) and UUID.match(e[k]) is not None

    checks = [e.get("event_type") in TYPES, e.get("agent_role") in ROLES, uuid("session_id"), s("agent_id"),
              "event_id" not in e or uuid("event_id"),
              "sequence_number" not in e or (_whole(e["sequence_number"]) is not None and _whole(e["sequence_number"]) >= 0),
              "emitted_at" not in e or (s("emitted_at") and ISO.match(e["emitted_at"]) is not None)]
    t = e.get("event_type")
    need = {"session_started": [("task_description", s)], "tool_call_started": [("tool_name", s)],
            "tool_call_finished": [("tool_call_id", uuid), ("tool_name", s), ("latency_ms", lambda k: _is_num(e.get(k)))],
            "tool_call_failed": [("tool_call_id", uuid), ("tool_name", s), ("error_type", s), ("error_message", s)],
            "agent_retry": [("reason", s), ("retry_number", lambda k: _whole(e.get(k)) is not None),
                            ("max_retries", lambda k: _whole(e.get(k)) is not None)],
            "agent_handoff": [("from_role", lambda k: e.get(k) in ROLES), ("to_role", lambda k: e.get(k) in ROLES)],
            "session_failed": [("failure_reason", s)]}.get(t, [])
    return all(checks) and all(f(k) for k, f in need)


def _records(spark, bodies, origin="inbox/a.ndjson"):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(origin, i, t + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)],
                                 "origin string, position bigint, received_at timestamp, body string")


# Made-up records for the test, covering the event schema's edge cases.
SID = "6f1c2a3b-0000-4000-8000-00000000000a"
GOOD = {"session_id": SID, "agent_id": "planner-6f1c2a3b", "agent_role": "planner", "event_type": "session_completed"}


def _with(**kw):
    return json.dumps({**GOOD, **kw})


def _hooks(spark, rows):
    cols = ["hook", "session_id", "agent_id", "agent_role", "tool_name", "tool_args", "tool_call_id", "tool_status",
            "latency_ms", "tool_error", "session_status", "total_tokens", "total_cost_usd", "total_latency_ms",
            "failure_reason"]
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    data = [tuple(r.get(c) for c in cols) + (t,) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols) + ", ts timestamp")


def test_a_json_text_is_exactly_one_value(spark):
    from agentlens.functions.columns import strict_json
    good = ['{"a":1}', "[1,2]", "3", 'null', '"x"']
    bad = ['{"a":1},"x":{}', '{"a":1} x', "1,2", "1]", '1,"end":1} x', '1,"x":2', "", "{", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = {r.text: r.ok for r in rows.select("text", strict_json("text").isNotNull().alias("ok")).collect()}
    assert got == {t: True for t in good} | {t: False for t in bad}
