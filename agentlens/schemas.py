"""Table schemas and the value sets of the telemetry data model.

Every reader passes one of these schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Agent roles, in the order work is handed from one to the next.
ROLES = ["planner", "researcher", "executor", "verifier"]

# The eight event types of the event log.
EVENT_TYPES = [
    "session_started",
    "tool_call_started",
    "tool_call_finished",
    "tool_call_failed",
    "agent_retry",
    "agent_handoff",
    "session_completed",
    "session_failed",
]

TERMINAL_EVENT_TYPES = ["session_completed", "session_failed"]
CALL_OUTCOME_TYPES = ["tool_call_finished", "tool_call_failed"]

# Session id used by hook reports that carry none.
NIL_SESSION = "00000000-0000-0000-0000-000000000000"

# Lower- or upper-case hyphenated UUID text.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

TABLE_SCHEMAS: dict[str, str] = {
    "agent_events": (
        "event_id string, session_id string, agent_id string, agent_role string, "
        "event_type string, sequence_number bigint, emitted_at timestamp, "
        "server_received_at timestamp, payload string"
    ),
    "event_records": "origin string, position bigint, received_at timestamp, body string",
    "message_log": (
        "stream string, message_id string, schema_version string, payload_type string, "
        "payload string, trace_id string, produced_at string"
    ),
    "agent_runs": (
        "run_id string, session_id string, task_id string, agent_role string, model string, "
        "started_at timestamp, error string"
    ),
    "transcript_lines": "run_id string, line_no bigint, ts timestamp, line string",
    "hook_records": (
        "hook string, session_id string, agent_id string, agent_role string, tool_name string, "
        "tool_args string, tool_call_id string, tool_status string, latency_ms string, "
        "tool_error string, session_status string, total_tokens string, total_cost_usd string, "
        "total_latency_ms string, failure_reason string, ts timestamp"
    ),
    "session_changes": (
        "change_id bigint, session_id string, changed_at timestamp, change_kind string, "
        "status string, task_description string, initiator string, task_graph_id string, "
        "total_tokens bigint, total_cost_usd decimal(18,8), total_latency_ms decimal(18,2), "
        "metadata string"
    ),
    "task_graph_writes": (
        "graph_id string, session_id string, written_at timestamp, status string, "
        "nodes string, adjacency string"
    ),
    "session_pairs": (
        "pair_id bigint, baseline_session_id string, target_session_id string, "
        "threshold_pct double, requested_at timestamp"
    ),
    "call_retries": "tool_call_id string, retry_of string, reported_at timestamp",
    "task_attempts": (
        "graph_id string, task_id string, agent_role string, started_at timestamp, "
        "ended_at timestamp, status string"
    ),
    "model_prices": (
        "model string, input_usd_per_mtok decimal(9,3), output_usd_per_mtok decimal(9,3)"
    ),
}

# The type-specific fields an event may carry in its JSON payload. Object-valued fields
# (tool_args) are read back as their JSON text.
EVENT_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("task_description", T.StringType()),
    T.StructField("task_graph_id", T.StringType()),
    T.StructField("initiator", T.StringType()),
    T.StructField("tool_name", T.StringType()),
    T.StructField("tool_call_id", T.StringType()),
    T.StructField("tool_args", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("output_summary", T.StringType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("cost_usd", T.DoubleType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("retry_number", T.LongType()),
    T.StructField("max_retries", T.LongType()),
    T.StructField("from_role", T.StringType()),
    T.StructField("to_role", T.StringType()),
    T.StructField("artifact_ref", T.StringType()),
    T.StructField("total_tokens", T.LongType()),
    T.StructField("total_cost_usd", T.DoubleType()),
    T.StructField("total_latency_ms", T.DoubleType()),
    T.StructField("failure_reason", T.StringType()),
])

# A task node inside a stored task graph's ``nodes`` JSON array.
TASK_NODE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("agent_role", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("dependencies", T.ArrayType(T.StringType())),
    T.StructField("inputs", T.StringType()),
    T.StructField("outputs", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("assigned_agent_id", T.StringType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("max_retries", T.LongType()),
]))

# Task dispatch and task result messages.
DISPATCH_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("agent_role", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("inputs", T.StringType()),
    T.StructField("retry_count", T.LongType()),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("outputs", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("total_tokens", T.LongType()),
    T.StructField("cost_usd", T.DoubleType()),
    T.StructField("latency_ms", T.DoubleType()),
])

# Fallback prices, USD per million tokens, for models missing from the price list.
DEFAULT_INPUT_USD_PER_MTOK = "1.25"
DEFAULT_OUTPUT_USD_PER_MTOK = "10.0"
