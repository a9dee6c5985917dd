"""Audit of logged tool calls against the tool rules: blocked shell commands, and file
paths that resolve outside the workspace root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.operators.events import distinct_events

# Command fragments the shell tool refuses (matched as exact-case substrings).
BLOCKED_COMMAND_PARTS = ["rm -rf", "sudo", "curl", "wget", "nc ", "netcat"]


def normalize_path(path: F.Column) -> F.Column:
    """Absolute path with ``.`` and ``..`` segments applied (``..`` at the top stays at the top)."""
    parts = F.split(path, "/")
    stack = F.aggregate(
        parts, F.array().cast("array<string>"),
        lambda acc, s: F.when((s == "") | (s == "."), acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))))
    return F.concat(F.lit("/"), F.array_join(stack, "/"))


def outside_root(path: F.Column, root: str) -> F.Column:
    """True when ``path`` (relative paths resolved against ``root``) is neither ``root`` nor
    below it by whole path segments."""
    absolute = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit(root.rstrip("/") + "/"), path))
    norm = normalize_path(absolute)
    base = normalize_path(F.lit(root))
    inside = (norm == base) | norm.startswith(F.concat(base, F.lit("/"))) | (base == "/")
    return ~inside


def audit_tool_calls(events: DataFrame, root: str = "/workspace") -> DataFrame:
    """One row per started call and broken rule, with the offending command or path."""
    args = F.try_variant_get(F.try_parse_json("payload"), "$.tool_args", "variant")
    # The checked arguments are taken out first, so that payloads do not cross the shuffle.
    started = events.filter(F.col("event_type") == "tool_call_started").select(
        "event_id", "session_id", "server_received_at",
        F.get_json_object("payload", "$.tool_name").alias("tool_name"),
        F.try_variant_get(args, "$.command", "string").alias("command"),
        F.try_variant_get(args, "$.file_path", "string").alias("file_path"))
    calls = distinct_events(started, ["session_id", "tool_name", "command", "file_path"])
    blocked = F.exists(F.array(*[F.lit(p) for p in BLOCKED_COMMAND_PARTS]), lambda p: F.col("command").contains(p))
    findings = F.array_compact(F.array(
        F.when(F.coalesce(blocked, F.lit(False)),
               F.struct(F.lit("blocked_command").alias("rule"), F.col("command").alias("value"))),
        F.when(F.col("file_path").isNotNull() & outside_root(F.col("file_path"), root),
               F.struct(F.lit("path_outside_root").alias("rule"), F.col("file_path").alias("value")))))
    return calls.select("event_id", "session_id", "tool_name", F.inline(findings))
