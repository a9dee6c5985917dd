"""Role outputs: each run's final response parsed as its role's JSON document, and the task
results, verifier feedback and handoffs derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.columns import is_json_object, json_array_size, json_field, strip_ws, with_strict_json

FENCE = "```"

# Next role in the hand-off chain and the artifact each role passes on.
NEXT_ROLE = {"planner": "researcher", "researcher": "executor", "executor": "verifier"}
ARTIFACT_TYPE = {"planner": "task_graph", "researcher": "evidence_bundle", "executor": "patch_set"}

# Message of the issue a verifier fallback reports.
VERIFIER_FALLBACK_MESSAGE = "Verifier returned non-JSON output"


def unfenced(text: F.Column) -> F.Column:
    """Strip white space; if the text opens with a code fence, drop its first line, and its
    last line when that is exactly a fence."""
    t = strip_ws(text)
    lines = F.split(t, "\n")
    n = F.size(lines)
    last_fence = F.element_at(lines, -1) == F.lit(FENCE)
    keep = F.when(last_fence, F.greatest(n - 2, F.lit(0))).otherwise(n - 1)
    return F.when(t.startswith(FENCE), F.array_join(F.slice(lines, 2, keep), "\n")).otherwise(t)


def _empty(type_: str = "array<string>") -> F.Column:
    return F.array().cast(type_)


def fallback_output(role: F.Column, text: F.Column) -> F.Column:
    """The JSON object a role reports when its output is not JSON."""
    planner = F.to_json(F.struct(text.alias("raw_output"),
                                 F.struct(_empty().alias("nodes")).alias("task_graph")))
    researcher = F.to_json(F.struct(text.alias("raw_output"), _empty().alias("findings"),
                                    text.alias("context_for_executor")))
    executor = F.to_json(F.struct(text.alias("raw_output"), _empty().alias("patches"),
                                  _empty().alias("commands_to_run")))
    verifier = F.to_json(F.struct(
        text.alias("raw_output"), F.lit("fail").alias("verdict"),
        F.array(F.struct(F.lit("error").alias("severity"),
                         F.lit(VERIFIER_FALLBACK_MESSAGE).alias("message"))).alias("issues"),
        F.struct(F.lit(0).alias("passed"), F.lit(0).alias("failed"), F.lit(1).alias("errors")).alias("test_results")))
    return (F.when(role == "planner", planner).when(role == "researcher", researcher)
            .when(role == "executor", executor).when(role == "verifier", verifier)
            .otherwise(F.to_json(F.struct(text.alias("raw_output")))))


def _with_outputs(summaries: DataFrame) -> DataFrame:
    """Run summaries with the parsed output; its columns are null for runs without a final response."""
    final = F.when(F.col("has_final"), unfenced(F.col("final_content")))
    s = with_strict_json(summaries.withColumn("_text", final), "_text", "_v")
    return s.select(
        "run_id", "session_id", "task_id", "agent_role", "final_ts", "error", "has_final",
        F.when(F.col("has_final"), F.col("_v").isNotNull()).alias("parse_ok"),
        F.when(F.col("has_final"), is_json_object(F.col("_v"))).alias("is_object"),
        F.when(F.col("_v").isNotNull(), F.to_json("_v"))
        .when(F.col("has_final"), fallback_output(F.col("agent_role"), F.col("_text"))).alias("output"))


def parse_role_outputs(summaries: DataFrame) -> DataFrame:
    """Per run with a final response: whether it is exactly one JSON value (``parse_ok``),
    whether that is an object, and the output: the value, or the role's fallback."""
    return _with_outputs(summaries.filter("has_final")).drop("error", "has_final")


def task_results(summaries: DataFrame) -> DataFrame:
    """One result per run: failed when the run raised or timed out, or its output is JSON but
    not an object; otherwise completed (fallback output and a failing verdict included)."""
    non_object = F.coalesce(F.col("parse_ok") & ~F.col("is_object"), F.lit(False))
    return _with_outputs(summaries).select(
        "run_id", "session_id", "task_id", "agent_role",
        F.concat_ws("-", "agent_role", F.substring("session_id", 1, 8)).alias("agent_id"),
        F.when(F.col("error").isNotNull() | non_object, F.lit("failed")).otherwise(F.lit("completed")).alias("status"),
        "error", "output")


def verifier_feedback(outputs: DataFrame) -> DataFrame:
    """Per verifier run with an object output: verdict (default fail), issue count, test
    counts and retry recommendation."""
    v = outputs.filter((F.col("agent_role") == "verifier") & (~F.col("parse_ok") | F.col("is_object")))
    doc = F.parse_json("output")
    return v.select(
        "run_id", "session_id", "final_ts",
        F.coalesce(json_field(doc, "verdict"), F.lit("fail")).alias("verdict"),
        F.coalesce(json_array_size(doc, "issues"), F.lit(0)).cast("bigint").alias("issue_count"),
        json_field(doc, "test_results.passed", "bigint").alias("tests_passed"),
        json_field(doc, "test_results.failed", "bigint").alias("tests_failed"),
        json_field(doc, "test_results.errors", "bigint").alias("tests_errors"),
        json_field(doc, "retry_recommendation").alias("retry_recommendation"))


def handoffs(results: DataFrame) -> DataFrame:
    """The handoff each planner, researcher and executor result makes to the next role (failed
    results included), with the artifact type and, for executors, patch and command counts."""
    roles = list(NEXT_ROLE)
    r = results.filter(F.col("agent_role").isin(roles))
    next_role = F.create_map(*[F.lit(x) for kv in NEXT_ROLE.items() for x in kv])
    artifact = F.create_map(*[F.lit(x) for kv in ARTIFACT_TYPE.items() for x in kv])
    doc = F.try_parse_json("output")
    executor = F.col("agent_role") == "executor"
    return r.select(
        "run_id", "session_id", F.col("agent_role").alias("from_role"),
        next_role[F.col("agent_role")].alias("to_role"),
        F.col("task_id").alias("artifact_ref"),
        artifact[F.col("agent_role")].alias("artifact_type"),
        "status",
        F.when(executor, F.coalesce(json_array_size(doc, "patches"), F.lit(0))).cast("bigint").alias("patch_count"),
        F.when(executor, F.coalesce(json_array_size(doc, "commands_to_run"), F.lit(0))).cast("bigint")
        .alias("command_count"))
