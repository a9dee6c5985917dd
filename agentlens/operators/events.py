"""The event log: de-duplication of redelivered events and the tool-call fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agentlens.functions.columns import arrival_first_key
from agentlens.schemas import CALL_OUTCOME_TYPES, EVENT_PAYLOAD_SCHEMA

EVENT_COLUMNS = ["event_id", "session_id", "agent_id", "agent_role", "event_type",
                 "sequence_number", "emitted_at", "server_received_at", "payload"]


def distinct_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the copy that arrived first (unknown arrival last).

    An aggregation on ``event_id`` with partial aggregation, so copies collapse on the map
    side before the shuffle; no group is larger than one event's copies. (The chosen copy is
    a struct, so Spark aggregates by sorting, which spills to disk instead of failing.)
    """
    cols = [c for c in (columns or EVENT_COLUMNS) if c != "event_id"]
    picked = events.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), arrival_first_key()).alias("_e"))
    return picked.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def with_payload(events: DataFrame, fields: list[str]) -> DataFrame:
    """Add the named payload fields as typed columns (the JSON is parsed once per row)."""
    wanted = [f for f in EVENT_PAYLOAD_SCHEMA.fields if f.name in fields]
    parsed = F.from_json("payload", StructType(wanted))
    out = events.withColumn("_p", parsed)
    for f in fields:
        out = out.withColumn(f"p_{f}", F.col(f"_p.{f}"))
    return out.drop("_p")


METRIC_COLUMNS = ["event_id", "session_id", "agent_id", "agent_role", "tool_name", "started_at",
                  "latency_ms", "prompt_tokens", "completion_tokens", "cost_usd", "status"]


def tool_call_metrics(events: DataFrame) -> DataFrame:
    """The tool-call fact table: one row per finished or failed call event.

    Finished calls are ``completed`` with their latency, completion tokens and cost (null
    as 0); failed calls are ``failed`` with latency, tokens and cost 0. Prompt tokens are
    always 0 and the start time is the event's emission time, as the stored metrics are
    defined. A call reported finished and later failed gives two rows.
    """
    outcome = events.filter(F.col("event_type").isin(CALL_OUTCOME_TYPES)).select(
        "event_id", "session_id", "agent_id", "agent_role", "event_type",
        "emitted_at", "server_received_at", "payload")
    # The few measures are taken out first, so that payloads do not cross the shuffle.
    return distinct_events(metric_rows(outcome, ["server_received_at"]), METRIC_COLUMNS)


def metric_rows(outcomes: DataFrame, also: list[str] | None = None) -> DataFrame:
    """The fact-table projection of finished and failed call events, row by row (so it applies to
    streams and to events that are not de-duplicated yet), with the columns ``also``."""
    p = with_payload(outcomes, ["tool_name", "latency_ms", "completion_tokens", "cost_usd"])
    finished = F.col("event_type") == "tool_call_finished"
    return p.select(
        "event_id", "session_id", "agent_id", "agent_role",
        F.col("p_tool_name").alias("tool_name"),
        F.col("emitted_at").alias("started_at"),
        F.when(finished, F.col("p_latency_ms")).otherwise(F.lit(0.0)).alias("latency_ms"),
        F.lit(0).cast("bigint").alias("prompt_tokens"),
        F.when(finished, F.coalesce(F.col("p_completion_tokens"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("completion_tokens"),
        F.when(finished, F.coalesce(F.col("p_cost_usd"), F.lit(0.0))).otherwise(F.lit(0.0))
        .alias("cost_usd"),
        F.when(finished, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        *(also or []),
    )
