"""Session traces and replays: every session's events in event order, numbered, with
running totals.

Event order is ``(sequence_number, emitted_at, event_id)``. A plain window partitioned by
session would put a whole session in one task, and a single session (such as the nil
session that anonymous hook reports share) can hold a large share of all events. So the
order is split into chunks - one session, one sequence number, one minute of emission
time - which are contiguous in event order and small. A small per-chunk table carries the
counts and sums of all earlier chunks of the session; each row adds its position inside
its chunk. The join to that table and the chunk window share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.columns import utc_minute
from agentlens.operators.events import distinct_events, with_payload

CHUNK = ["session_id", "sequence_number", "_minute"]


def _chunked_running(rows: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Add ``step`` and running sums of ``measures`` in event order within each session."""
    base = rows.withColumn("_minute", utc_minute("emitted_at"))
    for name, expr in measures.items():
        base = base.withColumn(f"_x_{name}", expr)
    sums = {name: F.sum(f"_x_{name}").alias(f"_c_{name}") for name in measures}
    per_chunk = base.groupBy(*CHUNK).agg(F.count(F.lit(1)).alias("_c_n"), *sums.values())
    before = Window.partitionBy("session_id").orderBy("sequence_number", "_minute") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        *CHUNK,
        F.coalesce(F.sum("_c_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_c_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in measures])
    joined = base.join(offsets, CHUNK)
    inside = Window.partitionBy(*CHUNK).orderBy("emitted_at", "event_id")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("step", (F.col("_o_n") + F.row_number().over(inside)).cast("bigint"))
    for name in measures:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_x_{name}").over(upto))
    return out


def session_trace(events: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each session's events (first-arriving copy) with payloads, numbered from 1 in event order."""
    ev = events
    if ids is not None:
        ev = ev.join(ids.select(F.col(ids.columns[0]).alias("session_id")).distinct(), "session_id", "left_semi")
    once = distinct_events(ev)
    traced = _chunked_running(once, {})
    return traced.select("session_id", "step", "event_id", "event_type", "agent_role", "emitted_at", "payload")


def session_replay(events: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trace with a display detail per event and running tokens, cost, finished calls and
    errors after each step. Only finished calls add tokens, cost and calls; only failed calls
    add errors. Values come from the event payloads."""
    ev = events
    if ids is not None:
        ev = ev.join(ids.select(F.col(ids.columns[0]).alias("session_id")).distinct(), "session_id", "left_semi")
    once = with_payload(distinct_events(ev), [
        "tool_name", "latency_ms", "completion_tokens", "cost_usd", "error_message",
        "total_tokens", "total_cost_usd", "total_latency_ms", "failure_reason", "from_role", "to_role"])
    finished = F.col("event_type") == "tool_call_finished"
    failed = F.col("event_type") == "tool_call_failed"
    measures = {
        "tokens": F.when(finished, F.coalesce("p_completion_tokens", F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
        "cost": F.when(finished, F.coalesce("p_cost_usd", F.lit(0.0))).otherwise(F.lit(0.0)),
        "calls": F.when(finished, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        "errors": F.when(failed, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
    }
    detail = (
        F.when(finished, F.format_string("%s %.0f ms $%.6f", F.col("p_tool_name"),
                                         F.coalesce("p_latency_ms", F.lit(0.0)),
                                         F.coalesce("p_cost_usd", F.lit(0.0))))
        .when(failed, F.concat_ws(": ", F.col("p_tool_name"),
                                  F.substring(F.coalesce("p_error_message", F.lit("")), 1, 40)))
        .when(F.col("event_type") == "tool_call_started", F.col("p_tool_name"))
        .when(F.col("event_type") == "agent_handoff", F.concat_ws(" -> ", "p_from_role", "p_to_role"))
        .when(F.col("event_type").isin("session_completed", "session_failed"),
              F.format_string("%d tokens $%.6f %.0f ms", F.coalesce("p_total_tokens", F.lit(0)),
                              F.coalesce("p_total_cost_usd", F.lit(0.0)),
                              F.coalesce("p_total_latency_ms", F.lit(0.0))))
        .otherwise(F.lit("")))
    replayed = _chunked_running(once.withColumn("detail", detail), measures)
    return replayed.select("session_id", "step", "event_id", "event_type", "detail",
                           F.col("tokens").cast("bigint").alias("tokens"), F.col("cost").cast("double").alias("cost"),
                           F.col("calls").cast("bigint").alias("calls"), F.col("errors").cast("bigint").alias("errors"))
