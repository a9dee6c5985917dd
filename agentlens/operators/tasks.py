"""Task dispatch and result matching, and the terminal event of finished sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.columns import elapsed_ms
from agentlens.operators.graphs import graph_status


def match_task_results(dispatches: DataFrame, results: DataFrame, timeout_s: int = 300) -> DataFrame:
    """Per dispatch: the earliest result of the same session and task at or after it, before
    the task's next dispatch and within the timeout; otherwise ``timed_out``.

    An interval join on (session, task) with a time range; each dispatch keeps its earliest
    match with ``min_by``. Messages without a production time are left out.
    """
    key = ["session_id", "task_id"]
    d = dispatches.filter(F.col("produced_at").isNotNull())
    nxt = Window.partitionBy(*key).orderBy("produced_at", "message_id")
    d = d.select(*key, F.col("message_id").alias("dispatch_message_id"), "retry_count",
                 F.col("produced_at").alias("d_at"), F.lead("produced_at").over(nxt).alias("next_at"))
    r = results.filter(F.col("produced_at").isNotNull()).select(
        *key, F.col("message_id").alias("r_id"), F.col("produced_at").alias("r_at"), "status")
    cond = ((d.session_id == r.session_id) & (d.task_id == r.task_id) & (r.r_at >= d.d_at)
            & (r.r_at <= d.d_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(timeout_s)))
            & (d.next_at.isNull() | (r.r_at < d.next_at)))
    matched = d.join(r, cond, "left").groupBy(
        "dispatch_message_id", d.session_id, d.task_id, "retry_count").agg(
        F.min_by(F.struct("r_id", "status"), F.struct("r_at", "r_id")).alias("_m"))
    return matched.select(
        "dispatch_message_id", "session_id", "task_id", F.col("retry_count").cast("bigint").alias("retry_count"),
        F.col("_m.r_id").alias("result_message_id"),
        F.coalesce(F.col("_m.status"), F.lit("timed_out")).alias("outcome"))


def session_totals(graphs: DataFrame, dispatches: DataFrame, results: DataFrame) -> DataFrame:
    """The terminal event of each finished session: ``session_completed`` when all its
    graphs are complete, with tokens and cost summed over completed results and wall time
    from its first dispatch to its last result; ``session_failed`` when any task failed."""
    status = graph_status(graphs).groupBy("session_id").agg(
        F.bool_and("is_complete").alias("complete"), F.bool_or("has_failure").alias("failure"))
    finished = status.filter(F.col("complete") | F.col("failure"))
    res = results.groupBy("session_id").agg(
        F.sum(F.when(F.col("status") == "completed", F.col("total_tokens"))).alias("tokens"),
        F.sum(F.when(F.col("status") == "completed", F.col("cost_usd"))).alias("cost"),
        F.max("produced_at").alias("last_result"))
    first_dispatch = dispatches.groupBy("session_id").agg(F.min("produced_at").alias("first_dispatch"))
    j = finished.join(res, "session_id", "left").join(first_dispatch, "session_id", "left")
    latency = F.coalesce(elapsed_ms("first_dispatch", "last_result"), F.lit(0.0))
    done = F.col("complete")
    return j.select(
        "session_id",
        F.when(done, F.lit("session_completed")).otherwise(F.lit("session_failed")).alias("event_type"),
        F.when(done, F.coalesce("tokens", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("total_tokens"),
        F.when(done, F.coalesce("cost", F.lit(0.0))).otherwise(F.lit(0.0)).cast("double").alias("total_cost_usd"),
        F.when(done, latency).otherwise(F.lit(0.0)).alias("total_latency_ms"),
        F.when(done, F.lit(None).cast("string")).otherwise(F.lit("terminal task failure")).alias("failure_reason"))
