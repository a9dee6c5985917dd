"""How failed tool calls were retried, over chains of retries of any length.

A call retries at most one other, so the retries of all calls form trees. Their sizes are found by doubling: knowing what lies
less than 1, 2, 4, ... links below every call, a call adds what its retries at exactly that distance know. A chain of a million
retries takes 20 passes, each over one row per linked call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.operators.events import with_payload
from agentlens.session import checkpoint_root

CALL = ["session_id", "tool_name", "tool_call_id"]


def call_outcomes(events: DataFrame) -> DataFrame:
    """One row per call: ``session_id, tool_name, tool_call_id`` and ``outcome``, the type of its last finished or failed event."""
    kinds = ["tool_call_started", "tool_call_finished", "tool_call_failed"]
    rows = with_payload(events.where(F.col("event_type").isin(kinds)).select(
        "session_id", "event_type", "sequence_number", "emitted_at", "event_id", "payload"), CALL[1:])
    ended = F.when(F.col("event_type") != kinds[0], F.struct("sequence_number", "emitted_at", "event_id"))
    return (rows.groupBy("session_id", F.col("p_tool_name").alias("tool_name"), F.col("p_tool_call_id").alias("tool_call_id"))
            .agg(F.max_by("event_type", ended).alias("outcome")))


def linked_calls(calls: DataFrame, retries: DataFrame) -> DataFrame:
    """``node, up``: calls and the one that each retries, both of one session and tool. ``calls`` has a number ``node`` for each."""
    links = retries.where(F.col("tool_call_id") != F.col("retry_of")).select("tool_call_id", "retry_of").distinct()
    retried = calls.select("session_id", "tool_name", F.col("tool_call_id").alias("retry_of"), F.col("node").alias("up"))
    return (calls.join(links, "tool_call_id").select("node", "session_id", "tool_name", "retry_of")
            .join(retried, ["session_id", "tool_name", "retry_of"]).groupBy("node").agg(F.min("up").alias("up")))


def below(links: DataFrame, succeeded: DataFrame) -> DataFrame:
    """``node, retries, nearest`` for each call that occurs in ``links``: how many calls lead to it, and the fewest links from one
    that ``succeeded``. Calls that retry each other in a circle all have the others as retries."""
    checkpoint_root(links.sparkSession)
    nodes = links.select("node").union(links.select("up")).distinct().join(links, "node", "left")
    # size: calls less than ``step`` links below, itself included; first: the lowest number up to ``step`` links above.
    state = (nodes.join(succeeded.select("node", F.lit(0).cast("bigint").alias("nearest")), "node", "left")
             .select("node", "up", F.lit(1).cast("bigint").alias("size"), "nearest", F.col("node").alias("first")).checkpoint())
    step, before, going = 1, None, state.where(F.col("up").isNotNull()).count()
    # When no chain has ended between two passes, only calls above which there is a circle are left. No way through them is longer than their number.
    while going and not (going == before and step > going):
        lower = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(
            F.sum("size").alias("more"), (F.min("nearest") + step).alias("other"))
        upper = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("first").alias("far"))
        state = (state.join(lower, "node", "left").join(upper, "up", "left")
                 .select("node", F.col("next").alias("up"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                         F.least("nearest", "other").alias("nearest"), F.least("first", "far").alias("first")).checkpoint())
        step, before, going = 2 * step, going, state.where(F.col("up").isNotNull()).count()
    if going:
        # Above these calls there is a circle, and ``up`` is on it. All that leads to a circle leads to each call on it.
        circles = state.where(F.col("up").isNotNull()).select(F.col("up").alias("on")).distinct()
        named = state.join(circles, F.col("node") == F.col("on")).select(F.col("on"), F.col("first").alias("circle"))
        sizes = (state.join(named, F.col("up") == F.col("on")).groupBy("circle").agg(F.count("*").alias("whole")))
        state = state.join(named.join(sizes, "circle").select(F.col("on").alias("node"), "whole"), "node", "left") \
            .withColumn("size", F.coalesce("whole", "size"))
    return state.select("node", (F.col("size") - 1).alias("retries"), "nearest")


def retry_chains(events: DataFrame, retries: DataFrame) -> DataFrame:
    """One row per failed call: how many retries it had, directly or of a retry, and the fewest until one succeeded (null if none did).

    ``retries`` links a call to the earlier one that it retries; links to other sessions, other tools or unknown calls don't count."""
    checkpoint_root(events.sparkSession)
    calls = call_outcomes(events).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = below(linked_calls(calls, retries), calls.where(F.col("outcome") == "tool_call_finished"))
    return calls.where(F.col("outcome") == "tool_call_failed").join(found, "node", "left").select(
        *CALL, F.coalesce("retries", F.lit(0)).alias("retries"), F.col("nearest").alias("retries_to_success"),
        F.col("nearest").isNotNull().alias("recovered"))
