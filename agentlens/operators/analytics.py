"""Cost, latency and activity reports over the tool-call fact table and the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.columns import utc_day
from agentlens.functions.percentiles import exact_percentiles, value_counts
from agentlens.functions.ranking import top_k, with_global_rank
from agentlens.operators.events import distinct_events, with_payload

QUANTILES = [0.5, 0.95, 0.99]


def _failed() -> F.Column:
    return F.col("status") == "failed"


def session_cost(metrics: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per session: total cost, total tokens (prompt plus completion), calls and failed calls.

    With ``ids`` (a one-column frame of session ids), only those sessions are reported and a
    requested session without calls gives zeros.
    """
    agg = metrics.groupBy("session_id").agg(
        F.sum("cost_usd").alias("total_cost_usd"),
        F.sum(F.col("prompt_tokens") + F.col("completion_tokens")).cast("bigint").alias("total_tokens"),
        F.count(F.lit(1)).alias("total_tool_calls"),
        F.count_if(_failed()).alias("failed_tool_calls"),
    )
    if ids is None:
        return agg
    wanted = ids.select(F.col(ids.columns[0]).alias("session_id")).distinct()
    return wanted.join(agg, "session_id", "left").select(
        "session_id",
        F.coalesce("total_cost_usd", F.lit(0.0)).alias("total_cost_usd"),
        F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce("total_tool_calls", F.lit(0)).cast("bigint").alias("total_tool_calls"),
        F.coalesce("failed_tool_calls", F.lit(0)).cast("bigint").alias("failed_tool_calls"),
    )


def add_cost_partials(rollup: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Add per-session partial sums to a cost rollup (both in ``session_cost`` shape)."""
    parts = partials if rollup is None else rollup.unionByName(partials)
    return parts.groupBy("session_id").agg(
        F.sum("total_cost_usd").alias("total_cost_usd"),
        F.sum("total_tokens").cast("bigint").alias("total_tokens"),
        F.sum("total_tool_calls").cast("bigint").alias("total_tool_calls"),
        F.sum("failed_tool_calls").cast("bigint").alias("failed_tool_calls"),
    )


def _latency_measures() -> list:
    pct = F.percentile("latency_ms", F.array(*[F.lit(q) for q in QUANTILES]))
    return [pct.alias("_pct"),
            F.count(F.lit(1)).alias("total_calls"),
            F.count_if(_failed()).alias("failed_calls"),
            F.avg("cost_usd").alias("avg_cost_usd")]


def _measured(metrics: DataFrame, keys: list[str], fractions: dict[str, float]) -> DataFrame:
    """Exact latency percentiles, calls ``n``, failed calls and cost of groups that may hold any share of all calls."""
    sums = {"failed_calls": _failed().cast("bigint"), "cost_usd": F.col("cost_usd")}
    return exact_percentiles(value_counts(metrics, keys, "latency_ms", sums), keys, "latency_ms", fractions, tuple(sums))


def _expand_pct(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep,
                     F.col("_pct")[0].cast("double").alias("p50"),
                     F.col("_pct")[1].cast("double").alias("p95"),
                     F.col("_pct")[2].cast("double").alias("p99"),
                     "total_calls", "failed_calls", "avg_cost_usd")


def session_latency(metrics: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per session, tool and role: exact p50/p95/p99 latency, call counts and average cost,
    ranked slowest (highest p95) first."""
    m = metrics
    if ids is not None:
        m = m.join(ids.select(F.col(ids.columns[0]).alias("session_id")).distinct(), "session_id", "left_semi")
    keys = ["session_id", "tool_name", "agent_role"]
    groups = _expand_pct(m.groupBy(*keys).agg(*_latency_measures()), keys)
    ranked = with_global_rank(groups, [F.col("p95").desc(), *[F.col(k).asc() for k in keys]])
    return ranked.select("rank", *keys, "p50", "p95", "p99", "total_calls", "failed_calls", "avg_cost_usd")


def latency_percentiles(metrics: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per tool and role over all sessions and all time: p50/p95/p99, counts, average cost.

    ``exact=False`` uses ``percentile_approx``, a mergeable sketch that needs one pass and a fixed
    amount of memory per group.
    """
    keys = ["tool_name", "agent_role"]
    if exact:
        groups = _measured(metrics, keys, {"p50": 0.5, "p95": 0.95, "p99": 0.99})
        return groups.select(*keys, "p50", "p95", "p99", F.col("n").alias("total_calls"), "failed_calls",
                             (F.col("cost_usd") / F.col("n")).alias("avg_cost_usd"))
    pct = F.percentile_approx("latency_ms", F.array(*[F.lit(q) for q in QUANTILES]), accuracy)
    return _expand_pct(metrics.groupBy(*keys).agg(pct.alias("_pct"), *_latency_measures()[1:]), keys)


def in_window(ts: str, as_of: dt.datetime, hours: int) -> F.Column:
    """``as_of - hours <= ts <= as_of``: a trailing window closed at both ends."""
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    start = as_of - dt.timedelta(hours=hours)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) <= F.lit(as_of))


def events_in_window(events: DataFrame, as_of: dt.datetime, hours: int, ts: str = "emitted_at") -> DataFrame:
    """Events emitted in the trailing window. All copies of an event share its emission time,
    so filtering before de-duplication keeps the reports exact while the predicate reaches
    the Parquet scan; on a log partitioned by ``month`` the months outside the window are
    pruned as well."""
    out = events.filter(in_window(ts, as_of, hours))
    if "month" in events.columns:
        start = as_of - dt.timedelta(hours=hours)
        months = sorted({f"{d:%Y%m}" for d in (start, as_of)} |
                        {f"{start + dt.timedelta(days=k):%Y%m}" for k in range(0, hours // 24 + 1)})
        out = out.filter(F.col("month").isin(months))
    return out


def tool_stats(metrics: DataFrame, as_of: dt.datetime, hours: int = 24, limit: int = 50) -> DataFrame:
    """Which tools are slow or failing: per tool and role in the trailing window, exact
    p50/p95, calls, failures and error rate in percent; the ``limit`` busiest."""
    keys = ["tool_name", "agent_role"]
    recent = metrics.filter(in_window("started_at", as_of, hours))
    g = _measured(recent, keys, {"p50": 0.5, "p95": 0.95}).withColumnRenamed("n", "total_calls").withColumn(
        "error_rate_pct", F.round(F.col("failed_calls").cast("decimal(38,6)") * 100 / F.col("total_calls"), 2).cast("double"))
    ranked = top_k(g, [F.col("total_calls").desc(), F.col("tool_name").asc(), F.col("agent_role").asc()], limit)
    return ranked.select("rank", *keys, "p50", "p95", "total_calls", "failed_calls", "error_rate_pct")


def daily_tool_trend(metrics: DataFrame) -> DataFrame:
    """Per UTC day, tool and role: calls, failures, exact p95 latency and cost."""
    keys = ["day", "tool_name", "agent_role"]
    groups = _measured(metrics.withColumn("day", utc_day("started_at")), keys, {"p95": 0.95})
    return groups.select(*keys, F.col("n").alias("calls"), "failed_calls", "p95", "cost_usd")


def error_breakdown(events: DataFrame) -> DataFrame:
    """Failure counts per tool and error type, with sessions affected and first/last time."""
    failed = events.filter(F.col("event_type") == "tool_call_failed").select(
        "event_id", "session_id", "emitted_at", "server_received_at", "payload")
    once = distinct_events(with_payload(failed, ["tool_name", "error_type"]),
                           ["session_id", "emitted_at", "p_tool_name", "p_error_type"])
    return once.groupBy(F.col("p_tool_name").alias("tool_name"), F.col("p_error_type").alias("error_type")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("emitted_at").alias("first_seen"),
        F.max("emitted_at").alias("last_seen"))


def recent_sessions(events: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` sessions that started last, with first/last event time, terminal event
    counts (counts, not flags) and event totals."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    once = distinct_events(events.select("event_id", "session_id", "event_type", "emitted_at",
                                         "server_received_at"),
                           ["session_id", "event_type", "emitted_at"])
    per = once.groupBy("session_id").agg(
        F.min("emitted_at").alias("started_at"),
        F.max("emitted_at").alias("ended_at"),
        F.count_if(F.col("event_type") == "session_completed").alias("completed"),
        F.count_if(F.col("event_type") == "session_failed").alias("failed"),
        F.count(F.lit(1)).alias("total_events"))
    ranked = top_k(per, [F.col("started_at").desc(), F.col("session_id").asc()], limit)
    return ranked.select("rank", "session_id", "started_at", "ended_at", "completed", "failed", "total_events")


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Event ids stored more than once: copies, arrival spread and whether copies are identical."""
    whole = F.struct(*[c for c in events.columns if c != "event_id"])
    g = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("session_id").alias("session_id"),
        F.min("server_received_at").alias("first_received"),
        F.max("server_received_at").alias("last_received"),
        F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    # All copies are equal exactly when the smallest and largest row are equal.
    return g.filter(F.col("copies") > 1).select(
        "event_id", "session_id", "copies", "first_received", "last_received",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def daily_active_sessions_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and approximately distinct sessions per UTC day (HyperLogLog++, ``rsd``
    relative standard deviation, fixed memory per day)."""
    return events.groupBy(utc_day("emitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("session_id", rsd).alias("sessions"))



def session_role_costs(metrics: DataFrame) -> DataFrame:
    """Per session and role: calls, failures, tokens and cost, with the role's share of the
    session's cost (0 when the session cost nothing). The share is a window over the already
    aggregated rows, so a session contributes at most one row per role to it."""
    per = metrics.groupBy("session_id", "agent_role").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(_failed()).alias("failed_calls"),
        F.sum(F.col("prompt_tokens") + F.col("completion_tokens")).cast("bigint").alias("tokens"),
        F.sum("cost_usd").alias("cost_usd"))
    total = F.sum("cost_usd").over(Window.partitionBy("session_id"))
    return per.withColumn("cost_share", F.when(total > 0, F.col("cost_usd") / total).otherwise(F.lit(0.0)))


def session_summaries(events: DataFrame) -> DataFrame:
    """One row per session: first and last event time, duration, event counts by kind, tokens
    and cost of finished calls, and the outcome (type of the last terminal event in event
    order, or ``running`` without one). One aggregation with partial aggregation per session."""
    cols = ["session_id", "event_type", "sequence_number", "emitted_at", "server_received_at", "payload"]
    once = distinct_events(with_payload(events.select("event_id", *cols), ["completion_tokens", "cost_usd"]),
                           cols[:4] + ["p_completion_tokens", "p_cost_usd"])
    t = F.col("event_type")
    fin = t == "tool_call_finished"
    terminal = t.isin("session_completed", "session_failed")
    g = once.groupBy("session_id").agg(
        F.min("emitted_at").alias("first_event_at"),
        F.max("emitted_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "tool_call_started").alias("calls_started"),
        F.count_if(fin).alias("calls_finished"),
        F.count_if(t == "tool_call_failed").alias("calls_failed"),
        F.count_if(t == "agent_retry").alias("retries"),
        F.count_if(t == "agent_handoff").alias("handoffs"),
        F.sum(F.when(fin, F.coalesce("p_completion_tokens", F.lit(0))).otherwise(F.lit(0))).cast("bigint")
        .alias("completion_tokens"),
        F.sum(F.when(fin, F.coalesce("p_cost_usd", F.lit(0.0))).otherwise(F.lit(0.0))).alias("cost_usd"),
        F.max_by("event_type", F.when(terminal, F.struct("sequence_number", "emitted_at", "event_id")))
        .alias("_last_terminal"))
    return g.select(
        "session_id", "first_event_at", "last_event_at",
        ((F.unix_micros("last_event_at") - F.unix_micros("first_event_at")) / 1000.0).alias("duration_ms"),
        "events", "calls_started", "calls_finished", "calls_failed", "retries", "handoffs",
        "completion_tokens", "cost_usd",
        F.coalesce(F.regexp_replace("_last_terminal", "^session_", ""), F.lit("running")).alias("outcome"))


def handoff_latency(events: DataFrame) -> DataFrame:
    """Per handoff event: how long the receiving role took to make its first tool call in the
    session after the handoff (null when it made none). A forward as-of lookup, split by day
    so that a session with very many events is not one task."""
    from agentlens.functions.asof import next_at_or_after
    cols = ["session_id", "agent_role", "event_type", "emitted_at"]
    wanted = events.filter(F.col("event_type").isin("agent_handoff", "tool_call_started")) \
        .select("event_id", *cols, "server_received_at", F.when(F.col("event_type") == "agent_handoff", F.col("payload")).alias("payload"))
    once = distinct_events(with_payload(wanted, ["from_role", "to_role"]), [*cols, "p_from_role", "p_to_role"])
    handoffs = once.filter(F.col("event_type") == "agent_handoff").select(
        "event_id", "session_id", F.col("p_from_role").alias("from_role"), F.col("p_to_role").alias("to_role"),
        F.col("emitted_at").alias("handoff_at"))
    calls = once.filter(F.col("event_type") == "tool_call_started").select(
        "session_id", F.col("agent_role").alias("to_role"), F.col("emitted_at").alias("call_at"))
    matched = next_at_or_after(handoffs, calls, ["session_id", "to_role"], "handoff_at", "call_at",
                               "event_id", "next_call_at")
    return matched.select(
        "session_id", F.col("event_id").alias("handoff_event_id"), "from_role", "to_role", "handoff_at",
        "next_call_at",
        ((F.unix_micros("next_call_at") - F.unix_micros("handoff_at")) / 1000.0).alias("latency_ms"))
