"""Cost, latency, activity, SLO and regression reports over the stored event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from agentlens.operators import analytics as A
from agentlens.operators import regression as R
from agentlens.operators import replay as RP
from agentlens.operators import retries as RT
from agentlens.operators import slo as S
from agentlens.operators.events import tool_call_metrics as _tool_call_metrics
from agentlens.plans import params as P
from agentlens.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_events")


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return _tool_call_metrics(_events(spark, root))


def tool_call_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The tool-call fact table derived from the event log."""
    return _metrics(spark, root)


def session_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost, tokens and call counts per session."""
    return A.session_cost(_metrics(spark, root))


def session_latency(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles per session, tool and role, slowest first."""
    return A.session_latency(_metrics(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency percentiles per tool and role over all time."""
    return A.latency_percentiles(_metrics(spark, root))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per tool and role, for very large inputs."""
    return A.latency_percentiles(_metrics(spark, root), exact=False).drop("avg_cost_usd")


def tool_stats(spark: SparkSession, root: str, as_of: dt.datetime = P.REPORT_AS_OF,
               hours: int = P.TOOL_STATS_HOURS) -> DataFrame:
    """The busiest tools in the trailing window, with latency and error rate."""
    recent = A.events_in_window(_events(spark, root), as_of, hours)
    return A.tool_stats(_tool_call_metrics(recent), as_of, hours, P.TOOL_STATS_LIMIT)


def daily_tool_trend(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures, p95 latency and cost per day, tool and role."""
    return A.daily_tool_trend(_metrics(spark, root))


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failures per tool and error type."""
    return A.error_breakdown(_events(spark, root))


def recent_sessions(spark: SparkSession, root: str, limit: int = P.RECENT_SESSIONS_LIMIT) -> DataFrame:
    """The newest sessions with their event counts."""
    return A.recent_sessions(_events(spark, root), limit)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered event ids with copy counts and arrival spread."""
    return A.duplicate_deliveries(_events(spark, root))


def daily_active_sessions_approx(spark: SparkSession, root: str) -> DataFrame:
    """Events and approximately distinct sessions per day."""
    return A.daily_active_sessions_approx(_events(spark, root))


def session_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every session's events in event order, numbered by step."""
    return RP.session_trace(_events(spark, root))


def session_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every session's trace with running totals."""
    return RP.session_replay(_events(spark, root))


def _recent(spark: SparkSession, root: str, as_of: dt.datetime, hours: int) -> DataFrame:
    return A.events_in_window(_events(spark, root), as_of, hours)


def slo_planner_latency(spark: SparkSession, root: str, as_of: dt.datetime = P.REPORT_AS_OF,
                        hours: int = P.SLO_HOURS) -> DataFrame:
    """Share of planner tool calls in the window faster than 30 seconds."""
    return S.slo_planner_latency(_tool_call_metrics(_recent(spark, root, as_of, hours)), as_of, hours)


def slo_verifier_parse_success(spark: SparkSession, root: str, as_of: dt.datetime = P.REPORT_AS_OF,
                               hours: int = P.SLO_HOURS) -> DataFrame:
    """Share of verifier tool calls in the window that completed."""
    return S.slo_verifier_parse_success(_tool_call_metrics(_recent(spark, root, as_of, hours)), as_of, hours)


def slo_system_completion(spark: SparkSession, root: str, as_of: dt.datetime = P.REPORT_AS_OF,
                          hours: int = P.SLO_HOURS) -> DataFrame:
    """Share of sessions ending in the window whose last terminal event is a completion."""
    return S.slo_system_completion(_recent(spark, root, as_of, hours), as_of, hours)


def slo_report(spark: SparkSession, root: str, as_of: dt.datetime = P.REPORT_AS_OF,
               hours: int = P.SLO_HOURS) -> DataFrame:
    """The three evaluated objectives with rate, status and remaining error budget."""
    events = _recent(spark, root, as_of, hours)
    metrics = _tool_call_metrics(events)
    indicators = (S.slo_planner_latency(metrics, as_of, hours)
                  .unionByName(S.slo_verifier_parse_success(metrics, as_of, hours))
                  .unionByName(S.slo_system_completion(events, as_of, hours)))
    return S.slo_report(indicators, S.catalogue(spark))


def slo_history(spark: SparkSession, root: str, start: dt.datetime = P.SLO_HISTORY_START,
                end: dt.datetime = P.SLO_HISTORY_END, hours: int = P.SLO_HOURS) -> DataFrame:
    """The SLO report at every UTC midnight of the data span."""
    events = _events(spark, root)
    return S.slo_history(spark, _tool_call_metrics(events), events, start, end, hours)


def regression_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per requested pair and measure: baseline, target, change and regression flag."""
    d = R.regression_deltas(_metrics(spark, root), read_table(spark, root, "session_pairs"))
    return d.select("pair_id", "metric", "baseline", "target", "delta_pct", "is_regression")


def daily_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Tools whose cost, latency, error rate or tokens a call rose on a day, compared with the week before."""
    return R.daily_regressions(_metrics(spark, root))


def tool_retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """How often every failed tool call was retried, and after how many retries one succeeded."""
    return RT.retry_chains(_events(spark, root), read_table(spark, root, "call_retries"))


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    """Per requested pair: any regression, and a one-line summary."""
    return R.regression_report(R.regression_deltas(_metrics(spark, root),
                                                   read_table(spark, root, "session_pairs")))


def session_role_costs(spark: SparkSession, root: str) -> DataFrame:
    """Which role drives each session's spend: calls, tokens, cost and cost share per role."""
    return A.session_role_costs(_metrics(spark, root))


def session_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per session: timing, event counts, spend and outcome."""
    return A.session_summaries(_events(spark, root))


def handoff_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each role takes to start working after a handoff to it."""
    return A.handoff_latency(_events(spark, root))


# Reference SQL (DuckDB, tables as views under their names) for the reports above.

METRIC_ROWS_SQL = """
metric_events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY server_received_at ASC NULLS LAST) AS copy_no
    FROM agent_events WHERE event_type IN ('tool_call_finished', 'tool_call_failed'))
  WHERE copy_no = 1
),
metrics AS (
  SELECT event_id, session_id, agent_id, agent_role,
         json_extract_string(payload, '$.tool_name') AS tool_name,
         emitted_at AS started_at,
         CASE WHEN event_type = 'tool_call_finished'
              THEN CAST(json_extract_string(payload, '$.latency_ms') AS DOUBLE) ELSE 0.0 END AS latency_ms,
         CAST(0 AS BIGINT) AS prompt_tokens,
         CASE WHEN event_type = 'tool_call_finished'
              THEN COALESCE(CAST(json_extract_string(payload, '$.completion_tokens') AS BIGINT), 0)
              ELSE 0 END AS completion_tokens,
         CASE WHEN event_type = 'tool_call_finished'
              THEN COALESCE(CAST(json_extract_string(payload, '$.cost_usd') AS DOUBLE), 0.0)
              ELSE 0.0 END AS cost_usd,
         CASE WHEN event_type = 'tool_call_finished' THEN 'completed' ELSE 'failed' END AS status
  FROM metric_events
)
"""

TOOL_CALL_METRICS_SQL = "WITH " + METRIC_ROWS_SQL + """
SELECT event_id, session_id, agent_id, agent_role, tool_name, started_at, latency_ms,
       prompt_tokens, completion_tokens, cost_usd, status FROM metrics
"""

SESSION_COST_SQL = "WITH " + METRIC_ROWS_SQL + """
SELECT session_id, SUM(cost_usd) AS total_cost_usd,
       CAST(SUM(prompt_tokens + completion_tokens) AS BIGINT) AS total_tokens,
       CAST(COUNT(*) AS BIGINT) AS total_tool_calls,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_tool_calls
FROM metrics GROUP BY session_id
"""

SESSION_LATENCY_SQL = "WITH " + METRIC_ROWS_SQL + """,
g AS (
  SELECT session_id, tool_name, agent_role,
         quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
         quantile_cont(latency_ms, 0.99) AS p99,
         CAST(COUNT(*) AS BIGINT) AS total_calls,
         CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_calls,
         AVG(cost_usd) AS avg_cost_usd
  FROM metrics GROUP BY session_id, tool_name, agent_role
)
SELECT CAST(row_number() OVER (ORDER BY p95 DESC, session_id, tool_name, agent_role) AS BIGINT) AS rank,
       session_id, tool_name, agent_role, p50, p95, p99, total_calls, failed_calls, avg_cost_usd
FROM g
"""

LATENCY_PERCENTILES_SQL = "WITH " + METRIC_ROWS_SQL + """
SELECT tool_name, agent_role,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99,
       CAST(COUNT(*) AS BIGINT) AS total_calls,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_calls,
       AVG(cost_usd) AS avg_cost_usd
FROM metrics GROUP BY tool_name, agent_role
"""

TOOL_STATS_SQL = "WITH " + METRIC_ROWS_SQL + """,
g AS (
  SELECT tool_name, agent_role,
         quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
         CAST(COUNT(*) AS BIGINT) AS total_calls,
         CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_calls
  FROM metrics
  WHERE started_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 168 HOUR
    AND started_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY tool_name, agent_role
)
SELECT CAST(row_number() OVER (ORDER BY total_calls DESC, tool_name, agent_role) AS BIGINT) AS rank,
       tool_name, agent_role, p50, p95, total_calls, failed_calls,
       CAST(ROUND(CAST(failed_calls AS DECIMAL(38, 10)) * 100 / total_calls, 2) AS DOUBLE) AS error_rate_pct
FROM g ORDER BY rank LIMIT 50
"""

DAILY_TOOL_TREND_SQL = "WITH " + METRIC_ROWS_SQL + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, tool_name, agent_role,
       CAST(COUNT(*) AS BIGINT) AS calls,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_calls,
       quantile_cont(latency_ms, 0.95) AS p95, SUM(cost_usd) AS cost_usd
FROM metrics GROUP BY ALL
"""

ERROR_BREAKDOWN_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events WHERE event_type = 'tool_call_failed') WHERE k = 1
)
SELECT json_extract_string(payload, '$.tool_name') AS tool_name,
       json_extract_string(payload, '$.error_type') AS error_type,
       CAST(COUNT(*) AS BIGINT) AS failures, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions,
       MIN(emitted_at) AS first_seen, MAX(emitted_at) AS last_seen
FROM f GROUP BY 1, 2
"""

RECENT_SESSIONS_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events) WHERE k = 1
), s AS (
  SELECT session_id, MIN(emitted_at) AS started_at, MAX(emitted_at) AS ended_at,
         CAST(SUM(CASE WHEN event_type = 'session_completed' THEN 1 ELSE 0 END) AS BIGINT) AS completed,
         CAST(SUM(CASE WHEN event_type = 'session_failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
         CAST(COUNT(*) AS BIGINT) AS total_events
  FROM e GROUP BY session_id
)
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, session_id) AS BIGINT) AS rank, *
FROM s ORDER BY rank LIMIT 20
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT event_id, MIN(session_id) AS session_id, CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(server_received_at) AS first_received, MAX(server_received_at) AS last_received,
       COUNT(DISTINCT (session_id, agent_id, agent_role, event_type, sequence_number, emitted_at,
                       server_received_at, payload)) = 1 AS identical
FROM agent_events GROUP BY event_id HAVING COUNT(*) > 1
"""

SESSION_TRACE_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events) WHERE k = 1
)
SELECT session_id,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY sequence_number, emitted_at, event_id) AS BIGINT) AS step,
       event_id, event_type, agent_role, emitted_at, payload
FROM e
"""

SLO_PLANNER_LATENCY_SQL = "WITH " + METRIC_ROWS_SQL + """
SELECT 'planner_latency' AS slo_name, CAST(COUNT(*) AS BIGINT) AS total_events,
       CAST(COALESCE(SUM(CASE WHEN latency_ms < 30000 THEN 1 ELSE 0 END), 0) AS BIGINT) AS good_events
FROM metrics WHERE agent_role = 'planner'
  AND started_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 24 HOUR
  AND started_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
"""

SLO_VERIFIER_PARSE_SUCCESS_SQL = "WITH " + METRIC_ROWS_SQL + """
SELECT 'verifier_parse_success' AS slo_name, CAST(COUNT(*) AS BIGINT) AS total_events,
       CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END), 0) AS BIGINT) AS good_events
FROM metrics WHERE agent_role = 'verifier'
  AND started_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 24 HOUR
  AND started_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
"""

SLO_SYSTEM_COMPLETION_SQL = """
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events WHERE event_type IN ('session_completed', 'session_failed')) WHERE k = 1
    AND emitted_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 24 HOUR
    AND emitted_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
), s AS (
  SELECT session_id, arg_max(event_type, (sequence_number, emitted_at, event_id)) AS last_type
  FROM t GROUP BY session_id
)
SELECT 'system_completion' AS slo_name, CAST(COUNT(*) AS BIGINT) AS total_events,
       CAST(COALESCE(SUM(CASE WHEN last_type = 'session_completed' THEN 1 ELSE 0 END), 0) AS BIGINT) AS good_events
FROM s
"""

REGRESSION_DELTAS_SQL = "WITH " + METRIC_ROWS_SQL + """,
g AS (
  SELECT session_id, quantile_cont(latency_ms, 0.95) AS p95, SUM(cost_usd) AS cost,
         SUM(prompt_tokens + completion_tokens) AS tokens, COUNT(*) AS calls,
         SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS failed
  FROM metrics GROUP BY session_id, tool_name, agent_role
), prof AS (
  SELECT session_id, SUM(cost) AS total_cost_usd, MAX(p95) AS p95_latency_ms,
         SUM(failed) * 100.0 / SUM(calls) AS error_rate, CAST(SUM(tokens) AS DOUBLE) AS total_tokens
  FROM g GROUP BY session_id
), wide AS (
  SELECT p.pair_id, p.threshold_pct,
         COALESCE(b.total_cost_usd, 0) AS b0, COALESCE(t.total_cost_usd, 0) AS t0,
         COALESCE(b.p95_latency_ms, 0) AS b1, COALESCE(t.p95_latency_ms, 0) AS t1,
         COALESCE(b.error_rate, 0) AS b2, COALESCE(t.error_rate, 0) AS t2,
         COALESCE(b.total_tokens, 0) AS b3, COALESCE(t.total_tokens, 0) AS t3
  FROM session_pairs p
  LEFT JOIN prof b ON b.session_id = p.baseline_session_id
  LEFT JOIN prof t ON t.session_id = p.target_session_id
), long AS (
  SELECT pair_id, threshold_pct, 'total_cost_usd' AS metric, b0 AS baseline, t0 AS target FROM wide
  UNION ALL SELECT pair_id, threshold_pct, 'p95_latency_ms', b1, t1 FROM wide
  UNION ALL SELECT pair_id, threshold_pct, 'error_rate', b2, t2 FROM wide
  UNION ALL SELECT pair_id, threshold_pct, 'total_tokens', b3, t3 FROM wide
)
SELECT pair_id, metric, CAST(baseline AS DOUBLE) AS baseline, CAST(target AS DOUBLE) AS target,
       ROUND(CASE WHEN baseline = 0 THEN 0.0 ELSE (target - baseline) / baseline * 100 END, 2) AS delta_pct,
       (CASE WHEN baseline = 0 THEN 0.0 ELSE (target - baseline) / baseline * 100 END) > threshold_pct AS is_regression
FROM long
"""

SLO_INDICATORS_SQL = """
indicators AS (
  SELECT 'planner_latency' AS slo_name, 0.95 AS target,
         CAST(COUNT(*) AS BIGINT) AS total_events,
         CAST(COUNT(*) FILTER (WHERE latency_ms < 30000) AS BIGINT) AS good_events
  FROM metrics WHERE agent_role = 'planner'
    AND started_at BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 24 HOUR
                       AND TIMESTAMPTZ '2026-11-01 00:00:00+00'
  UNION ALL
  SELECT 'verifier_parse_success', 0.99, CAST(COUNT(*) AS BIGINT),
         CAST(COUNT(*) FILTER (WHERE status = 'completed') AS BIGINT)
  FROM metrics WHERE agent_role = 'verifier'
    AND started_at BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 24 HOUR
                       AND TIMESTAMPTZ '2026-11-01 00:00:00+00'
  UNION ALL
  SELECT 'system_completion', 0.95, CAST(COUNT(*) AS BIGINT),
         CAST(COUNT(*) FILTER (WHERE last_type = 'session_completed') AS BIGINT)
  FROM (
    SELECT session_id, arg_max(event_type, (sequence_number, emitted_at, event_id)) AS last_type
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                         FROM agent_events WHERE event_type IN ('session_completed', 'session_failed')) WHERE k = 1)
    WHERE emitted_at BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 24 HOUR
                         AND TIMESTAMPTZ '2026-11-01 00:00:00+00'
    GROUP BY session_id)
)
"""

SLO_REPORT_SQL = "WITH " + METRIC_ROWS_SQL + "," + SLO_INDICATORS_SQL + """,
rated AS (
  SELECT *, CASE WHEN total_events = 0 THEN 1.0 ELSE good_events / total_events END AS r FROM indicators
)
SELECT slo_name, CAST(target AS DOUBLE) AS target, total_events, good_events, ROUND(r, 4) AS rate,
       CASE WHEN r >= target THEN 'healthy' WHEN r >= 0.95 * target THEN 'at_risk' ELSE 'breached' END AS status,
       ROUND(GREATEST(0.0, (r - (1 - target)) / target), 4) AS error_budget_remaining
FROM rated
"""

SLO_HISTORY_SQL = "WITH " + METRIC_ROWS_SQL + """,
evals AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-08-02 00:00:00+00', TIMESTAMPTZ '2026-11-01 00:00:00+00',
                                INTERVAL 1 DAY)) AS as_of
),
terminal AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events WHERE event_type IN ('session_completed', 'session_failed')) WHERE k = 1
),
planner AS (
  SELECT e.as_of, 'planner_latency' AS slo_name, 0.95 AS target, COUNT(m.event_id) AS total_events,
         COUNT(m.event_id) FILTER (WHERE m.latency_ms < 30000) AS good_events
  FROM evals e LEFT JOIN metrics m ON m.agent_role = 'planner'
   AND m.started_at BETWEEN e.as_of - INTERVAL 24 HOUR AND e.as_of
  GROUP BY e.as_of
),
verifier AS (
  SELECT e.as_of, 'verifier_parse_success' AS slo_name, 0.99 AS target, COUNT(m.event_id) AS total_events,
         COUNT(m.event_id) FILTER (WHERE m.status = 'completed') AS good_events
  FROM evals e LEFT JOIN metrics m ON m.agent_role = 'verifier'
   AND m.started_at BETWEEN e.as_of - INTERVAL 24 HOUR AND e.as_of
  GROUP BY e.as_of
),
per_session AS (
  SELECT e.as_of, t.session_id, arg_max(t.event_type, (t.sequence_number, t.emitted_at, t.event_id)) AS last_type
  FROM evals e JOIN terminal t ON t.emitted_at BETWEEN e.as_of - INTERVAL 24 HOUR AND e.as_of
  GROUP BY e.as_of, t.session_id
),
completion AS (
  SELECT e.as_of, 'system_completion' AS slo_name, 0.95 AS target, COUNT(p.session_id) AS total_events,
         COUNT(p.session_id) FILTER (WHERE p.last_type = 'session_completed') AS good_events
  FROM evals e LEFT JOIN per_session p USING (as_of) GROUP BY e.as_of
),
rated AS (
  SELECT *, CASE WHEN total_events = 0 THEN 1.0 ELSE good_events / total_events END AS r
  FROM (SELECT * FROM planner UNION ALL SELECT * FROM verifier UNION ALL SELECT * FROM completion)
)
SELECT as_of, slo_name, CAST(total_events AS BIGINT) AS total_events, CAST(good_events AS BIGINT) AS good_events,
       ROUND(r, 4) AS rate,
       CASE WHEN r >= target THEN 'healthy' WHEN r >= 0.95 * target THEN 'at_risk' ELSE 'breached' END AS status,
       ROUND(GREATEST(0.0, (r - (1 - target)) / target), 4) AS error_budget_remaining
FROM rated
"""

REGRESSION_REPORT_SQL = "WITH deltas AS (" + REGRESSION_DELTAS_SQL + """)
SELECT p.pair_id, p.baseline_session_id, p.target_session_id,
       bool_or(d.is_regression) AS has_regression,
       CASE WHEN bool_or(d.is_regression)
            THEN 'Regression detected in: ' || string_agg(d.metric, ', ' ORDER BY
                 CASE d.metric WHEN 'total_cost_usd' THEN 0 WHEN 'p95_latency_ms' THEN 1
                               WHEN 'error_rate' THEN 2 ELSE 3 END) FILTER (WHERE d.is_regression)
            ELSE 'No regressions detected' END AS summary
FROM session_pairs p JOIN deltas d USING (pair_id)
GROUP BY p.pair_id, p.baseline_session_id, p.target_session_id
"""

SESSION_ROLE_COSTS_SQL = "WITH " + METRIC_ROWS_SQL + """,
per AS (
  SELECT session_id, agent_role, CAST(COUNT(*) AS BIGINT) AS calls,
         CAST(COUNT(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_calls,
         CAST(SUM(prompt_tokens + completion_tokens) AS BIGINT) AS tokens, SUM(cost_usd) AS cost_usd
  FROM metrics GROUP BY session_id, agent_role
)
SELECT *, CASE WHEN SUM(cost_usd) OVER (PARTITION BY session_id) > 0
               THEN cost_usd / SUM(cost_usd) OVER (PARTITION BY session_id) ELSE 0.0 END AS cost_share
FROM per
"""

SESSION_SUMMARIES_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events) WHERE k = 1
)
SELECT session_id, MIN(emitted_at) AS first_event_at, MAX(emitted_at) AS last_event_at,
       (epoch_us(MAX(emitted_at)) - epoch_us(MIN(emitted_at))) / 1000.0 AS duration_ms,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'tool_call_started') AS BIGINT) AS calls_started,
       CAST(COUNT(*) FILTER (WHERE event_type = 'tool_call_finished') AS BIGINT) AS calls_finished,
       CAST(COUNT(*) FILTER (WHERE event_type = 'tool_call_failed') AS BIGINT) AS calls_failed,
       CAST(COUNT(*) FILTER (WHERE event_type = 'agent_retry') AS BIGINT) AS retries,
       CAST(COUNT(*) FILTER (WHERE event_type = 'agent_handoff') AS BIGINT) AS handoffs,
       CAST(COALESCE(SUM(COALESCE(CAST(json_extract_string(payload, '$.completion_tokens') AS BIGINT), 0))
                     FILTER (WHERE event_type = 'tool_call_finished'), 0) AS BIGINT) AS completion_tokens,
       COALESCE(SUM(COALESCE(CAST(json_extract_string(payload, '$.cost_usd') AS DOUBLE), 0))
                FILTER (WHERE event_type = 'tool_call_finished'), 0.0) AS cost_usd,
       COALESCE(regexp_replace(arg_max(event_type, (sequence_number, emitted_at, event_id))
                FILTER (WHERE event_type IN ('session_completed', 'session_failed')), '^session_', ''),
                'running') AS outcome
FROM e GROUP BY session_id
"""

HANDOFF_LATENCY_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events WHERE event_type IN ('agent_handoff', 'tool_call_started')) WHERE k = 1
), h AS (
  SELECT event_id, session_id, json_extract_string(payload, '$.from_role') AS from_role,
         json_extract_string(payload, '$.to_role') AS to_role, emitted_at AS handoff_at
  FROM e WHERE event_type = 'agent_handoff'
), c AS (SELECT session_id, agent_role, emitted_at FROM e WHERE event_type = 'tool_call_started')
SELECT h.session_id, h.event_id AS handoff_event_id, h.from_role, h.to_role, h.handoff_at,
       MIN(c.emitted_at) AS next_call_at,
       (epoch_us(MIN(c.emitted_at)) - epoch_us(h.handoff_at)) / 1000.0 AS latency_ms
FROM h LEFT JOIN c ON c.session_id = h.session_id AND c.agent_role = h.to_role AND c.emitted_at >= h.handoff_at
GROUP BY h.session_id, h.event_id, h.from_role, h.to_role, h.handoff_at
"""

DAILY_REGRESSIONS_SQL = "WITH " + METRIC_ROWS_SQL + """,
calls AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS day FROM metrics),
days AS (SELECT DISTINCT day, tool_name, agent_role FROM calls),
grouped AS (
  SELECT d.day, d.tool_name, d.agent_role, c.day = d.day AS own,
         AVG(c.cost_usd) AS avg_cost_usd, quantile_cont(c.latency_ms, 0.95) AS p95_latency_ms,
         100.0 * COUNT(*) FILTER (WHERE c.status = 'failed') / COUNT(*) AS error_rate, AVG(c.completion_tokens) AS avg_tokens
  FROM days d JOIN calls c ON c.tool_name IS NOT DISTINCT FROM d.tool_name AND c.agent_role = d.agent_role
   AND c.day BETWEEN d.day - 7 AND d.day
  GROUP BY ALL
), long AS (
  UNPIVOT (SELECT * REPLACE (COALESCE(p95_latency_ms, 'NaN'::DOUBLE) AS p95_latency_ms) FROM grouped)
  ON avg_cost_usd, p95_latency_ms, error_rate, avg_tokens INTO NAME metric VALUE v
), pairs AS (
  SELECT day, tool_name, agent_role, metric, COALESCE(MAX(v) FILTER (WHERE NOT own), 0.0) AS baseline,
         MAX(v) FILTER (WHERE own) AS current
  FROM long GROUP BY ALL
), deltas AS (
  SELECT *, CASE WHEN baseline = 0 THEN 0.0 ELSE (current - baseline) / baseline * 100 END AS delta FROM pairs
)
SELECT day, tool_name, agent_role, metric, baseline, current, ROUND(delta, 2) AS delta_pct, delta > 20 AS is_regression FROM deltas
"""

TOOL_RETRY_CHAINS_SQL = """
WITH RECURSIVE events AS (
  SELECT session_id, json_extract_string(payload, '$.tool_name') AS tool_name,
         json_extract_string(payload, '$.tool_call_id') AS tool_call_id,
         event_type, sequence_number, emitted_at, event_id
  FROM agent_events WHERE event_type IN ('tool_call_started', 'tool_call_finished', 'tool_call_failed')
), calls AS (
  SELECT session_id, tool_name, tool_call_id,
         arg_max(event_type, (sequence_number, emitted_at, event_id)) FILTER (WHERE event_type <> 'tool_call_started') AS outcome
  FROM events GROUP BY ALL
), links AS (
  SELECT DISTINCT c.session_id, c.tool_name, c.tool_call_id AS retry, p.tool_call_id AS retried, c.outcome
  FROM call_retries r JOIN calls c ON c.tool_call_id = r.tool_call_id
  JOIN calls p ON p.tool_call_id = r.retry_of AND p.session_id = c.session_id AND p.tool_name = c.tool_name
  WHERE r.tool_call_id <> r.retry_of
), reached AS (
  SELECT session_id, tool_name, retried AS origin, retry, outcome, 1 AS steps FROM links
  UNION
  SELECT l.session_id, l.tool_name, r.origin, l.retry, l.outcome, r.steps + 1
  FROM reached r JOIN links l ON l.session_id = r.session_id AND l.tool_name = r.tool_name AND l.retried = r.retry
  WHERE l.retry <> r.origin AND r.steps < 100
)
SELECT c.session_id, c.tool_name, c.tool_call_id, COUNT(DISTINCT r.retry) AS retries,
       CAST(MIN(r.steps) FILTER (WHERE r.outcome = 'tool_call_finished') AS BIGINT) AS retries_to_success,
       COUNT(*) FILTER (WHERE r.outcome = 'tool_call_finished') > 0 AS recovered
FROM calls c LEFT JOIN reached r ON r.session_id = c.session_id AND r.tool_name = c.tool_name AND r.origin = c.tool_call_id
WHERE c.outcome = 'tool_call_failed'
GROUP BY ALL
"""
