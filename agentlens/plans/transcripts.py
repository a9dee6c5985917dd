"""Jobs over agent runs and their transcripts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.operators import roles as RO
from agentlens.operators import slo as S
from agentlens.operators import transcripts as TR
from agentlens.plans import params as P
from agentlens.session import checkpoint_root, new_work_dir, path_exists
from agentlens.sources import messages as M
from agentlens.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return TR.parse_transcripts(read_table(spark, root, "transcript_lines"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_runs")


def _priced(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    pairs = TR.pair_tool_calls(_records(spark, root) if records is None else records)
    return TR.price_calls(pairs, _runs(spark, root), read_table(spark, root, "model_prices"))


def _stored_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls and results without their long texts, stored for jobs that read them more than once."""
    checkpoint_root(spark)
    return _records(spark, root).filter(F.col("type") != "final_response").drop("output", "content", "total_tokens").checkpoint()


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return TR.run_summaries(_records(spark, root), _runs(spark, root))


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    return RO.parse_role_outputs(_summaries(spark, root))


def parse_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Typed transcript records of every run."""
    return _records(spark, root).select(TR.RECORD_COLUMNS)


def pair_tool_calls(spark: SparkSession, root: str) -> DataFrame:
    """Tool calls paired with their results, with latency and failure."""
    return TR.pair_tool_calls(_records(spark, root)).select(TR.PAIR_COLUMNS)


def price_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every paired call priced by its run's model."""
    return _priced(spark, root).select("run_id", "result_line", "model", "tokens_in", "tokens_out", "cost_usd")


def tool_spans(spark: SparkSession, root: str) -> DataFrame:
    """A span table of tool calls with true timings and cost."""
    return TR.tool_spans(_priced(spark, root))


def run_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per run: final content, total tokens and calls made."""
    return _summaries(spark, root).select("run_id", "session_id", "agent_role", "model", "has_final",
                                          "final_content", "total_tokens", "tool_calls")


def repeated_tool_calls(spark: SparkSession, root: str) -> DataFrame:
    """Runs that made the same call again, and what the repeats took."""
    calls = _stored_calls(spark, root)
    return TR.repeated_calls(calls, _priced(spark, root, calls), _runs(spark, root))


def model_cost_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend, tokens and failures per model."""
    return TR.model_cost_by_day(_priced(spark, root))


def publish_events(events: DataFrame, folder: str) -> DataFrame:
    """Append envelopes of ``events`` to the message folder, skipping event ids already there."""
    spark = events.sparkSession
    schema = "stream string, schema_version string, payload_type string, payload string, " \
             "trace_id string, produced_at timestamp, event_id string"
    fresh = events
    if path_exists(spark, folder):
        existing = spark.read.schema(schema).json(folder).select("event_id")
        fresh = events.join(existing, "event_id", "left_anti")
    env = M.event_envelopes(fresh.withColumn("sequence_number", F.col("line_no"))
                            .withColumn("server_received_at", F.lit(None).cast("timestamp")))
    env = env.withColumn("event_id", F.get_json_object("payload", "$.event_id"))
    env.write.mode("append").json(folder)
    return spark.read.schema(schema).json(folder)


def transcript_events(spark: SparkSession, root: str) -> DataFrame:
    """Turn every run's transcript into priced tool-call events and publish them on the events
    stream as envelopes; publishing the same runs again adds no copy."""
    calls = _stored_calls(spark, root)
    events = TR.event_records_of(TR.transcript_events(calls, _priced(spark, root, calls), _runs(spark, root))).checkpoint()
    folder = new_work_dir(spark, "transcript-events") + "/agent_events"
    publish_events(events, folder)
    return events.select("run_id", "line_no", "session_id", "agent_id", "agent_role", "event_type", "tool_name",
                         "latency_ms", "completion_tokens", "cost_usd", "tool_call_id")


def parse_role_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Each run's final response parsed as its role's JSON output."""
    return _outputs(spark, root).select("run_id", "agent_role", "parse_ok", "is_object", "output")


def task_results(spark: SparkSession, root: str) -> DataFrame:
    """One task result per run."""
    return RO.task_results(_summaries(spark, root)) \
        .select("run_id", "session_id", "task_id", "agent_id", "status", "error")


def verifier_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, issues, test counts and retry advice per verifier run."""
    return RO.verifier_feedback(_outputs(spark, root)).drop("final_ts")


def handoffs(spark: SparkSession, root: str) -> DataFrame:
    """The handoff each finished task makes to the next role."""
    return RO.handoffs(RO.task_results(_summaries(spark, root)))


def slo_executor_first_pass(spark: SparkSession, root: str, as_of: dt.datetime = P.REPORT_AS_OF,
                            hours: int = P.SLO_HOURS) -> DataFrame:
    """Share of sessions whose first verifier verdict in the window is pass."""
    fb = RO.verifier_feedback(_outputs(spark, root)).withColumnRenamed("final_ts", "result_at")
    return S.slo_executor_first_pass(fb, as_of, hours)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

RECORDS_SQL = """
parsed AS (
  SELECT run_id, line_no, ts, CAST(line AS JSON) AS j
  FROM transcript_lines
  WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
),
typed AS (
  SELECT *, json_extract_string(j, '$.type') AS type FROM parsed
  WHERE json_extract_string(j, '$.type') IN ('tool_call', 'tool_result', 'final_response')
),
records AS (
  SELECT * FROM (
    SELECT *, MIN(CASE WHEN type = 'final_response' THEN line_no END) OVER (PARTITION BY run_id) AS final_line
    FROM typed)
  WHERE final_line IS NULL OR line_no <= final_line
),
chain AS (
  SELECT *, json_extract_string(j, '$.id') AS call_id FROM records WHERE type IN ('tool_call', 'tool_result')
),
linked AS (
  SELECT *, lag(type) OVER w AS prev_type, lag(line_no) OVER w AS call_line, lag(ts) OVER w AS call_ts,
         lag(COALESCE(json_extract_string(j, '$.name'), 'unknown')) OVER w AS tool_name
  FROM chain WHERE call_id IS NOT NULL
  WINDOW w AS (PARTITION BY run_id, call_id ORDER BY line_no)
),
pairs AS (
  SELECT run_id, call_line, line_no AS result_line, call_id, tool_name,
         CASE WHEN COALESCE(CAST(json_extract(j, '$.latency_ms') AS DOUBLE), 0) <> 0
              THEN CAST(json_extract(j, '$.latency_ms') AS DOUBLE)
              ELSE (epoch_us(ts) - epoch_us(call_ts)) / 1000.0 END AS latency_ms,
         CASE json_type(j, '$.error')
              WHEN 'BOOLEAN' THEN CAST(json_extract(j, '$.error') AS BOOLEAN)
              WHEN 'VARCHAR' THEN length(json_extract_string(j, '$.error')) > 0
              WHEN 'OBJECT' THEN CAST(json_extract(j, '$.error') AS VARCHAR) <> '{}'
              WHEN 'ARRAY' THEN json_array_length(j, '$.error') > 0
              WHEN 'NULL' THEN false
              WHEN 'BIGINT' THEN CAST(json_extract(j, '$.error') AS DOUBLE) <> 0
              WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.error') AS DOUBLE) <> 0
              WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.error') AS DOUBLE) <> 0
              ELSE false END AS failed,
         COALESCE(CAST(json_extract(j, '$.tokens_in') AS BIGINT), 0) AS tokens_in,
         COALESCE(CAST(json_extract(j, '$.tokens_out') AS BIGINT), 0) AS tokens_out,
         call_ts, ts AS result_ts
  FROM linked WHERE type = 'tool_result' AND prev_type = 'tool_call'
),
priced AS (
  SELECT p.*, r.model, r.agent_role, r.session_id,
         CAST(ROUND((CAST(p.tokens_in AS DECIMAL(38, 3)) * COALESCE(m.input_usd_per_mtok, 1.25)
                     + CAST(p.tokens_out AS DECIMAL(38, 3)) * COALESCE(m.output_usd_per_mtok, 10.0))
                    * CAST(0.000001 AS DECIMAL(7, 6)), 8) AS DECIMAL(18, 8)) AS cost_usd
  FROM pairs p LEFT JOIN agent_runs r USING (run_id) LEFT JOIN model_prices m ON m.model = r.model
)
"""

PAIR_TOOL_CALLS_SQL = "WITH " + RECORDS_SQL + """
SELECT run_id, call_line, result_line, call_id, tool_name, latency_ms, failed, tokens_in, tokens_out FROM pairs
"""

PRICE_CALLS_SQL = "WITH " + RECORDS_SQL + """
SELECT run_id, result_line, model, tokens_in, tokens_out, cost_usd FROM priced
"""

TOOL_SPANS_SQL = "WITH " + RECORDS_SQL + """
SELECT run_id, result_line, 'tool_call/' || tool_name AS span_name, agent_role, tool_name, session_id,
       call_ts AS start_ts, result_ts AS end_ts, latency_ms, cost_usd, failed
FROM priced
"""

MODEL_COST_BY_DAY_SQL = "WITH " + RECORDS_SQL + """
SELECT model, CAST(timezone('UTC', result_ts) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS calls,
       CAST(COUNT(*) FILTER (WHERE failed) AS BIGINT) AS failed_calls,
       CAST(SUM(tokens_in) AS BIGINT) AS tokens_in, CAST(SUM(tokens_out) AS BIGINT) AS tokens_out,
       CAST(SUM(cost_usd) AS DECIMAL(38, 8)) AS cost_usd
FROM priced GROUP BY ALL
"""

RUN_SUMMARIES_SQL = "WITH " + RECORDS_SQL + """,
per_run AS (
  SELECT run_id,
         COUNT(*) FILTER (WHERE type = 'final_response') > 0 AS has_final,
         arg_min(json_extract_string(j, '$.content'), line_no) FILTER (WHERE type = 'final_response') AS content,
         arg_min(CAST(json_extract(j, '$.total_tokens') AS BIGINT), line_no)
           FILTER (WHERE type = 'final_response') AS total_tokens,
         COUNT(*) FILTER (WHERE type = 'tool_call') AS tool_calls
  FROM records GROUP BY run_id
)
SELECT r.run_id, r.session_id, r.agent_role, r.model, COALESCE(p.has_final, false) AS has_final,
       COALESCE(p.content, '') AS final_content, CAST(COALESCE(p.total_tokens, 0) AS BIGINT) AS total_tokens,
       CAST(COALESCE(p.tool_calls, 0) AS BIGINT) AS tool_calls
FROM agent_runs r LEFT JOIN per_run p USING (run_id)
"""
