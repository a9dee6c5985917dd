"""Jobs over the orchestrator's state: sessions, task graphs, tool invocations and the
message log. Jobs that maintain a table write a new version of it under the session's
checkpoint folder and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agentlens.operators import graphs as G
from agentlens.operators import invocations as INV
from agentlens.operators import sessions as SS
from agentlens.operators import tasks as TK
from agentlens.plans import params as P
from agentlens.session import new_work_dir
from agentlens.sources import messages as M
from agentlens.sources.tables import read_table


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return SS.session_snapshot(read_table(spark, root, "session_changes"))


def _latest_graphs(spark: SparkSession, root: str) -> DataFrame:
    return G.latest_graphs(read_table(spark, root, "task_graph_writes"))


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.task_nodes(_latest_graphs(spark, root))


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return M.decode_messages(read_table(spark, root, "message_log"))


def write_version(df: DataFrame, spark: SparkSession, label: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new table version and return its path (never over a version being read)."""
    path = new_work_dir(spark, label) + "/data"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def session_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fold the change log into the sessions table and store it as a new version."""
    path = write_version(_snapshot(spark, root), spark, "sessions")
    return spark.read.parquet(path)


def get_session(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of every session named in the regression requests."""
    pairs = read_table(spark, root, "session_pairs")
    ids = pairs.select(F.col("baseline_session_id").alias("id")).unionByName(
        pairs.select(F.col("target_session_id").alias("id")))
    return SS.get_session(_snapshot(spark, root), ids).drop("metadata")


def list_sessions(spark: SparkSession, root: str, limit: int = P.LIST_SESSIONS_LIMIT, offset: int = 0) -> DataFrame:
    """One page of sessions, newest first."""
    return SS.list_sessions(_snapshot(spark, root), limit, offset)


def _invocations(spark: SparkSession, root: str) -> DataFrame:
    return INV.upsert_invocations(None, read_table(spark, root, "agent_events"))


def upsert_invocations(spark: SparkSession, root: str) -> DataFrame:
    """Build the tool-invocation table from the event log and store it as a new version."""
    path = write_version(_invocations(spark, root), spark, "tool_invocations")
    return spark.read.parquet(path).select(INV.INVOCATION_COLUMNS)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Graphs and invocations whose session does not exist."""
    return SS.orphan_rows(_snapshot(spark, root), _latest_graphs(spark, root), _invocations(spark, root))


def purge_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Remove failed sessions with their graphs, task nodes and invocations; each purged
    table is written as a new version without them, and the row counts of both are reported."""
    snapshot = _snapshot(spark, root).checkpoint()
    ids = snapshot.filter(F.col("status") == "failed").select("session_id")
    graphs = _latest_graphs(spark, root)
    tables = {
        "sessions": snapshot,
        "task_graphs": graphs.select("graph_id", "session_id", "created_at", "status", "nodes", "adjacency"),
        "task_nodes": G.task_nodes(graphs),
        "tool_invocations": _invocations(spark, root).select(INV.INVOCATION_COLUMNS),
    }
    counts = []
    for name, table in tables.items():
        seen = Observation()
        split = SS.purge_split(table, ids).observe(seen, F.count_if(~F.col("_removed")).alias("kept"),
                                                   F.count_if("_removed").alias("removed"))
        write_version(split.filter(~F.col("_removed")).drop("_removed"), spark, f"purge-{name}")
        counts.append((name, seen.get["kept"], seen.get["removed"]))
    return spark.createDataFrame(counts, "table_name string, kept_rows bigint, removed_rows bigint")


def upsert_task_graphs(spark: SparkSession, root: str) -> DataFrame:
    """Apply every graph save as an upsert and store the graph table as a new version."""
    g = G.upsert_task_graphs(None, read_table(spark, root, "task_graph_writes")).drop("updated_at")
    path = write_version(g, spark, "task_graphs")
    return spark.read.parquet(path)


def task_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per task node of every graph's latest save."""
    return _nodes(spark, root)


def task_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.task_edges(_nodes(spark, root))


def graph_status(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_status(_latest_graphs(spark, root))


def ready_tasks(spark: SparkSession, root: str) -> DataFrame:
    return G.ready_tasks(_nodes(spark, root))


def task_waves(spark: SparkSession, root: str) -> DataFrame:
    return G.task_waves(_nodes(spark, root))


def transitive_dependents(spark: SparkSession, root: str) -> DataFrame:
    return G.transitive_dependents(_nodes(spark, root))


def blocked_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Pending tasks of all graphs that can never run, and what blocks them."""
    return G.blocked_tasks(_nodes(spark, root))


def session_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """The chain of tasks that determined how long each finished graph took."""
    return G.critical_paths(_nodes(spark, root), read_table(spark, root, "task_attempts"))


def dependency_inputs(spark: SparkSession, root: str) -> DataFrame:
    return G.dependency_inputs(_nodes(spark, root))


def task_states(spark: SparkSession, root: str) -> DataFrame:
    env = _envelopes(spark, root)
    return G.task_states(_nodes(spark, root), M.dispatches(env), M.results(env))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode the message log; undecodable entries are written to a quarantine."""
    env = _envelopes(spark, root)
    path = new_work_dir(spark, "messages")
    env.write.partitionBy("decoded").parquet(path + "/decoded")
    stored = spark.read.schema(
        "stream string, message_id string, schema_version string, payload_type string, trace_id string, "
        "produced_at timestamp, payload string, decoded boolean").parquet(path + "/decoded")
    M.quarantined(stored).write.parquet(path + "/quarantine")
    return stored.select(M.ENVELOPE_COLUMNS)


def match_task_results(spark: SparkSession, root: str, timeout_s: int = P.TASK_TIMEOUT_S) -> DataFrame:
    env = _envelopes(spark, root)
    return TK.match_task_results(M.dispatches(env), M.results(env), timeout_s)


def session_totals(spark: SparkSession, root: str) -> DataFrame:
    env = _envelopes(spark, root)
    return TK.session_totals(_latest_graphs(spark, root), M.dispatches(env), M.results(env))


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish every stored event once (first-arriving copy) as an envelope on the events
    stream, written as a folder of JSON-lines message files."""
    from agentlens.operators.events import distinct_events
    env = M.event_envelopes(distinct_events(read_table(spark, root, "agent_events")))
    path = new_work_dir(spark, "published") + "/agent_events"
    env.write.json(path)
    return spark.read.schema("stream string, schema_version string, payload_type string, payload string, "
                             "trace_id string, produced_at timestamp").json(path)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

SNAPSHOT_SQL = """
snapshot AS (
  SELECT * FROM (
    SELECT session_id,
           MIN(changed_at) FILTER (WHERE change_kind = 'create') AS created_at,
           MAX(changed_at) AS updated_at,
           COALESCE(arg_max(status, (changed_at, change_id))
                    FILTER (WHERE change_kind IN ('create', 'status') AND status IS NOT NULL), 'pending') AS status,
           arg_max(task_description, (changed_at, change_id))
             FILTER (WHERE change_kind = 'create' AND task_description IS NOT NULL) AS task_description,
           arg_max(task_graph_id, (changed_at, change_id))
             FILTER (WHERE change_kind = 'attach_graph' AND task_graph_id IS NOT NULL) AS task_graph_id,
           COALESCE(arg_max(initiator, (changed_at, change_id))
                    FILTER (WHERE change_kind = 'create' AND initiator IS NOT NULL), 'api') AS initiator,
           CAST(COALESCE(arg_max(total_tokens, (changed_at, change_id))
                FILTER (WHERE change_kind = 'totals' AND total_tokens IS NOT NULL), 0) AS BIGINT) AS total_tokens,
           CAST(COALESCE(arg_max(total_cost_usd, (changed_at, change_id))
                FILTER (WHERE change_kind = 'totals' AND total_cost_usd IS NOT NULL), 0) AS DECIMAL(18, 8))
             AS total_cost_usd,
           CAST(COALESCE(arg_max(total_latency_ms, (changed_at, change_id))
                FILTER (WHERE change_kind = 'totals' AND total_latency_ms IS NOT NULL), 0) AS DECIMAL(18, 2))
             AS total_latency_ms,
           COALESCE(arg_max(metadata, (changed_at, change_id))
                    FILTER (WHERE change_kind = 'create' AND metadata IS NOT NULL), '{}') AS metadata
    FROM session_changes GROUP BY session_id)
  WHERE created_at IS NOT NULL
)
"""

SESSION_SNAPSHOT_SQL = "WITH " + SNAPSHOT_SQL + "SELECT * FROM snapshot"

GET_SESSION_SQL = "WITH " + SNAPSHOT_SQL + """
SELECT session_id, created_at, updated_at, status, task_description, task_graph_id, initiator, total_tokens,
       total_cost_usd, total_latency_ms
FROM snapshot
WHERE session_id IN (SELECT baseline_session_id FROM session_pairs UNION SELECT target_session_id FROM session_pairs)
  AND session_id <> '00000000-0000-0000-0000-000000000000'
"""

LIST_SESSIONS_SQL = "WITH " + SNAPSHOT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, session_id) AS BIGINT) AS rank, session_id, created_at,
       status, task_description, total_tokens, total_cost_usd, total_latency_ms
FROM snapshot ORDER BY rank LIMIT 20
"""

INVOCATIONS_SQL = """
outcome_events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS copy_no
    FROM agent_events WHERE event_type IN ('tool_call_finished', 'tool_call_failed'))
  WHERE copy_no = 1
),
changes AS (
  SELECT json_extract_string(payload, '$.tool_call_id') AS invocation_id, session_id, agent_id,
         json_extract_string(payload, '$.tool_name') AS tool_name, emitted_at, event_type, payload,
         (server_received_at IS NULL, server_received_at, sequence_number, emitted_at, event_id) AS ord
  FROM outcome_events
),
invocations AS (
  SELECT invocation_id,
         arg_min_null(session_id, ord) AS session_id,
         arg_min_null(agent_id, ord) AS agent_id,
         arg_min_null(tool_name, ord) AS tool_name,
         '{}' AS args,
         arg_min_null(emitted_at, ord) AS started_at,
         arg_max_null(emitted_at, ord) AS finished_at,
         arg_max_null(CASE WHEN event_type = 'tool_call_finished'
                           THEN ROUND(CAST(json_extract_string(payload, '$.latency_ms') AS DECIMAL(38, 10)), 2)
                      END, ord)::DECIMAL(18, 2) AS latency_ms,
         CAST(0 AS BIGINT) AS prompt_tokens,
         arg_min_null(CASE WHEN event_type = 'tool_call_finished'
                           THEN COALESCE(CAST(json_extract_string(payload, '$.completion_tokens') AS BIGINT), 0)
                           ELSE 0 END, ord) AS completion_tokens,
         arg_min_null(CASE WHEN event_type = 'tool_call_finished'
                           THEN ROUND(COALESCE(CAST(json_extract_string(payload, '$.cost_usd') AS DECIMAL(38, 12)), 0), 8)
                           ELSE 0 END, ord)::DECIMAL(18, 8) AS cost_usd,
         arg_max_null(CASE WHEN event_type = 'tool_call_finished' THEN 'completed' ELSE 'failed' END, ord) AS status,
         arg_max_null(CASE WHEN event_type = 'tool_call_failed' THEN json_extract_string(payload, '$.error_message')
                      END, ord) AS error
  FROM changes WHERE invocation_id IS NOT NULL GROUP BY invocation_id
)
"""

UPSERT_INVOCATIONS_SQL = "WITH " + INVOCATIONS_SQL + "SELECT * FROM invocations"

GRAPHS_SQL = """
graphs AS (
  SELECT graph_id,
         arg_min_null(session_id, (written_at, session_id)) AS session_id,
         MIN(written_at) AS created_at,
         arg_max(status, (written_at, status, nodes)) AS status,
         arg_max(nodes, (written_at, status, nodes)) AS nodes,
         arg_min_null(adjacency, (written_at, session_id)) AS adjacency
  FROM task_graph_writes GROUP BY graph_id
),
nodes AS (
  SELECT g.graph_id, g.session_id, CAST(p.pos AS BIGINT) AS position,
         json_extract(g.nodes, '$[' || p.pos || ']') AS node
  FROM graphs g, LATERAL (SELECT unnest(range(CAST(COALESCE(json_array_length(g.nodes), 0) AS BIGINT))) AS pos) p
),
tasks AS (
  SELECT graph_id, session_id, position,
         json_extract_string(node, '$.task_id') AS task_id,
         json_extract_string(node, '$.task_type') AS task_type,
         json_extract_string(node, '$.agent_role') AS agent_role,
         json_extract_string(node, '$.description') AS description,
         COALESCE(CAST(json_extract(node, '$.dependencies') AS VARCHAR[]), []) AS dependencies,
         COALESCE(CAST(json_extract(node, '$.inputs') AS VARCHAR), '{}') AS inputs,
         COALESCE(CAST(json_extract(node, '$.outputs') AS VARCHAR), '{}') AS outputs,
         COALESCE(json_extract_string(node, '$.status'), 'pending') AS status,
         json_extract_string(node, '$.assigned_agent_id') AS assigned_agent_id,
         COALESCE(CAST(json_extract(node, '$.retry_count') AS BIGINT), 0) AS retry_count,
         COALESCE(CAST(json_extract(node, '$.max_retries') AS BIGINT), 3) AS max_retries
  FROM nodes
)
"""

UPSERT_TASK_GRAPHS_SQL = "WITH " + GRAPHS_SQL + """
SELECT graph_id, session_id, created_at, status, nodes, adjacency FROM graphs
"""

GRAPH_STATUS_SQL = "WITH " + GRAPHS_SQL + """
SELECT g.graph_id, g.session_id, CAST(COUNT(t.task_id) AS BIGINT) AS task_count,
       COALESCE(bool_and(t.status = 'completed'), true) AS is_complete,
       COALESCE(bool_or(t.status = 'failed'), false) AS has_failure
FROM graphs g LEFT JOIN tasks t USING (graph_id) GROUP BY g.graph_id, g.session_id
"""

READY_TASKS_SQL = "WITH " + GRAPHS_SQL + """,
edges AS (SELECT graph_id, task_id, unnest(dependencies) AS dependency_id FROM tasks)
SELECT DISTINCT t.graph_id, t.task_id, t.agent_role FROM tasks t
WHERE t.status = 'pending' AND NOT EXISTS (
  SELECT 1 FROM edges e JOIN tasks d ON d.graph_id = e.graph_id AND d.task_id = e.dependency_id
  WHERE e.graph_id = t.graph_id AND e.task_id = t.task_id AND d.status <> 'completed')
"""

TASK_EDGES_SQL = "WITH " + GRAPHS_SQL + """,
edges AS (SELECT DISTINCT graph_id, task_id, unnest(dependencies) AS dependency_id FROM tasks),
dependents AS (SELECT graph_id, dependency_id AS task_id, list_sort(list_distinct(list(task_id))) AS dependents
               FROM edges GROUP BY ALL)
SELECT e.graph_id, e.task_id, e.dependency_id,
       EXISTS (SELECT 1 FROM tasks k WHERE k.graph_id = e.graph_id AND k.task_id = e.dependency_id) AS known,
       COALESCE(d.dependents, []) AS dependents
FROM edges e LEFT JOIN dependents d ON d.graph_id = e.graph_id AND d.task_id = e.task_id
"""

ORPHAN_ROWS_SQL = "WITH " + SNAPSHOT_SQL + "," + INVOCATIONS_SQL + "," + GRAPHS_SQL + """
SELECT 'task_graphs' AS table_name, graph_id AS row_key, session_id FROM graphs
WHERE session_id NOT IN (SELECT session_id FROM snapshot WHERE session_id <> '00000000-0000-0000-0000-000000000000')
UNION ALL
SELECT 'tool_invocations', invocation_id, session_id FROM invocations
WHERE session_id NOT IN (SELECT session_id FROM snapshot WHERE session_id <> '00000000-0000-0000-0000-000000000000')
"""

PURGE_SESSIONS_SQL = "WITH " + SNAPSHOT_SQL + "," + INVOCATIONS_SQL + "," + GRAPHS_SQL + """,
ids AS (SELECT session_id FROM snapshot WHERE status = 'failed'),
marked AS (
  SELECT 'sessions' AS table_name, session_id IN (SELECT session_id FROM ids) AS removed FROM snapshot
  UNION ALL SELECT 'task_graphs', session_id IN (SELECT session_id FROM ids) FROM graphs
  UNION ALL SELECT 'task_nodes', session_id IN (SELECT session_id FROM ids) FROM tasks
  UNION ALL SELECT 'tool_invocations', session_id IN (SELECT session_id FROM ids) FROM invocations
)
SELECT table_name, CAST(COUNT(*) FILTER (WHERE NOT removed) AS BIGINT) AS kept_rows,
       CAST(COUNT(*) FILTER (WHERE removed) AS BIGINT) AS removed_rows
FROM marked GROUP BY table_name
"""

MESSAGES_SQL = """
entries AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stream, message_id) AS copy_no FROM message_log)
  WHERE copy_no = 1
),
envelopes AS (
  SELECT stream, message_id, COALESCE(schema_version, '1.0') AS schema_version, payload_type,
         COALESCE(trace_id, '') AS trace_id,
         CASE WHEN regexp_matches(trim(produced_at), '(?i)(z|[+-]\\d{2}(:?\\d{2})?)$')
              THEN TRY_CAST(trim(produced_at) AS TIMESTAMPTZ)
              ELSE TRY_CAST(trim(produced_at) || '+00:00' AS TIMESTAMPTZ) END AS produced_at,
         payload_type IS NOT NULL
           AND COALESCE(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS decoded,
         payload
  FROM entries
),
dispatches AS (
  SELECT message_id, produced_at, json_extract_string(payload, '$.session_id') AS session_id,
         json_extract_string(payload, '$.task_id') AS task_id,
         CAST(json_extract(payload, '$.retry_count') AS BIGINT) AS retry_count
  FROM (SELECT * FROM envelopes WHERE decoded AND payload_type = 'TaskDispatch')
),
results AS (
  SELECT message_id, produced_at, json_extract_string(payload, '$.session_id') AS session_id,
         json_extract_string(payload, '$.task_id') AS task_id,
         json_extract_string(payload, '$.status') AS status,
         CAST(json_extract(payload, '$.total_tokens') AS BIGINT) AS total_tokens,
         CAST(json_extract(payload, '$.cost_usd') AS DOUBLE) AS cost_usd
  FROM (SELECT * FROM envelopes WHERE decoded AND payload_type = 'TaskResult')
)
"""

DECODE_MESSAGES_SQL = "WITH " + MESSAGES_SQL + "SELECT * FROM envelopes"

MATCH_TASK_RESULTS_SQL = "WITH " + MESSAGES_SQL + """,
d AS (
  SELECT *, lead(produced_at) OVER (PARTITION BY session_id, task_id ORDER BY produced_at, message_id) AS next_at
  FROM dispatches WHERE produced_at IS NOT NULL
),
m AS (
  SELECT d.message_id AS dispatch_message_id, d.session_id, d.task_id, d.retry_count,
         arg_min(r.message_id, (r.produced_at, r.message_id)) AS result_message_id,
         arg_min(r.status, (r.produced_at, r.message_id)) AS status
  FROM d LEFT JOIN results r
    ON r.session_id = d.session_id AND r.task_id = d.task_id AND r.produced_at IS NOT NULL
   AND r.produced_at >= d.produced_at AND r.produced_at <= d.produced_at + INTERVAL 300 SECOND
   AND (d.next_at IS NULL OR r.produced_at < d.next_at)
  GROUP BY ALL
)
SELECT dispatch_message_id, session_id, task_id, retry_count, result_message_id,
       CASE WHEN result_message_id IS NULL THEN 'timed_out' ELSE status END AS outcome
FROM m
"""

SESSION_TOTALS_SQL = "WITH " + MESSAGES_SQL + "," + GRAPHS_SQL + """,
graph_state AS (
  SELECT g.graph_id, g.session_id,
         COALESCE(bool_and(t.status = 'completed'), true) AS complete,
         COALESCE(bool_or(t.status = 'failed'), false) AS failure
  FROM graphs g LEFT JOIN tasks t USING (graph_id) GROUP BY ALL
),
sessions AS (
  SELECT session_id, bool_and(complete) AS complete, bool_or(failure) AS failure FROM graph_state GROUP BY ALL
),
r AS (
  SELECT session_id, SUM(total_tokens) FILTER (WHERE status = 'completed') AS tokens,
         SUM(cost_usd) FILTER (WHERE status = 'completed') AS cost, MAX(produced_at) AS last_result
  FROM results GROUP BY ALL
),
d AS (SELECT session_id, MIN(produced_at) AS first_dispatch FROM dispatches GROUP BY ALL)
SELECT s.session_id,
       CASE WHEN complete THEN 'session_completed' ELSE 'session_failed' END AS event_type,
       CAST(CASE WHEN complete THEN COALESCE(tokens, 0) ELSE 0 END AS BIGINT) AS total_tokens,
       CAST(CASE WHEN complete THEN COALESCE(cost, 0) ELSE 0 END AS DOUBLE) AS total_cost_usd,
       CAST(CASE WHEN complete
                 THEN COALESCE(epoch_ms(last_result) - epoch_ms(first_dispatch), 0) ELSE 0 END AS DOUBLE)
         AS total_latency_ms,
       CASE WHEN complete THEN NULL ELSE 'terminal task failure' END AS failure_reason
FROM sessions s LEFT JOIN r USING (session_id) LEFT JOIN d USING (session_id)
WHERE complete OR failure
"""

TASK_TABLES_SQL = "WITH " + GRAPHS_SQL + """
SELECT graph_id, task_id, session_id, position, task_type, agent_role, description, dependencies, inputs, outputs,
       status, assigned_agent_id, retry_count, max_retries
FROM tasks
"""
