"""Each report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from agentlens.plans import analytics as AN
from agentlens.plans import state as ST
from tests.bruteforce import canonical
from tests.conftest import dataset_dirs
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("root", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_task_tables_match_reference_sql_as_json(spark, root):
    actual = ST.task_tables(spark, root).toPandas()
    expected = duck(root).execute(ST.TASK_TABLES_SQL).df()
    for frame in (actual, expected):
        for c in ("inputs", "outputs"):
            frame[c] = frame[c].map(canonical)
    assert_same_rows(actual, expected)


# Running totals of the replay over whole tables; the display detail is free text and left out.
REPLAY_TOTALS_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY server_received_at NULLS LAST) AS k
                 FROM agent_events) WHERE k = 1
), x AS (
  SELECT session_id, event_id, event_type, sequence_number, emitted_at,
         CASE WHEN event_type = 'tool_call_finished'
              THEN COALESCE(CAST(json_extract_string(payload, '$.completion_tokens') AS BIGINT), 0) ELSE 0 END AS tok,
         CASE WHEN event_type = 'tool_call_finished'
              THEN COALESCE(CAST(json_extract_string(payload, '$.cost_usd') AS DOUBLE), 0) ELSE 0 END AS cost,
         CASE WHEN event_type = 'tool_call_finished' THEN 1 ELSE 0 END AS fin,
         CASE WHEN event_type = 'tool_call_failed' THEN 1 ELSE 0 END AS err
  FROM e
)
SELECT session_id,
       CAST(row_number() OVER w AS BIGINT) AS step, event_id, event_type,
       CAST(SUM(tok) OVER w AS BIGINT) AS tokens, SUM(cost) OVER w AS cost,
       CAST(SUM(fin) OVER w AS BIGINT) AS calls, CAST(SUM(err) OVER w AS BIGINT) AS errors
FROM x
WINDOW w AS (PARTITION BY session_id ORDER BY sequence_number, emitted_at, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


@pytest.mark.parametrize("root", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_replay_running_totals_match_sql(spark, root):
    actual = AN.session_replay(spark, root).drop("detail").toPandas()
    expected = duck(root).execute(REPLAY_TOTALS_SQL).df()
    assert_same_rows(actual, expected, tol=1e-9)
