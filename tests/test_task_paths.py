"""Blocked tasks and critical paths of whole tables against plain versions of their definitions, and hand cases."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from agentlens.plans import state as ST
from tests.conftest import dataset_dirs

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def latest_tasks(root: str) -> dict[str, tuple[str, dict[str, dict]]]:
    """Session and tasks by id of every graph, read without Spark."""
    con = duckdb.connect()
    rows = con.execute(f"""SELECT graph_id, arg_min(session_id, (written_at, session_id)), arg_max(nodes, (written_at, status, nodes))
                           FROM read_parquet('{root}/task_graph_writes.parquet') GROUP BY graph_id""").fetchall()
    return {g: (s, {t["task_id"]: t | {"status": t.get("status") or "pending"} for t in json.loads(nodes)}) for g, s, nodes in rows}


def waits_for(tasks: dict[str, dict], task: str) -> set[str]:
    found, ahead = set(), [task]
    while ahead:
        for d in tasks[ahead.pop()].get("dependencies") or []:
            if d in tasks and d not in found:
                found.add(d)
                if tasks[d]["status"] == "pending":
                    ahead.append(d)
    return found


@pytest.mark.parametrize("root", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_blocked_tasks_of_all_graphs(spark, root):
    expected = set()
    for graph, (_, tasks) in latest_tasks(root).items():
        for name, task in tasks.items():
            if task["status"] != "pending":
                continue
            met = waits_for(tasks, name)
            failed, skipped = ({d for d in met if tasks[d]["status"] == s} for s in ("failed", "skipped"))
            cycle = any(tasks[d]["status"] == "pending" and d in waits_for(tasks, d) for d in met)
            if failed or skipped or cycle:
                expected.add((graph, name, task["agent_role"], bool(failed), bool(skipped), cycle, min(failed | skipped, default=None)))
    got = ST.blocked_tasks(spark, root).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("root", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_critical_paths_of_all_graphs(spark, root):
    rows = duckdb.connect().execute(f"""SELECT graph_id, task_id, epoch_us(min(started_at)),
        epoch_us(coalesce(min(ended_at) FILTER (status = 'completed'), max(ended_at) FILTER (status = 'failed')))
        FROM read_parquet('{root}/task_attempts.parquet') GROUP BY ALL""").fetchall()
    times = {(g, t): (start, end) for g, t, start, end in rows if end is not None}
    expected = set()
    for graph, (session, tasks) in latest_tasks(root).items():
        states = [t["status"] for t in tasks.values()]
        if not ("failed" in states or set(states) <= {"completed"}):
            continue
        path, choice = [], [t for t in tasks if (graph, t) in times]
        while choice:
            path.insert(0, min(choice, key=lambda t: (-times[graph, t][1], t)))
            end = times[graph, path[0]][1]
            choice = [d for d in set(tasks[path[0]].get("dependencies") or []) if d in tasks and (graph, d) in times and times[graph, d][1] < end]
        for i, task in enumerate(path):
            before = times[graph, path[i - 1]][1] if i else times[graph, task][0]
            expected.add((session, graph, i + 1, task, tasks[task]["agent_role"], times[graph, task][1], (times[graph, task][1] - before) / 1000))
    got = ST.session_critical_path(spark, root).selectExpr("session_id", "graph_id", "step", "task_id", "agent_role", "unix_micros(ended_at)", "elapsed_ms")
    assert {tuple(r) for r in got.collect()} == expected
