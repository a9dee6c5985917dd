"""Transcript jobs against a plain-Python version of their definitions, and hand cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest

from agentlens.operators import roles as RO
from agentlens.operators import transcripts as TR
from agentlens.plans import transcripts as PT
from tests import bruteforce as BF
from tests.conftest import dataset_dirs
from tests.helpers import assert_same_rows

ROOTS = dataset_dirs()[1:]


def _table(spark, root, name):
    from agentlens.sources.tables import read_table
    return read_table(spark, root, name)


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_parse_transcripts_matches_python(spark, root):
    lines = _table(spark, root, "transcript_lines").toPandas()
    expected = BF.record_rows(BF.records(lines))
    actual = PT.parse_transcripts(spark, root).toPandas()
    for frame in (actual, expected):
        for c in ("args", "error"):
            frame[c] = frame[c].map(BF.canonical)
    assert_same_rows(actual[expected.columns], expected)


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_pairs_and_prices_match_python(spark, root):
    lines = _table(spark, root, "transcript_lines").toPandas()
    runs = _table(spark, root, "agent_runs").toPandas()
    prices = {r.model: (Decimal(str(r.input_usd_per_mtok)), Decimal(str(r.output_usd_per_mtok)))
              for r in _table(spark, root, "model_prices").toPandas().itertuples()}
    model = dict(zip(runs.run_id, runs.model))
    expected = pd.DataFrame(BF.pairs(BF.records(lines)))
    actual = PT.pair_tool_calls(spark, root).toPandas()
    assert_same_rows(actual, expected[actual.columns])
    priced = PT.price_calls(spark, root).toPandas()
    want = pd.DataFrame([{"run_id": p["run_id"], "result_line": p["result_line"], "model": model.get(p["run_id"]),
                          "tokens_in": p["tokens_in"], "tokens_out": p["tokens_out"],
                          "cost_usd": BF.price(p["tokens_in"], p["tokens_out"], model.get(p["run_id"]), prices)}
                         for p in BF.pairs(BF.records(lines))])
    assert_same_rows(priced, want, tol=0)


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_run_summaries_and_role_outputs_match_python(spark, root):
    lines = _table(spark, root, "transcript_lines").toPandas()
    runs = _table(spark, root, "agent_runs").toPandas()
    recs = BF.records(lines)
    finals = {r["run_id"]: r for r in recs if r["type"] == "final_response"}
    calls = pd.Series([r["run_id"] for r in recs if r["type"] == "tool_call"]).value_counts().to_dict()
    summaries = PT.run_summaries(spark, root).toPandas()
    want = []
    for r in runs.itertuples():
        f = finals.get(r.run_id)
        content = f["obj"].get("content") if f else None
        want.append({"run_id": r.run_id, "session_id": r.session_id, "agent_role": r.agent_role, "model": r.model,
                     "has_final": f is not None, "final_content": content if content is not None else "",
                     "total_tokens": (f["obj"].get("total_tokens") or 0) if f else 0,
                     "tool_calls": calls.get(r.run_id, 0)})
    assert_same_rows(summaries, pd.DataFrame(want))

    outputs = PT.parse_role_outputs(spark, root).toPandas()
    role = dict(zip(runs.run_id, runs.agent_role))
    got = {r.run_id: (r.parse_ok, r.is_object, json.loads(r.output)) for r in outputs.itertuples()}
    expected = {}
    for run_id, f in finals.items():
        if run_id not in role:
            continue
        content = f["obj"].get("content")
        expected[run_id] = BF.role_output(role[run_id], content if isinstance(content, str) else "")
    assert got == expected

    results = PT.task_results(spark, root).toPandas()
    status = dict(zip(results.run_id, results.status))
    for r in runs.itertuples():
        ok, obj, _ = expected.get(r.run_id, (False, False, None))
        failed = r.error is not None or (ok and not obj)
        assert status[r.run_id] == ("failed" if failed else "completed"), r.run_id


def _lines(spark, rows):
    base = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    data = [(run, i, base + dt.timedelta(seconds=s), line) for run, i, s, line in rows]
    return spark.createDataFrame(data, "run_id string, line_no bigint, ts timestamp, line string")


def test_call_call_result_result_pairs_second_call_with_first_result(spark):
    rows = [("r", 0, 0, '{"type":"tool_call","id":"a","name":"t1"}'),
            ("r", 1, 1, '{"type":"tool_call","id":"a","name":"t2"}'),
            ("r", 2, 2, '{"type":"tool_result","id":"a","latency_ms":5}'),
            ("r", 3, 3, '{"type":"tool_result","id":"a","latency_ms":7}')]
    got = TR.pair_tool_calls(TR.parse_transcripts(_lines(spark, rows))).collect()
    assert [(r.call_line, r.result_line, r.tool_name) for r in got] == [(1, 2, "t2")]


def test_zero_latency_and_empty_error_use_elapsed_time_and_finish(spark):
    rows = [("r", 0, 0, '{"type":"tool_call","id":"a","name":"t"}'),
            ("r", 1, 3, '{"type":"tool_result","id":"a","latency_ms":0,"error":""}'),
            ("r", 2, 4, '{"type":"tool_call","id":"b","name":"t"}'),
            ("r", 3, 5, '{"type":"tool_result","id":"b","error":{"code":1}}')]
    got = {r.call_id: r for r in TR.pair_tool_calls(TR.parse_transcripts(_lines(spark, rows))).collect()}
    assert got["a"].latency_ms == 3000.0 and got["a"].failed is False
    assert got["b"].latency_ms == 1000.0 and got["b"].failed is True


def test_noise_and_lines_after_the_final_response_are_skipped(spark):
    rows = [("r", 0, 0, "   "), ("r", 1, 0, "not json"), ("r", 2, 0, "[1, 2]"),
            ("r", 3, 0, '{"type":"thinking","text":"hmm"}'), ("r", 4, 0, '{"type":"tool_call","id":"a"} trailing'),
            ("r", 5, 0, '  {"type":"tool_call","id":"a"}  '), ("r", 6, 0, '{"type":"final_response","content":"x"}'),
            ("r", 7, 0, '{"type":"tool_call","id":"b"}')]
    got = TR.parse_transcripts(_lines(spark, rows)).collect()
    assert [(r.line_no, r.type, r.name, r.args) for r in got] == [(5, "tool_call", "unknown", "{}"),
                                                                 (6, "final_response", None, None)]


def test_unknown_model_uses_default_price(spark):
    pairs = spark.createDataFrame([("r", 1, 1000, 500)], "run_id string, result_line bigint, tokens_in bigint, tokens_out bigint")
    runs = spark.createDataFrame([("r", "s", "executor", "no-such-model")], "run_id string, session_id string, agent_role string, model string")
    prices = spark.createDataFrame([("known", Decimal("1.000"), Decimal("2.000"))],
                                   "model string, input_usd_per_mtok decimal(9,3), output_usd_per_mtok decimal(9,3)")
    assert TR.price_calls(pairs, runs, prices).collect()[0].cost_usd == Decimal("0.00625000")


def _outputs(spark, rows):
    df = spark.createDataFrame([(f"r{i}", "s", "t", role, "m", None, True, content, 0, 0, None)
                                for i, (role, content) in enumerate(rows)],
                               "run_id string, session_id string, task_id string, agent_role string, model string, "
                               "error string, has_final boolean, final_content string, total_tokens bigint, "
                               "tool_calls bigint, final_ts timestamp")
    return df, RO.parse_role_outputs(df)


def test_role_outputs_fences_prose_and_non_objects(spark):
    rows = [("planner", '```json\n{"summary": "s"}\n```'), ("planner", '```\n{"summary": "s"}'),
            ("executor", '{"patches": []} and then some prose'), ("verifier", "{}"), ("verifier", "[1]")]
    summaries, outputs = _outputs(spark, rows)
    got = {r.run_id: r for r in outputs.collect()}
    assert json.loads(got["r0"].output) == {"summary": "s"} and got["r0"].parse_ok
    assert json.loads(got["r1"].output) == {"summary": "s"}
    assert not got["r2"].parse_ok
    assert json.loads(got["r2"].output)["commands_to_run"] == []
    assert got["r3"].is_object and got["r4"].parse_ok and not got["r4"].is_object
    status = {r.run_id: r.status for r in RO.task_results(summaries).collect()}
    assert status["r3"] == "completed" and status["r4"] == "failed"
    feedback = {r.run_id: r for r in RO.verifier_feedback(outputs).collect()}
    assert (feedback["r3"].verdict, feedback["r3"].issue_count, feedback["r3"].tests_passed) == ("fail", 0, None)
    assert "r4" not in feedback


def test_verifier_fallback_counts(spark):
    _, outputs = _outputs(spark, [("verifier", "looks fine to me")])
    fb = RO.verifier_feedback(outputs).collect()[0]
    assert (fb.verdict, fb.issue_count, fb.tests_passed, fb.tests_failed, fb.tests_errors) == ("fail", 1, 0, 0, 1)


def test_escaped_final_response_still_ends_the_run(spark):
    rows = [("r", 0, 0, '{"type":"tool_call","id":"a"}'),
            ("r", 1, 0, '{"type":"final\\u005fresponse","content":"done"}'),
            ("r", 2, 0, '{"type":"tool_call","id":"b"}')]
    got = TR.parse_transcripts(_lines(spark, rows)).collect()
    assert [(r.line_no, r.type) for r in got] == [(0, "tool_call"), (1, "final_response")]


def test_pairing_across_line_chunks_matches_python(spark, sf001, monkeypatch):
    monkeypatch.setattr(TR, "PAIR_CHUNK_LINES", 2)
    lines = _table(spark, sf001, "transcript_lines").toPandas()
    expected = pd.DataFrame(BF.pairs(BF.records(lines)))
    actual = TR.pair_tool_calls(TR.parse_transcripts(_table(spark, sf001, "transcript_lines"))) \
        .select(TR.PAIR_COLUMNS).toPandas()
    assert_same_rows(actual, expected[actual.columns])


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_handoffs_and_first_pass_match_python(spark, root):
    lines = _table(spark, root, "transcript_lines").toPandas()
    runs = _table(spark, root, "agent_runs").toPandas()
    finals = {r["run_id"]: r for r in BF.records(lines) if r["type"] == "final_response"}
    parsed = {}
    for r in runs.itertuples():
        f = finals.get(r.run_id)
        if f is not None:
            content = f["obj"].get("content")
            parsed[r.run_id] = BF.role_output(r.agent_role, content if isinstance(content, str) else "") + (f["ts"],)
    nxt = {"planner": ("researcher", "task_graph"), "researcher": ("executor", "evidence_bundle"),
           "executor": ("verifier", "patch_set")}
    got = {r.run_id: r for r in PT.handoffs(spark, root).collect()}
    for r in runs.itertuples():
        if r.agent_role not in nxt:
            assert r.run_id not in got
            continue
        h = got[r.run_id]
        ok, obj, value, _ = parsed.get(r.run_id, (False, False, None, None))
        failed = r.error is not None or (ok and not obj)
        assert (h.to_role, h.artifact_type, h.artifact_ref, h.status) == \
            (*nxt[r.agent_role], r.task_id, "failed" if failed else "completed")
        if r.agent_role == "executor":
            doc = value if isinstance(value, dict) else {}
            count = (lambda k: len(doc[k]) if isinstance(doc.get(k), list) else 0)
            assert (h.patch_count, h.command_count) == (count("patches"), count("commands_to_run"))
        else:
            assert h.patch_count is None and h.command_count is None

    as_of = pd.Timestamp("2026-11-01T00:00:00Z")
    first = {}
    for r in runs.itertuples():
        if r.agent_role != "verifier" or r.run_id not in parsed:
            continue
        ok, obj, value, ts = parsed[r.run_id]
        if ok and not obj:
            continue
        verdict = value.get("verdict", "fail") if isinstance(value, dict) else "fail"
        stamp = pd.Timestamp(ts)
        key = (stamp.tz_localize("UTC") if stamp.tzinfo is None else stamp.tz_convert("UTC"), r.run_id)
        if r.session_id not in first or key < first[r.session_id][0]:
            first[r.session_id] = (key, verdict)
    inside = [v for (t, _), v in first.values() if as_of - pd.Timedelta(hours=24) <= t <= as_of]
    row = PT.slo_executor_first_pass(spark, root).collect()[0]
    assert (row.total_events, row.good_events) == (len(inside), sum(v == "pass" for v in inside))


@pytest.mark.parametrize("root", dataset_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_repeated_calls_equal_a_plain_version(spark, root):
    records = [r.asDict() for r in PT.parse_transcripts(spark, root).where("type = 'tool_call'").collect()]
    spent = {(r.run_id, r.call_line): r for r in PT._priced(spark, root).collect()}
    groups: dict = {}
    for r in sorted(records, key=lambda r: r["line_no"]):
        groups.setdefault((r["run_id"], r["name"], json.dumps(json.loads(r["args"]), sort_keys=True)), []).append(r["line_no"])
    expected = {}
    for (run, name, args), lines in groups.items():
        if len(lines) > 1:
            again = [spent[run, n] for n in lines[1:] if (run, n) in spent]
            failed = sum(spent[run, n].failed for n in lines if (run, n) in spent)
            expected[run, lines[0]] = (lines[-1], name, len(lines), failed, round(sum(p.latency_ms for p in again), 6), float(sum(p.cost_usd for p in again)))
    got = {(r.run_id, r.first_line): (r.last_line, r.tool_name, r.calls, r.failed_calls, round(r.repeat_latency_ms, 6), float(r.repeat_cost_usd))
           for r in PT.repeated_tool_calls(spark, root).collect()}
    assert got == expected


def test_equal_arguments_may_differ_in_spacing_and_key_order(spark):
    args = ['{"a": 1, "b": [1, 2]}', '{"b":[1,2],"a":1}', '{"a": 1, "b": [2, 1]}', '{"A": 1, "b": [1, 2]}']
    lines = [("r", i, None, f'{{"type": "tool_call", "id": "{i}", "name": "t", "args": {a}}}') for i, a in enumerate(args)]
    records = TR.parse_transcripts(spark.createDataFrame(lines, "run_id string, line_no bigint, ts timestamp, line string"))
    runs = spark.createDataFrame([("r", "s", "executor", "m")], "run_id string, session_id string, agent_role string, model string")
    priced = TR.price_calls(TR.pair_tool_calls(records), runs, spark.createDataFrame(
        [], "model string, input_usd_per_mtok decimal(9,3), output_usd_per_mtok decimal(9,3)"))
    got = TR.repeated_calls(records, priced, runs).collect()
    assert [(r.first_line, r.last_line, r.calls, r.repeat_latency_ms, r.repeat_cost_usd) for r in got] == [(0, 1, 2, 0.0, 0)]
