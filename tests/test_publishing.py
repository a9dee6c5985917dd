"""Publishing: envelopes parse back to the events they carry, and transcript events are one
start per call and one outcome per pair, with ids shared by a call and its result."""

from __future__ import annotations

import json

import pytest

from agentlens.operators import transcripts as TR
from agentlens.operators.events import distinct_events
from agentlens.plans import state as ST
from agentlens.plans import transcripts as TP
from agentlens.sources.tables import read_table
from tests.conftest import dataset_dirs

ROOTS = dataset_dirs()[1:]


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_published_envelopes_round_trip(spark, root):
    envelopes = ST.publish_messages(spark, root).collect()
    events = {r.event_id: r for r in distinct_events(read_table(spark, root, "agent_events")).collect()}
    assert len(envelopes) == len(events)
    for env in envelopes:
        assert (env.stream, env.schema_version, env.payload_type, env.trace_id) == ("agent:events", "1.0", "Event", "")
        body = json.loads(env.payload)
        event = events[body["event_id"]]
        assert (body["session_id"], body["agent_id"], body["agent_role"], body["event_type"],
                body["sequence_number"]) == (event.session_id, event.agent_id, event.agent_role, event.event_type,
                                             event.sequence_number)
        stored = json.loads(event.payload)
        for key, value in stored.items():
            if key not in ("event_id", "session_id", "agent_id", "agent_role", "event_type", "sequence_number",
                           "emitted_at", "server_received_at"):
                assert body[key] == value, key


@pytest.mark.parametrize("root", ROOTS, ids=lambda p: p.rsplit("/", 1)[-1])
def test_transcript_events_cover_calls_and_pairs(spark, root):
    records = TR.parse_transcripts(read_table(spark, root, "transcript_lines"))
    runs = {r.run_id for r in read_table(spark, root, "agent_runs").select("run_id").collect()}
    calls = [r for r in records.filter("type = 'tool_call'").collect() if r.run_id in runs]
    pairs = [p for p in TR.pair_tool_calls(records).collect() if p.run_id in runs]
    events = TP.transcript_events(spark, root).collect()
    started = {(e.run_id, e.line_no): e for e in events if e.event_type == "tool_call_started"}
    outcomes = {(e.run_id, e.line_no): e for e in events if e.event_type != "tool_call_started"}
    assert len(started) == len(calls) and len(outcomes) == len(pairs) == len(events) - len(started)
    for p in pairs:
        out, start = outcomes[(p.run_id, p.result_line)], started[(p.run_id, p.call_line)]
        assert out.tool_call_id == start.tool_call_id and len(out.tool_call_id) == 36
        assert out.event_type == ("tool_call_failed" if p.failed else "tool_call_finished")
        if not p.failed:
            assert out.completion_tokens == p.tokens_out and out.latency_ms == p.latency_ms
        assert out.agent_id == f"{out.agent_role}-{out.session_id[:8]}"
