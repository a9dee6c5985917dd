"""Retry chains on hand-made calls: chains, branches, circles and links that don't count."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from agentlens.operators.retries import retry_chains

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
NIL = "00000000-0000-0000-0000-000000000000"


@pytest.fixture
def chains(spark):
    def run(calls: dict[str, str | None], links: list[tuple[str, str]], place=lambda call: ("s", "grep")):
        events = []
        for i, (call, outcome) in enumerate(calls.items()):
            session, tool = place(call)
            payload = json.dumps({"tool_name": tool, "tool_call_id": call})
            for k, kind in enumerate(["started", *([outcome] if outcome else [])]):
                events.append((f"e{i}-{k}", session, f"tool_call_{kind}", 0, T0 + dt.timedelta(seconds=k), payload))
        frame = spark.createDataFrame(events, "event_id string, session_id string, event_type string, sequence_number bigint, emitted_at timestamp, payload string")
        retries = spark.createDataFrame([(a, b, T0) for a, b in links], "tool_call_id string, retry_of string, reported_at timestamp")
        return {r.tool_call_id: (r.retries, r.retries_to_success, r.recovered) for r in retry_chains(frame, retries).collect()}
    return run


def test_fail_fail_success(chains):
    got = chains({"a": "failed", "b": "failed", "c": "finished"}, [("b", "a"), ("c", "b"), ("c", "b")])
    assert got == {"a": (2, 2, True), "b": (1, 1, True)}


def test_links_to_other_tools_sessions_and_unknown_calls_do_not_count(chains):
    places = {"a": ("s", "grep"), "b": ("s", "sed"), "c": ("t", "grep"), "d": ("s", "grep")}
    got = chains({"a": "failed", "b": "finished", "c": "finished", "d": None}, [("b", "a"), ("c", "a"), ("d", "a"), ("x", "a"), ("a", "a")], places.get)
    assert got == {"a": (1, None, False)}


def test_circles(chains):
    # a retries c retries b retries a; d and e hang on the circle, and x, y retry each other.
    calls = dict.fromkeys("abcdxy", "failed") | {"e": "finished"}
    got = chains(calls, [("a", "c"), ("c", "b"), ("b", "a"), ("d", "a"), ("e", "d"), ("x", "y"), ("y", "x")])
    assert got == {"a": (4, 2, True), "b": (4, 4, True), "c": (4, 3, True), "d": (1, 1, True), "x": (1, None, False), "y": (1, None, False)}


def test_long_chain_and_random_trees(chains):
    pick = random.Random(9)
    names = [f"c{i:03}" for i in range(400)]
    calls = {n: pick.choice(["failed", "failed", "failed", "finished", None]) for n in names}
    up = {names[i]: names[i - 1] if i < 200 else names[pick.randrange(i)] for i in range(1, 400)}
    steps: dict[str, list[int]] = {n: [] for n in names}
    retries = dict.fromkeys(names, 0)
    for name in names:
        at, distance = name, 0
        while at in up:
            at, distance = up[at], distance + 1
            retries[at] += 1
            if calls[name] == "finished":
                steps[at].append(distance)
    got = chains(calls, list(up.items()), lambda call: (NIL, "bash"))
    assert got == {n: (retries[n], min(steps[n], default=None), bool(steps[n])) for n in names if calls[n] == "failed"}
