"""Plain-Python reference versions of the transcript, role-output and task-graph jobs,
written directly from their definitions, to test the Spark jobs against."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

RECORD_TYPES = {"tool_call", "tool_result", "final_response"}


def strict_loads(text: str):
    """``json.loads`` that also refuses repeated keys and NaN/Infinity."""
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def constant(_):
        raise ValueError("non-standard constant")

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)


def canonical(text):
    """JSON text in a canonical spelling (sorted keys), or None."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True)


def truthy(value) -> bool:
    return bool(value)


def records(lines: pd.DataFrame) -> list[dict]:
    out = []
    for run_id, group in lines.sort_values(["run_id", "line_no"]).groupby("run_id", sort=False):
        for row in group.itertuples(index=False):
            try:
                obj = strict_loads(row.line.strip())
            except (ValueError, TypeError):
                continue
            if not isinstance(obj, dict) or obj.get("type") not in RECORD_TYPES:
                continue
            out.append({"run_id": run_id, "line_no": int(row.line_no), "ts": row.ts, "type": obj["type"], "obj": obj})
            if obj["type"] == "final_response":
                break
    return out


def _str(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def record_rows(recs: list[dict]) -> pd.DataFrame:
    rows = []
    for r in recs:
        o, t = r["obj"], r["type"]
        rows.append({
            "run_id": r["run_id"], "line_no": r["line_no"], "ts": r["ts"], "type": t,
            "call_id": _str(o.get("id")),
            "name": (o.get("name") if o.get("name") is not None else "unknown") if t == "tool_call" else None,
            "args": (json.dumps(o["args"]) if o.get("args") is not None else "{}") if t == "tool_call" else None,
            "output": _str(o.get("output")) if t == "tool_result" else None,
            "latency_ms": float(o["latency_ms"]) if t == "tool_result" and o.get("latency_ms") is not None else None,
            "error": json.dumps(o["error"]) if t == "tool_result" and o.get("error") is not None else None,
            "tokens_in": o.get("tokens_in") if t == "tool_result" else None,
            "tokens_out": o.get("tokens_out") if t == "tool_result" else None,
            "content": _str(o.get("content")) if t == "final_response" else None,
            "total_tokens": o.get("total_tokens") if t == "final_response" else None,
        })
    return pd.DataFrame(rows)


def pairs(recs: list[dict]) -> list[dict]:
    out = []
    pending: dict[tuple, dict] = {}
    for r in recs:
        o = r["obj"]
        cid = _str(o.get("id"))
        if cid is None:
            continue
        key = (r["run_id"], cid)
        if r["type"] == "tool_call":
            pending[key] = r
        elif r["type"] == "tool_result" and key in pending:
            call = pending.pop(key)
            elapsed = (pd.Timestamp(r["ts"]) - pd.Timestamp(call["ts"])).value / 1e6
            lat = o.get("latency_ms")
            out.append({
                "run_id": r["run_id"], "call_line": call["line_no"], "result_line": r["line_no"], "call_id": cid,
                "tool_name": call["obj"].get("name") if call["obj"].get("name") is not None else "unknown",
                "latency_ms": float(lat) if lat not in (None, 0) else elapsed,
                "failed": truthy(o.get("error")),
                "tokens_in": int(o.get("tokens_in") or 0), "tokens_out": int(o.get("tokens_out") or 0),
                "elapsed_ms": elapsed,
            })
    return out


def price(tokens_in: int, tokens_out: int, model: str | None, prices: dict) -> Decimal:
    rate_in, rate_out = prices.get(model, (Decimal("1.25"), Decimal("10.0")))
    raw = Decimal(tokens_in) / Decimal(1_000_000) * rate_in + Decimal(tokens_out) / Decimal(1_000_000) * rate_out
    return raw.quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


def without_fence(content: str) -> str:
    """The text inside a leading code fence; its end may be missing."""
    text = content.strip()
    fenced = re.fullmatch(r"```[^\n]*(?:\n(.*?))??(?:\n```)?", text, re.DOTALL)
    return (fenced[1] or "") if fenced else text


def fallback(role: str, text: str) -> dict:
    if role == "planner":
        return {"raw_output": text, "task_graph": {"nodes": []}}
    if role == "researcher":
        return {"raw_output": text, "findings": [], "context_for_executor": text}
    if role == "executor":
        return {"raw_output": text, "patches": [], "commands_to_run": []}
    if role == "verifier":
        return {"raw_output": text, "verdict": "fail",
                "issues": [{"severity": "error", "message": "Verifier returned non-JSON output"}],
                "test_results": {"passed": 0, "failed": 0, "errors": 1}}
    return {"raw_output": text}


def role_output(role: str, content: str) -> tuple[bool, bool, object]:
    text = without_fence(content)
    try:
        value = strict_loads(text)
    except ValueError:
        return False, False, fallback(role, text)
    return True, isinstance(value, dict), value


# --- task graphs ---------------------------------------------------------------------------

def latest_nodes(writes: pd.DataFrame) -> dict[str, list[dict]]:
    """Per graph the parsed nodes of its latest save, defaults filled in."""
    out = {}
    for gid, g in writes.groupby("graph_id"):
        last = g.sort_values(["written_at", "status", "nodes"]).iloc[-1]
        try:
            nodes = json.loads(last["nodes"])
        except (TypeError, ValueError):
            nodes = []
        fixed = []
        for n in nodes if isinstance(nodes, list) else []:
            n = dict(n)
            n["status"] = n.get("status") or "pending"
            n["retry_count"] = n.get("retry_count") if n.get("retry_count") is not None else 0
            n["max_retries"] = n.get("max_retries") if n.get("max_retries") is not None else 3
            n["dependencies"] = n.get("dependencies") or []
            fixed.append(n)
        out[gid] = fixed
    return out


def waves(nodes: list[dict]) -> dict[str, int | None]:
    ids = {n["task_id"] for n in nodes}
    deps = {n["task_id"]: {d for d in n["dependencies"] if d in ids} for n in nodes}
    wave: dict[str, int | None] = {}
    changed = True
    while changed:
        changed = False
        for t, ds in deps.items():
            if t in wave:
                continue
            if all(d in wave for d in ds):
                wave[t] = 0 if not ds else 1 + max(wave[d] for d in ds)
                changed = True
    return {t: wave.get(t) for t in deps}


def dependents(nodes: list[dict]) -> dict[str, tuple[int, int]]:
    ids = {n["task_id"] for n in nodes}
    children = defaultdict(set)
    for n in nodes:
        for d in n["dependencies"]:
            if d in ids:
                children[d].add(n["task_id"])
    out = {}
    for t in ids:
        seen, stack = set(), list(children[t])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(children[x])
        out[t] = (len(children[t] - {t}), len(seen - {t}))
    return out


def dependency_inputs(nodes: list[dict]) -> dict[str, dict]:
    by_id = {}
    for n in nodes:
        by_id.setdefault(n["task_id"], n)
    out = {}
    for n in nodes:
        merged = dict(json.loads(json.dumps(n.get("inputs") or {}))) if isinstance(n.get("inputs"), dict) else {}
        for d in n["dependencies"]:
            dep = by_id.get(d)
            if dep is not None and isinstance(dep.get("outputs"), dict) and dep["outputs"]:
                merged[f"{dep['agent_role']}_outputs"] = dep["outputs"]
        out[n["task_id"]] = merged
    return out
