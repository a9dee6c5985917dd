"""Agent transcripts: the NDJSON output of many runs, parsed into typed records, tool calls
paired with their results, priced, and turned into events, spans and run summaries.

A run's lines are one group; all of it is window or aggregation work keyed by run (or by
run and call id), so no step holds more than one run's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.columns import (elapsed_ms, is_json_object, json_field, json_field_text,
                                         json_truthy, strip_ws, utc_day, uuid_from,
                                         with_strict_json)
from agentlens.functions.layout import spread
from agentlens.schemas import DEFAULT_INPUT_USD_PER_MTOK, DEFAULT_OUTPUT_USD_PER_MTOK, UUID_PATTERN

RECORD_TYPES = ["tool_call", "tool_result", "final_response"]

# Lines per chunk when records are paired (see pair_tool_calls).
PAIR_CHUNK_LINES = 4096


RECORD_COLUMNS = ["run_id", "line_no", "ts", "type", "call_id", "name", "args", "output", "latency_ms",
                  "error", "tokens_in", "tokens_out", "content", "total_tokens"]

PAIR_COLUMNS = ["run_id", "call_line", "result_line", "call_id", "tool_name", "latency_ms", "failed",
                "tokens_in", "tokens_out"]


def _typed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object with a known record type, with the parsed value."""
    text = lines.select("run_id", "line_no", "ts", strip_ws(F.col("line")).alias("_text"))
    typed = with_strict_json(text, "_text", "v").drop("_text").withColumn("type", json_field(F.col("v"), "type"))
    return typed.filter(is_json_object(F.col("v")) & F.col("type").isin(RECORD_TYPES))


def parse_transcripts(lines: DataFrame) -> DataFrame:
    """Typed records: lines that are one JSON object of a known type, up to and including the
    run's first final response. Blank, non-JSON, non-object, thinking and unknown lines are
    noise; a call's name defaults to ``unknown`` and its args to ``{}``."""
    # Parsing is row-local work: spread it over all cores when the input arrives in few
    # partitions. The cut after a run's first final response is a per-run aggregate (with
    # partial aggregation) joined back, so a run with very many lines is not one task; it is
    # found among the few lines that can be final responses (their text names the type, or
    # holds an escaped ASCII character that might spell it), so full lines are parsed once.
    # Fields are taken out before the join, so only those that a job uses are shuffled.
    spread_lines = spread(lines)
    v = F.col("v")
    is_call, is_result, is_final = (F.col("type") == t for t in RECORD_TYPES)
    records = _typed_lines(spread_lines).select(
        "run_id", "line_no", "ts", "type",
        json_field(v, "id").alias("call_id"),
        F.when(is_call, F.coalesce(json_field(v, "name"), F.lit("unknown"))).alias("name"),
        F.when(is_call, F.coalesce(json_field_text(v, "args"), F.lit("{}"))).alias("args"),
        F.when(is_result, json_field(v, "output")).alias("output"),
        F.when(is_result, json_field(v, "latency_ms", "double")).alias("latency_ms"),
        F.when(is_result, json_field_text(v, "error")).alias("error"),
        F.when(is_result, json_field(v, "tokens_in", "bigint")).alias("tokens_in"),
        F.when(is_result, json_field(v, "tokens_out", "bigint")).alias("tokens_out"),
        F.when(is_final, json_field(v, "content")).alias("content"),
        F.when(is_final, json_field(v, "total_tokens", "bigint")).alias("total_tokens"))
    candidates = spread_lines.filter(F.col("line").contains("final_response") | F.col("line").contains("\\u00"))
    finals = _typed_lines(candidates).filter(F.col("type") == "final_response").groupBy("run_id").agg(
        F.min("line_no").alias("_final"))
    return records.join(finals, "run_id", "left").filter(
        F.col("_final").isNull() | (F.col("line_no") <= F.col("_final"))).drop("_final")


def pair_tool_calls(records: DataFrame) -> DataFrame:
    """Pair each result with the pending call of its id in its run.

    A call makes its id pending (replacing an earlier pending call of that id) and a result
    consumes it, so a result pairs exactly when the previous record of the same run and id
    is a call. Latency is the reported value, or the elapsed time when that is missing or 0;
    a call failed when its ``error`` is truthy.
    The previous record is looked up per (run, id, chunk of lines); the first record of a chunk
    takes the last record of the nearest earlier chunk from a table with one row per chunk, so
    a run that reuses one id for very many lines is spread over many tasks.
    """
    key = ["run_id", "call_id"]
    cr = records.filter(F.col("type").isin("tool_call", "tool_result") & F.col("call_id").isNotNull()) \
        .withColumn("_chunk", F.floor(F.col("line_no") / PAIR_CHUNK_LINES))
    rec = F.struct(F.col("type").alias("type"), F.col("line_no").alias("line_no"), F.col("ts").alias("ts"),
                   F.col("name").alias("name"))
    inside = Window.partitionBy(*key, "_chunk").orderBy("line_no")
    local = cr.withColumn("_prev", F.lag(rec).over(inside))
    lasts = cr.groupBy(*key, "_chunk").agg(F.max_by(rec, F.col("line_no")).alias("_last"))
    # Only keys spanning several chunks carry anything; usually none do, and the small carry
    # table is then broadcast by the adaptive planner.
    carried = lasts.select(*key, "_chunk", F.lag("_last").over(Window.partitionBy(*key).orderBy("_chunk"))
                           .alias("_carry")).filter(F.col("_carry").isNotNull())
    linked = local.join(carried, [*key, "_chunk"], "left").withColumn("_p", F.coalesce("_prev", "_carry"))
    prev = linked.select("*", F.col("_p.type").alias("_ptype"), F.col("_p.line_no").alias("call_line"),
                         F.col("_p.ts").alias("call_ts"), F.col("_p.name").alias("tool_name"))
    pairs = prev.filter((F.col("type") == "tool_result") & (F.col("_ptype") == "tool_call"))
    reported = F.col("latency_ms")
    return pairs.select(
        "run_id", "call_line", F.col("line_no").alias("result_line"), "call_id", "tool_name",
        F.when(reported.isNotNull() & (reported != 0), reported)
        .otherwise(elapsed_ms("call_ts", "ts")).alias("latency_ms"),
        json_truthy(F.try_parse_json("error")).alias("failed"),
        F.coalesce(F.try_variant_get(F.try_parse_json("error"), "$", "string"), F.col("error")).alias("error_message"),
        F.coalesce("tokens_in", F.lit(0)).cast("bigint").alias("tokens_in"),
        F.coalesce("tokens_out", F.lit(0)).cast("bigint").alias("tokens_out"),
        F.col("call_ts"), F.col("ts").alias("result_ts"))


def price(tokens_in: F.Column, tokens_out: F.Column, input_rate: F.Column, output_rate: F.Column) -> F.Column:
    """USD for the tokens at per-million rates, rounded half up to 8 places."""
    raw = (tokens_in.cast("decimal(20,0)") * input_rate + tokens_out.cast("decimal(20,0)") * output_rate) \
        / F.lit(1000000)
    return F.round(raw, 8).cast("decimal(18,8)")


def price_calls(pairs: DataFrame, runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Pairs with their run's model and cost. Models match the price list exactly; unknown
    models use the default rates. The price list is a small catalogue: the planner broadcasts
    it when its measured size is under the broadcast threshold, else it is a shuffle join."""
    model = runs.select("run_id", "model", "session_id", "agent_role")
    rates = prices.select("model", F.col("input_usd_per_mtok").alias("_in"), F.col("output_usd_per_mtok").alias("_out"))
    j = pairs.join(model, "run_id", "left").join(rates, "model", "left")
    return j.withColumn("cost_usd", price(
        F.col("tokens_in"), F.col("tokens_out"),
        F.coalesce("_in", F.lit(DEFAULT_INPUT_USD_PER_MTOK).cast("decimal(9,3)")),
        F.coalesce("_out", F.lit(DEFAULT_OUTPUT_USD_PER_MTOK).cast("decimal(9,3)")))).drop("_in", "_out")


def repeated_calls(records: DataFrame, priced: DataFrame, runs: DataFrame) -> DataFrame:
    """Calls that a run made more than once with the same arguments, a row for each such group, with the time and cost of all but the first.

    Parsed arguments are written back as JSON with their keys in order and no spaces, so equal values have equal texts.
    Sums are of decimals: those of the first call are taken off the whole group's, which needs no look at a group's calls by line."""
    spent = priced.select("run_id", F.col("call_line").alias("line_no"), F.col("latency_ms").cast("decimal(28,9)").alias("latency"), "cost_usd", "failed")
    calls = records.where(F.col("type") == "tool_call").select("run_id", "line_no", F.col("name").alias("tool_name"), "args")

    def repeats(cost: str) -> F.Column:
        first = F.min_by(F.coalesce(cost, F.lit(0)), "line_no")
        return F.coalesce(F.sum(cost), F.lit(0)) - first

    groups = calls.join(spent, ["run_id", "line_no"], "left").groupBy("run_id", "tool_name", "args").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count("*").alias("calls"),
        F.count_if("failed").alias("failed_calls"), repeats("latency").cast("double").alias("repeat_latency_ms"),
        repeats("cost_usd").cast("decimal(38,8)").alias("repeat_cost_usd")).where(F.col("calls") > 1)
    return groups.join(runs.select("run_id", "session_id", "agent_role"), "run_id", "left").select(
        "run_id", "first_line", "last_line", "session_id", "agent_role", "tool_name", "args", "calls", "failed_calls",
        "repeat_latency_ms", "repeat_cost_usd")


def tool_spans(priced: DataFrame) -> DataFrame:
    """A span per paired call with its true start, end, latency and cost (failed calls too)."""
    return priced.select(
        "run_id", "result_line", F.concat(F.lit("tool_call/"), F.col("tool_name")).alias("span_name"),
        "agent_role", "tool_name", "session_id", F.col("call_ts").alias("start_ts"),
        F.col("result_ts").alias("end_ts"), "latency_ms", "cost_usd", "failed")


def run_summaries(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run (runs without lines included): final content and tokens from the first final
    response, and the number of calls made, unanswered ones included."""
    per = records.groupBy("run_id").agg(
        F.min_by(F.struct("content", "total_tokens", "ts"),
                 F.when(F.col("type") == "final_response", F.col("line_no"))).alias("_f"),
        F.count_if(F.col("type") == "final_response").alias("_finals"),
        F.count_if(F.col("type") == "tool_call").alias("tool_calls"))
    j = runs.join(per, "run_id", "left")
    return j.select(
        "run_id", "session_id", "task_id", "agent_role", "model", "error",
        (F.coalesce("_finals", F.lit(0)) > 0).alias("has_final"),
        F.coalesce(F.col("_f.content"), F.lit("")).alias("final_content"),
        F.coalesce(F.col("_f.total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce("tool_calls", F.lit(0)).cast("bigint").alias("tool_calls"),
        F.col("_f.ts").alias("final_ts"))


def stable_call_id(run_id: F.Column, call_id: F.Column, call_line: F.Column) -> F.Column:
    """The call id when it is a UUID, else a UUID-shaped hash of run, id and call line, so a
    call and its result carry the same id and reruns give the same id."""
    return F.when(call_id.rlike(UUID_PATTERN), call_id).otherwise(uuid_from(run_id, call_id, call_line))


def transcript_events(records: DataFrame, priced: DataFrame, runs: DataFrame) -> DataFrame:
    """Tool-call events of every run: a start per call (unanswered and replaced ones too) at
    its line, and a finish or failure per pair at the result line, priced."""
    meta = runs.select("run_id", "session_id", "agent_role",
                       F.concat_ws("-", "agent_role", F.substring("session_id", 1, 8)).alias("agent_id"))
    calls = records.filter(F.col("type") == "tool_call").join(meta, "run_id").select(
        "run_id", "line_no", "session_id", "agent_id", "agent_role",
        F.lit("tool_call_started").alias("event_type"), F.col("name").alias("tool_name"),
        F.lit(None).cast("double").alias("latency_ms"), F.lit(None).cast("bigint").alias("completion_tokens"),
        F.lit(None).cast("decimal(18,8)").alias("cost_usd"), F.lit(None).cast("string").alias("error_message"),
        stable_call_id(F.col("run_id"), F.col("call_id"), F.col("line_no")).alias("tool_call_id"),
        F.col("ts").alias("emitted_at"))
    failed = F.col("failed")
    outcomes = priced.join(meta.select("run_id", "agent_id"), "run_id").select(
        "run_id", F.col("result_line").alias("line_no"), "session_id", "agent_id", "agent_role",
        F.when(failed, F.lit("tool_call_failed")).otherwise(F.lit("tool_call_finished")).alias("event_type"),
        "tool_name",
        F.when(~failed, F.col("latency_ms")).alias("latency_ms"),
        F.when(~failed, F.col("tokens_out")).alias("completion_tokens"),
        F.when(~failed, F.col("cost_usd")).alias("cost_usd"),
        F.when(failed, F.col("error_message")).alias("error_message"),
        stable_call_id(F.col("run_id"), F.col("call_id"), F.col("call_line")).alias("tool_call_id"),
        F.col("result_ts").alias("emitted_at"))
    return calls.unionByName(outcomes)


def event_records_of(events: DataFrame) -> DataFrame:
    """Transcript events in the event-log shape, with ids derived from run and line so that
    publishing a run again yields the same ids."""
    payload = F.to_json(F.struct(
        "event_id", "session_id", "agent_id", "agent_role", "event_type", "tool_name", "tool_call_id",
        "latency_ms", "completion_tokens", F.col("cost_usd").cast("double").alias("cost_usd"),
        F.date_format("emitted_at", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("emitted_at"),
        F.when(F.col("event_type") == "tool_call_failed", F.lit("tool_error")).alias("error_type"), "error_message"))
    return events.withColumn("event_id", uuid_from(F.lit("transcript"), "run_id", "line_no")) \
        .withColumn("payload", payload)


def model_cost_by_day(priced: DataFrame) -> DataFrame:
    """Daily spend, tokens and failures per model (as written on the run)."""
    return priced.groupBy("model", utc_day("result_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("failed").alias("failed_calls"),
        F.sum("tokens_in").cast("bigint").alias("tokens_in"),
        F.sum("tokens_out").cast("bigint").alias("tokens_out"),
        F.sum("cost_usd").cast("decimal(38,8)").alias("cost_usd"))
