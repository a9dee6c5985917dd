"""The sessions table, folded from its change log, and the foreign-key checks around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.ranking import top_k
from agentlens.schemas import NIL_SESSION

SESSION_COLUMNS = ["session_id", "created_at", "updated_at", "status", "task_description",
                   "task_graph_id", "initiator", "total_tokens", "total_cost_usd",
                   "total_latency_ms", "metadata"]


def _latest(column: str, kinds: list[str]) -> F.Column:
    """The value of the latest change (by time, then change id) of ``kinds`` that sets ``column``."""
    sets = F.col("change_kind").isin(kinds) & F.col(column).isNotNull()
    return F.max_by(F.col(column), F.when(sets, F.struct("changed_at", "change_id"))).alias(column)


def session_snapshot(changes: DataFrame) -> DataFrame:
    """Current session rows: last write wins per column; sessions never created are ignored.

    Status comes from create and status changes, description, initiator and metadata from
    the create, the graph id from attach-graph changes and the totals from totals changes,
    whatever their order relative to the create. One aggregation per session, with partial
    aggregation, so a session with a very long change log does not stall a task.
    """
    g = changes.groupBy("session_id").agg(
        F.min(F.when(F.col("change_kind") == "create", F.col("changed_at"))).alias("created_at"),
        F.max("changed_at").alias("updated_at"),
        _latest("status", ["create", "status"]),
        _latest("task_description", ["create"]),
        _latest("task_graph_id", ["attach_graph"]),
        _latest("initiator", ["create"]),
        _latest("total_tokens", ["totals"]),
        _latest("total_cost_usd", ["totals"]),
        _latest("total_latency_ms", ["totals"]),
        _latest("metadata", ["create"]),
    )
    return g.filter(F.col("created_at").isNotNull()).select(
        "session_id", "created_at", "updated_at",
        F.coalesce("status", F.lit("pending")).alias("status"),
        "task_description", "task_graph_id",
        F.coalesce("initiator", F.lit("api")).alias("initiator"),
        F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce("total_cost_usd", F.lit(0)).cast("decimal(18,8)").alias("total_cost_usd"),
        F.coalesce("total_latency_ms", F.lit(0)).cast("decimal(18,2)").alias("total_latency_ms"),
        F.coalesce("metadata", F.lit("{}")).alias("metadata"))


def get_session(snapshot: DataFrame, ids: DataFrame) -> DataFrame:
    """Full rows of the requested session ids (exact match); unknown ids and the nil session
    of anonymous reports give no row."""
    wanted = ids.select(F.col(ids.columns[0]).alias("session_id")).distinct() \
        .filter(F.col("session_id") != NIL_SESSION)
    return snapshot.join(wanted, "session_id", "left_semi")


def list_sessions(snapshot: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of sessions, newest first, with its 1-based rank in the full order."""
    page = top_k(snapshot, [F.col("created_at").desc(), F.col("session_id").asc()], limit, offset)
    return page.select("rank", "session_id", "created_at", "status", "task_description",
                       "total_tokens", "total_cost_usd", "total_latency_ms")


def known_sessions(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("session_id").filter(F.col("session_id") != NIL_SESSION)


def orphan_rows(snapshot: DataFrame, graphs: DataFrame, invocations: DataFrame) -> DataFrame:
    """Graphs and tool invocations whose session is not a known session."""
    known = known_sessions(snapshot)
    g = graphs.select(F.lit("task_graphs").alias("table_name"), F.col("graph_id").alias("row_key"), "session_id")
    i = invocations.select(F.lit("tool_invocations").alias("table_name"),
                           F.col("invocation_id").alias("row_key"), "session_id")
    rows = g.unionByName(i)
    # The nil session is never known and may hold a large share of the rows: they need no join.
    nil = F.coalesce(F.col("session_id") == NIL_SESSION, F.lit(True))
    return rows.filter(~nil).join(known, "session_id", "left_anti").unionByName(rows.filter(nil)) \
        .select("table_name", "row_key", "session_id")


def purge_split(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Flag the rows of ``table`` whose ``session_id`` is in ``ids`` as ``_removed``."""
    marked = ids.select(F.col(ids.columns[0]).alias("session_id")).distinct() \
        .withColumn("_removed", F.lit(True))
    return table.join(marked, "session_id", "left").withColumn(
        "_removed", F.coalesce("_removed", F.lit(False)))
