"""Results do not depend on the order or partitioning of the input rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from agentlens.operators import analytics as A
from agentlens.operators import replay as RP
from agentlens.operators import transcripts as TR
from agentlens.operators.events import tool_call_metrics
from agentlens.sources.tables import read_table
from tests.helpers import assert_same_rows


def shuffled(df, parts: int, seed: int):
    return df.withColumn("_r", F.rand(seed)).repartition(parts).sortWithinPartitions("_r").drop("_r")


def test_reports_ignore_input_order_and_partitioning(spark, sf001):
    events = read_table(spark, sf001, "agent_events")
    lines = read_table(spark, sf001, "transcript_lines")
    for parts, seed in ((1, 1), (7, 2)):
        ev = shuffled(events, parts, seed)
        assert_same_rows(A.session_cost(tool_call_metrics(ev)).toPandas(),
                         A.session_cost(tool_call_metrics(events)).toPandas())
        assert_same_rows(RP.session_trace(ev).toPandas(), RP.session_trace(events).toPandas())
        ln = shuffled(lines, parts, seed)
        assert_same_rows(TR.pair_tool_calls(TR.parse_transcripts(ln)).select(TR.PAIR_COLUMNS).toPandas(),
                         TR.pair_tool_calls(TR.parse_transcripts(lines)).select(TR.PAIR_COLUMNS).toPandas())
