"""agentlens: Spark-native analytics over the telemetry of multi-agent LLM systems.

The package turns raw agent event logs, transcripts, message streams, hook reports,
session change logs and task-graph saves into validated tables and reports (cost,
latency percentiles, SLOs, regressions, replays, task-graph state), over all
sessions at once, in batch or with Structured Streaming.

Layout:

* ``sources``   - explicit-schema readers and decoders for raw inputs
* ``functions`` - reusable column expressions (JSON checks, ids, time buckets, ranking)
* ``operators`` - ``DataFrame -> DataFrame`` transformations, one per report or table
* ``plans``     - jobs of ``(spark, root)`` that read the stored tables and run operators
* ``streaming`` - Structured Streaming versions of the ingestion and rollup jobs
"""

__version__ = "0.1.0"
