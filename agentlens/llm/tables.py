"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from agentlens.session import checkpoint_root


#: Rows of whole texts handed to a Python worker at once.
BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of at most BATCH_ROWS rows from now on.

    Spark's default of 10,000 suits rows of numbers; so many texts can take gigabytes. A lower setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``root``; its texts will be handled in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows does not depend on the executors that computed it, and costly columns are
    computed once however often the table is read."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
