"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all cores before CPU-heavy row work (such as JSON parsing) when the
    scan yields fewer partitions than the cluster's parallelism, as a single small file does.
    Large inputs already arrive in many file splits and are left as they are."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)

