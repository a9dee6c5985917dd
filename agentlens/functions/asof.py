"""Forward as-of lookups: for each row, the earliest matching timestamp at or after its own.

A window over all rows of a key would hold a hot key in one task, so the lookup is split by
UTC day. Inside a (key, day) chunk a window finds the next match; rows with none in their
day take the first match of the nearest later day, from a per-(key, day) table that has one
row per key and day, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.columns import utc_day


def next_at_or_after(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                     row_id: str, out: str) -> DataFrame:
    """``left`` with column ``out``: the smallest ``right_ts`` of ``right`` with equal ``keys`` and
    ``right_ts >= left_ts`` (null when there is none). ``row_id`` identifies left rows."""
    lt = left.select(row_id, *keys, F.col(left_ts).alias("_t")).withColumn("_day", utc_day("_t"))
    rt = right.select(*keys, F.col(right_ts).alias("_t")).filter(F.col("_t").isNotNull()) \
        .withColumn("_day", utc_day("_t"))
    both = lt.withColumn("_kind", F.lit(0)).unionByName(
        rt.withColumn("_kind", F.lit(1)).withColumn(row_id, F.lit(None).cast(left.schema[row_id].dataType)))
    ahead = Window.partitionBy(*keys, "_day").orderBy("_t", "_kind") \
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    same_day = both.withColumn("_next", F.min(F.when(F.col("_kind") == 1, F.col("_t"))).over(ahead)) \
        .filter(F.col("_kind") == 0).select(row_id, *keys, "_day", "_next")
    firsts = rt.groupBy(*keys, "_day").agg(F.min("_t").alias("_first")).withColumn("_kind", F.lit(1))
    days = same_day.filter(F.col("_next").isNull()).select(*keys, "_day").distinct() \
        .withColumn("_first", F.lit(None).cast("timestamp")).withColumn("_kind", F.lit(0))
    later = Window.partitionBy(*keys).orderBy("_day", F.col("_kind").desc()) \
        .rowsBetween(1, Window.unboundedFollowing)
    after = firsts.unionByName(days).withColumn("_after", F.min("_first").over(later)) \
        .filter(F.col("_kind") == 0).select(*keys, "_day", "_after")
    found = same_day.join(after, [*keys, "_day"], "left").select(
        row_id, F.coalesce("_next", "_after").alias(out))
    return left.join(found, row_id, "left")
