"""Ranks over all rows of a large table by a distributed least-significant-digit radix sort.

The integer keys are cut into digits. From the lowest digit up, each pass moves every row to its place in the
order of that digit, rows with equal digits staying in the order they had. A row's place is known without
comparing rows: it is the number of rows with a lower digit, plus those with its digit in earlier chunks, plus those
before it in its own chunk. A chunk is a fixed number of rows, so no key value makes a task larger.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.llm.tables import stored

#: Most bits in a digit, which bounds the table of digits at 65,536 rows.
DIGIT_BITS = 16
#: Rows placed together in one task.
CHUNK = 1 << 18


def digits(low: int, high: int) -> list[tuple[int, int]]:
    """Shift and number of bits of each digit of the values from ``low`` to ``high``, lowest first."""
    bits = (high - low).bit_length()
    count = -(-bits // DIGIT_BITS)
    cuts = [bits * i // count for i in range(count + 1)] if count else []
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def place(rows: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
    """The rows of one chunk with their new places; ``offsets`` has the first place for each digit in it."""
    rows = rows.sort_values("at", ignore_index=True)
    first = pd.Series(offsets["first"].to_numpy(), offsets["value"].to_numpy())
    at = rows["digit"].map(first).to_numpy("int64") + rows.groupby("digit").cumcount().to_numpy()
    return rows.assign(at=at, chunk=at // CHUNK).drop(columns="digit")


def with_ranks(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with each one's rank, from 1 on, in ascending order of ``keys``, the first being the most significant.

    All columns must be integers and are carried through every pass, so keep them few; the names ``at``, ``chunk`` and ``digit`` are taken.
    Keys hold no nulls. Rows with equal keys get different ranks in no particular order. An empty table gives an empty result.
    """
    # The first order is that of the stored rows, and fixed from here on whatever is computed again.
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "unranked")
    ends = rows.agg(F.count("*").alias("n"), *(end(k).alias(f"{end.__name__}_{k}") for k in keys for end in (F.min, F.max))).first()
    if not ends.n:
        return rows.withColumnRenamed("at", name)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("at"), F.lit(-(-ends.n // CHUNK))))
    passes = [(key, *digit) for key in reversed(keys) for digit in digits(ends[f"min_{key}"], ends[f"max_{key}"])]
    # Without any digit all keys are equal; one pass still makes places out of row numbers.
    for key, shift, bits in passes or [(keys[0], 0, 1)]:
        value = F.shiftrightunsigned(F.col(key) - F.lit(ends[f"min_{key}"]), shift).bitwiseAND(F.lit((1 << bits) - 1))
        rows = rows.withColumn("digit", value.cast("long"))
        counts = rows.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
        before = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        lower = (counts.groupBy("digit").agg(F.sum("n").alias("n"))
                 .select("digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lower")))
        earlier = Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(lower), "digit")
                   .select(F.col("chunk").alias("of"), F.col("digit").alias("value"), (F.col("lower") + F.col("earlier")).alias("first")))
        moved = rows.groupBy("chunk").cogroup(offsets.groupBy("of")).applyInPandas(place, rows.drop("digit").schema)
        rows = stored(moved, "ranked")
    return rows.withColumn("at", F.col("at") + 1).withColumnRenamed("at", name).drop("chunk")
