"""Packing documents into training sequences of fixed length by best fit.

A document goes to the sequence that it fills most tightly among those that hold no document of its
source and no copy of it. Documents longer than a sequence are cut.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.llm.tables import stored

#: Pieces packed together in one task, on average.
BLOCK = 4096


def best_fit(sizes: list[int], sources: list[int], copies: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence and place in it for each piece, the largest being placed first.

    ``sources`` and ``copies`` number what may occur once in a sequence; -1: no such limit. Sequences are kept
    in order of the room left. From the tightest that has room, the search goes on to the next until one is compatible:
    its bitmaps of sources and of groups of copies lack those of the piece."""
    room: list[tuple[int, int]] = []  # (left, sequence)
    has_source, has_copy, count = [], [], []
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    least = min(sizes, default=0)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source = 1 << sources[i] if sources[i] >= 0 else 0
        copy = 1 << copies[i] if copies[i] >= 0 else 0
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (has_source[room[at][1]] & source or has_copy[room[at][1]] & copy):
            at += 1
        if at < len(room):
            left, target = room.pop(at)
        else:
            left, target = capacity, len(count)
            has_source.append(0)
            has_copy.append(0)
            count.append(0)
        placed[i] = (target, count[target])
        has_source[target] |= source
        has_copy[target] |= copy
        count[target] += 1
        if left - sizes[i] >= least:
            insort(room, (left - sizes[i], target))
    return placed


def pack(docs: DataFrame, copies: Column, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         capacity: int = 8192) -> DataFrame:
    """Where each piece of each document goes: ``id_col, piece, start, size, sequence, place``.

    ``copies`` is equal for documents that are copies of one another. ``start`` and ``size`` are in code points of the
    text, ``capacity`` is what a sequence holds. Pieces are dealt by hash into blocks of about BLOCK, so that a large
    source or group of copies is spread evenly, and each block is packed by itself.

    Documents with a null or empty text have one piece of size 0, which fits anywhere. A null source or ``copies`` never conflicts.
    Repeated rows are packed as often as they occur, and apart from each other. An empty table gives an empty result.
    """
    size = F.coalesce(F.char_length(text_col), F.lit(0))
    full = F.greatest(F.ceil(size / capacity), F.lit(1)).cast("int")
    pieces = (docs.select(F.col(id_col).alias("id"), size.alias("total"), F.when(size > 0, F.xxhash64(F.col(source_col))).alias("source"),
                          F.when(size > 0, F.xxhash64(copies)).alias("copy"), F.col(source_col).isNull().alias("alone"),
                          F.posexplode(F.sequence(F.lit(0), full - 1)).alias("piece", "_"))
              .select("id", "piece", (F.col("piece") * capacity).alias("start"), "copy",
                      F.least(F.lit(capacity), F.col("total") - F.col("piece") * capacity).alias("size"),
                      F.when(~F.col("alone"), F.col("source")).alias("source")))
    pieces = stored(pieces, "pieces")
    blocks = max(1, round(pieces.count() / BLOCK))

    def packed(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        placed = best_fit(part["size"].tolist(), *(pd.factorize(part[c])[0].tolist() for c in ("source", "copy")), capacity)
        part["sequence"] = [key[0] * (1 << 32) + s for s, _ in placed]
        part["place"] = [p for _, p in placed]
        return part[["id", "piece", "start", "size", "sequence", "place"]]

    id_type = docs.schema[id_col].dataType.simpleString()
    return (pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece", "copy"), F.lit(blocks)))
            .groupBy("block").applyInPandas(packed, f"id {id_type}, piece int, start long, size long, sequence long, place int")
            .withColumnRenamed("id", id_col))
