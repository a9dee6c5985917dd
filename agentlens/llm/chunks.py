"""Document fingerprints from content-defined chunks.

A text is cut where a rolling hash of its last bytes has a certain form, so an edit changes only
the chunks around it. The digests of the chunks, weighted by their lengths, tell how much of one document another one has.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) for b in range(256)], np.uint32)
#: Chunk sizes in bytes. Up to NORMAL a cut needs STRICT leading zero bits of the rolling hash, beyond it EASY.
LEAST, NORMAL, MOST = 16, 32, 128
STRICT, EASY = 6, 3


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16):  # the hash of 32 bytes out of those of 1, 2, 4, ...
        longer = rolling.copy()
        longer[span:] += rolling[:-span] << np.uint32(span)
        rolling = longer
    easy = np.flatnonzero(rolling < 1 << (32 - EASY))
    strict = (easy[rolling[easy] < 1 << (32 - STRICT)] + 1).tolist()
    easy = (easy + 1).tolist()
    ends, start = [], 0
    while start < len(data):
        end = min(start + MOST, len(data))
        at = bisect_left(strict, start + LEAST)
        if at < len(strict) and strict[at] < start + NORMAL:
            end = min(end, strict[at])
        else:
            at = bisect_left(easy, start + NORMAL)
            end = min(end, easy[at]) if at < len(easy) else end
        ends.append(end)
        start = end
    return ends


def fingerprint(text: str | None) -> np.ndarray:
    """The set of a text's chunks, each as a number: 40 bits of digest and 8 of length. Empty for null and empty texts."""
    data = (text or "").encode("utf-8", "replace")
    ends = chunk_ends(data) if data else []
    return np.unique(np.array([xxhash.xxh3_64_intdigest(data[a:b]) >> 24 << 8 | b - a for a, b in zip([0, *ends], ends)], np.uint64))


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The share of ``one`` that ``other`` has too, by length of chunks: 0 to 1. An empty text is contained in an
    empty one only."""
    if not len(one):
        return float(not len(other))
    length = one & np.uint64(255)
    return float(length[np.isin(one, other, assume_unique=True)].sum() / length.sum())


def written(chunks: np.ndarray) -> str:
    """A fingerprint as text, 12 hexadecimal digits for each chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def read_fingerprint(text: str) -> np.ndarray:
    """A fingerprint from what ``written`` gives."""
    return np.array([int(text[i:i + 12], 16) for i in range(0, len(text), 12)], np.uint64)


def with_next(docs: DataFrame, id_col: str, text_col: str, groups: int) -> DataFrame:
    """``id, text`` sorted in parts by descending id, with what is needed to see the next document from every row.

    The ids are cut into ranges of about equal size. The first row of a range is also sent after the last row of the range before,
    marked ``ahead``. Returns ``part, ahead, id, tie, text``. Null ids come last."""
    order = F.coalesce(F.col(id_col), F.lit(-2 ** 63)).cast("long")
    keyed = docs.select(F.col(id_col).alias("id"), order.alias("key"), F.xxhash64(text_col).alias("tie"), F.col(text_col).alias("text"))
    ids = keyed.select(F.col("key").cast("double").alias("at"))
    cuts = sorted(set(ids.approxQuantile("at", [i / groups for i in range(1, groups)], 0.2 / groups)))
    ranges = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="range")

    def ranged(frame: DataFrame) -> DataFrame:
        return ranges.transform(frame.withColumn("at", F.col("key").cast("double"))).drop("at").withColumn("part", -F.col("range").cast("int"))

    # One row for each range, of which there are at most ``groups``.
    first = ranged(keyed.drop("text")).groupBy("part").agg(F.max(F.struct("key", "tie")).alias("f")).orderBy("part").collect()
    heads = docs.sparkSession.createDataFrame(
        [(r.f.key, r.f.tie, before.part) for before, r in zip([first[-1], *first[:-1]], first)] if first else [],
        "key long, tie long, before int")
    rows = ranged(keyed).join(F.broadcast(heads), ["key", "tie"], "left")
    own = F.struct(F.col("part"), F.lit(False).alias("ahead"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("ahead"))
    return (rows.withColumn("to", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))))
            .select("to.part", "to.ahead", "id", "key", "tie", "text")
            .repartition(groups, "part").sortWithinPartitions("part", "ahead", F.desc("key"), F.desc("tie")).drop("key", "tie"))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following one, or all of that."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint, that of an edited version, and how much both that and the next document have of it.

    The next document is the one with the next lower id, and the first one after the last. Returns ``id_col, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.

    Null texts count as empty, and empty ones have an empty fingerprint. Ids are whole numbers; null ids come after all others,
    equal ids in the order of a hash of their texts. A single row is its own next one. An empty table gives an empty result.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before: part, id, text, fingerprint
        for batch in batches:
            rows = []
            for part, ahead, doc, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                text = text or ""
                chunks = fingerprint(text)
                if held and held[0] == part:
                    _, own_id, own, own_chunks = held
                    version = edited(own, text)
                    version_chunks = fingerprint(version)
                    rows.append((own_id, len(own), hashlib.sha256(version.encode("utf-8", "replace")).hexdigest(), written(own_chunks),
                                 written(version_chunks), containment(own_chunks, version_chunks), containment(own_chunks, chunks)))
                held = None if ahead else (part, doc, text, chunks)
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = with_next(docs, id_col, text_col, groups).mapInArrow(
        compared, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumnRenamed("id", id_col)
