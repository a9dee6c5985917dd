"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles. Two fingerprints are linked when they differ in at most ``max_bits`` bits. Comparing
all pairs is avoided by the general pigeonhole principle: with the bits split into groups and
a threshold t_g for each, where the sum of all (t_g + 1) is max_bits + 1, any two linked fingerprints
differ in at most t_g bits of at least one group g.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.components import connected_components
from agentlens.llm.tables import stored

BITS = 64
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
HASH_BLOCK = 1 << 16
#: Fingerprints of one bucket compared in one piece; larger buckets are compared block against block.
BUCKET_BLOCK = 1 << 15
#: Comparing two fingerprints, in units of the cost of writing and sorting one probe.
PAIR_COST = 0.02


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text, A-Z lower-cased, its words parted by ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1:] or ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], seed)
                           for s, e in zip(starts[at:at + HASH_BLOCK], ends[at:at + HASH_BLOCK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, seed: int) -> DataFrame:
    """``id, fp`` for every row of ``docs``; fp holds the 64 bits as a signed integer."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words, seed) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), hashed(F.col(text_col)).alias("fp"))


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often two bits are both 1, as a 64 x 64 matrix over all fingerprints; the diagonal has
    how often each bit is 1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            for part in np.array_split(batch.column(0).to_numpy(), 1 + batch.num_rows // 8192):
                bits = np.unpackbits(np.ascontiguousarray(part).view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32)
                total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "n"])

    counts = np.zeros((BITS, BITS))
    # At most 64 x 64 rows reach the driver, whatever the number of documents.
    for i, j, n in prints.mapInArrow(count, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n")).collect():
        counts[i, j] = n
    return counts


def correlated_groups(counts: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal size that hold the most correlated bits together."""
    p = counts.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    near = np.abs(counts / n - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(near, 0)
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        group = [max(sorted(left), key=lambda b: near[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: near[b, group].sum()))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def allocate(counts: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Choose groups of bits and a threshold for each, at the least estimated work.

    The work of a group at threshold t is the probes that it writes, one for each choice of t
    bits to leave out, and the candidate pairs expected to agree elsewhere. For each number of
    groups, dynamic programming spends the max_bits + 1 units that the pigeonhole principle asks for.
    """
    p = counts.diagonal() / max(n, 1)
    differ = 2 * p * (1 - p)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for groups in range(1, max_bits + 2):
        split = correlated_groups(counts, max(n, 1), groups)
        spent: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in split:
            chance = np.zeros(max_bits + 2)  # of two fingerprints to differ in so many of these bits
            chance[0] = 1
            for q in differ[bits]:
                chance[1:] = chance[1:] * (1 - q) + chance[:-1] * q
                chance[0] *= 1 - q
            options: dict[int, tuple[float, list[int]]] = {}
            for units, (cost, chosen) in spent.items():
                for t in range(-1, max_bits - units + 1):  # -1: this group is not probed
                    work = 0.0 if t < 0 else n * math.comb(len(bits), t) + PAIR_COST * n * n / 2 * sum(
                        chance[d] * math.comb(len(bits) - d, t - d) for d in range(t + 1))
                    if cost + work < options.get(units + t + 1, (math.inf,))[0]:
                        options[units + t + 1] = (cost + work, [*chosen, t])
            spent = options
        cost, chosen = spent.get(max_bits + 1, (math.inf, []))
        if cost < best[0]:
            best = (cost, [(bits, t) for bits, t in zip(split, chosen) if t >= 0])
    return best[1]


def probe_masks(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """For every group and every choice of its threshold's number of bits: the bits that must agree."""
    return np.array([sum(1 << b for b in bits if b not in out)
                     for bits, t in plan for out in itertools.combinations(bits, t)], np.uint64)


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links a-b, with one link for each value but the least."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return values[root != np.arange(len(values))], values[root[root != np.arange(len(values))]]
        root = new


def link_small(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys, found by comparing each row with the next, the one after, ..."""
    a, b = [prints[:0]], [prints[:0]]
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[rows + step < len(keys)]) and len(rows := rows[keys[rows] == keys[rows + step]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + step])
        step += 1
    return np.concatenate(a), np.concatenate(b)


def link_large(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one large bucket: each fingerprint reached takes what is near it out of the
    rest, so a dense group of copies costs far less than its pairs."""
    a, b, rest = [prints[:0]], [prints[:0]], np.unique(prints)
    while len(rest):
        seeds, rest = rest[:1], rest[1:]
        root = seeds[0]
        while len(seeds) and len(rest):
            seed, seeds = seeds[0], seeds[1:]
            near = np.bitwise_count(rest ^ seed) <= max_bits
            if near.any():
                a.append(rest[near])
                b.append(np.full(near.sum(), root))
                seeds, rest = np.concatenate([seeds, rest[near]]), rest[~near]
    return np.concatenate(a), np.concatenate(b)


def near_links(prints: DataFrame, masks: np.ndarray, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    Fingerprints that agree under one of the masks meet in a bucket. A bucket of more than
    BUCKET_BLOCK is dealt into blocks, and every two of its blocks meet in a task, so no task
    holds more than two blocks at once and no pair is left out.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fp in np.array_split(batch.column(0).to_numpy().view(np.uint64), 1 + batch.num_rows * len(masks) // 500_000):
                mixed = (fp[:, None] & masks) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(32)) ^ np.arange(len(masks), dtype=np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
                yield pa.RecordBatch.from_arrays([pa.array(mixed.ravel().view(np.int64)),
                                                  pa.array(np.repeat(fp, len(masks)).view(np.int64))], ["key", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def linked(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            key, pair, fp = (np.concatenate(x) for x in zip(*rows))
            first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])])
            size = np.diff(np.r_[first, len(key)])
            bucket = np.repeat(np.arange(len(first)), size)
            small = np.repeat(size <= 64, size)
            found = [link_small(bucket[small], fp[small], max_bits)]
            found += [link_large(fp[s:s + n], max_bits) for s, n in zip(first[size > 64], size[size > 64])]
            a, b = local_stars(*(np.concatenate(x) for x in zip(*found)))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key, pair, fp = (batch.column(i).to_numpy() for i in range(3))
            # Only whole buckets are linked; the last one may go on in the next batch.
            cut = np.flatnonzero((key != key[-1]) | (pair != pair[-1]))
            cut = cut[-1] + 1 if len(cut) else 0
            fp = fp.view(np.uint64)
            if cut:
                yield linked([*held, (key[:cut], pair[:cut], fp[:cut])])
                held = []
            elif held and (held[-1][0][-1], held[-1][1][-1]) != (key[0], pair[0]):
                yield linked(held)
                held = []
            held.append((key[cut:], pair[cut:], fp[cut:]))
        if held:
            yield linked(held)

    probes = prints.select("fp").mapInArrow(probe, "key long, fp long")
    crowded = (probes.groupBy("key").count().where(F.col("count") > BUCKET_BLOCK)
               .select("key", F.ceil(F.col("count") / (BUCKET_BLOCK / 2)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = (probes.join(crowded, "key", "left")
             .select("key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("pair"), "fp"))
    return dealt.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, seed: int = 42) -> DataFrame:
    """Each document's fingerprint and group: ``id_col, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that differ in at
    most ``max_bits`` bits. ``fingerprint`` holds the 64 bits as a signed integer.

    Null and empty texts, and texts without a word, have fingerprint 0 and are linked like any
    other. Repeated rows give repeated rows. A row with a null id gets its group's id, or null if no row of
    the group has one. An empty table gives an empty result. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words, seed), "simhash")
    classes = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "simhash-classes")
    n = classes.count()
    masks = probe_masks(allocate(bit_counts(classes.select("fp")), n, max_bits))
    roots = connected_components(near_links(classes, masks, max_bits))
    group = F.coalesce("root", "fp")
    grouped = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least", group.alias("group"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "group").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
