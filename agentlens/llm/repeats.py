"""Removal of passages that repeat across documents, by hashing runs of their sentences, lines and clauses.

A text is cut at line ends and after sentences and clauses, so that a passage pasted into the middle of
a line or sentence is found too. Each shortest run of such units that has enough words gets a digest of these
words, which depends on nothing outside the run. Runs that start or end inside a sentence need more words, since
phrases recur by chance. All runs of all documents are grouped by digest; the
first of a group, in the order of ids and positions, stays and the others go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where a sentence or line ends (group 1), or a clause.
CUT = re.compile(r"""([.!?]+["')\]]*\s+|\n\s*|[。！？]+[」』”’）]*\s*)|[,;:.!?][^\w\s]*\s+|[、，；：]""")
#: The part of a 128-bit digest that is kept. At 96 bits, ten trillion runs have no two by chance with a probability over 0.999.
DIGEST = np.dtype([("high", np.int64), ("low", np.int32), ("rest", np.int32)])
#: ASCII punctuation doesn't count when units are compared.
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese and Chinese. Two count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def runs(marks: Sequence[int], total: list[int], least: int) -> Iterator[tuple[int, int]]:
    """The shortest runs of at least ``least`` words from each mark on, and up to each mark.

    ``total`` has the number of words before each place. A passage between two marks that has enough words is
    covered by runs inside it, from its first unit to its last."""
    end = 0
    for start in range(len(marks)):
        while end < len(marks) and total[marks[end]] - total[marks[start]] < least:
            end += 1
        if end == len(marks):
            break
        yield marks[start], marks[end]
    start = 0
    for end in range(1, len(marks)):
        while total[marks[end]] - total[marks[start + 1]] >= least:
            start += 1
        if total[marks[end]] - total[marks[start]] >= least:
            yield marks[start], marks[end]


def passages(text: str, min_words: int, min_part_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each run that is compared: of whole sentences and lines with ``min_words``
    words, and of parts of them with ``min_part_words``. Runs overlap where units are short. Units without a word, such
    as rows of dots, belong to the one before, so the work grows with the length of the text alone."""
    unspaced = not text.isascii() and UNSPACED.search(text)
    starts, ends, said, total, whole = [], [], [], [0], []
    at, new = 0, True
    for cut in chain(CUT.finditer(text), (None,)):
        end = cut.end() if cut else len(text)
        words = text[at:end].lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split()
        if words:
            if new:
                whole.append(len(starts))
            starts.append(at if starts else 0)
            ends.append(end)
            said.append(b" ".join([*words, b""]))
            total.append(total[-1] + len(words) + (len(UNSPACED.findall(text, at, end)) // 2 if unspaced else 0))
        elif ends:
            ends[-1] = end
        new = bool(cut and cut[1]) or (new and not words)
        at = end
    whole.append(len(starts))
    for first, last in sorted({*runs(whole, total, min_words), *runs(range(len(total)), total, min_part_words)}):
        yield starts[first], ends[last - 1], xxhash.xxh3_128_digest(said[first] if last == first + 1 else b"".join(said[first:last]))


def repeated(same: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of the sorted runs come after another with equal words. ``same`` is false where other words begin. Runs that overlap
    the first one of their kind in its own text are no repeats."""
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return same & ((doc != doc[first]) | (start >= end[first]))


def merged(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans sorted by start, with those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans; a line end among what goes stays, if text is left before it."""
    kept, at = [], 0
    for start, end in [*spans, (len(text), len(text))]:
        kept.append(text[at:start])
        if "\n" in text[start:end] and kept[-1].strip() and not kept[-1].endswith("\n"):
            kept[-1] = kept[-1].rstrip() + "\n"
        at = end
    return "".join(kept).rstrip() if spans else text


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                   min_part_words: int = 12) -> DataFrame:
    """``docs`` with repeated passages removed: the text without them and ``removed``, an array of
    ``struct<start, end>`` in code points of the original text, one for each gap.

    All columns of ``docs`` stay; a column called ``removed`` is replaced. Passages inside one text
    repeat too, where they don't overlap. Null and empty texts stay as they are, with nothing removed. Rows with a null id come first in
    the order. Rows that repeat an id and its text are one document and get the same result. An empty
    table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # What tells rows with one id apart.
    own = F.hash(id_col, text_col)
    columns = ["key", "low", "id", "own", "start", "size", "known"]
    types = f"key long, low int, id {id_type}, own int, start int, size int, known boolean"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans, digests = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for start, end, digest in passages(text, min_words, min_part_words):
                    rows.append(row)
                    spans.append((start, end))
                    digests.append(digest)
            if not rows:
                continue
            # Documents as numbers in the order of their ids, those without one first.
            place = np.empty(batch.num_rows, np.int64)
            place[pc.sort_indices(pa.table([batch.column(0), batch.column(1)], ["id", "own"]), [("id", "ascending"), ("own", "ascending")],
                                  null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            # Repeated rows are one document.
            identity = np.array(batch.column(0).dictionary_encode().indices.fill_null(-1)) + (batch.column(1).to_numpy().astype(np.int64) << 32)
            row, (start, end) = np.array(rows), np.array(spans, np.int32).T
            digest = np.frombuffer(b"".join(digests), DIGEST)
            high, low = digest["high"], digest["low"]
            order = np.lexsort((start, place[row], low, high))
            row, start, end, high, low = (x[order] for x in (row, start, end, high, low))
            # What repeats within the batch is known to, and goes where its text's hash sends it: a passage that very many documents
            # share meets itself only once for each batch.
            doc = batch.column(1).to_numpy()[row]
            known = repeated(np.r_[False, (high[1:] == high[:-1]) & (low[1:] == low[:-1])], identity[row], start, end)
            yield pa.RecordBatch.from_arrays([pa.array(np.where(known, doc, high)), pa.array(low), batch.column(0).take(pa.array(row)),
                                              *map(pa.array, (doc, start, end - start, known))], columns)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # The first run of its kind goes on to the next batch, in front of that batch's rows.
            rows = pa.Table.from_batches([*([first] if first else []), batch]).combine_chunks().to_batches()[0]
            key, low, own, start, size, known = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("key", "low", "own", "start", "size", "known"))
            end = start + size
            own = np.array(rows.column("id").dictionary_encode().indices.fill_null(-1)) + (own.astype(np.int64) << 32)
            same = np.r_[False, (key[1:] == key[:-1]) & (low[1:] == low[:-1]) & ~known[1:] & ~known[:-1]]
            begin = np.flatnonzero(~same)[-1]
            again = known | repeated(same, own, start, end)
            if first:
                again[0] = False
            first = rows.slice(begin, 1)
            if known[begin]:
                first = None
            spans = pa.array(start.astype(np.int64) << 32 | end)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("own"), spans], ["id", "own", "span"]).filter(pa.array(again))

    found = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), own.alias("own"), text_col).mapInArrow(cut, types)
    # A span is one integer: its start in the upper half, its end in the lower.
    @F.pandas_udf("array<long>")
    def joined(spans: pd.Series) -> pd.Series:
        return spans.map(lambda some: [s << 32 | e for s, e in merged(sorted((x >> 32, x & 0xFFFFFFFF) for x in some.tolist()))])

    again = (found.repartition("key").sortWithinPartitions("known", "key", "low", "id", "own", "start").mapInArrow(later, f"id {id_type}, own int, span long")
             .groupBy("id", "own").agg(F.collect_set("span").alias("spans")).withColumn("spans", joined("spans")))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def shortened(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        gaps = [[] if t is None else [(x >> 32, x & 0xFFFFFFFF) for x in some.tolist()] for t, some in zip(texts, spans)]
        return pd.DataFrame({"text": [None if t is None else without(t, g) for t, g in zip(texts, gaps)],
                             "removed": [[{"start": s, "end": e} for s, e in g] for g in gaps]})

    # The columns of a document travel as one, whatever their names are.
    whole = docs.drop("removed").select(F.struct("*").alias("doc"), own.alias("hash"))
    both = whole.join(again, F.col("doc")[id_col].eqNullSafe(F.col("id")) & (F.col("hash") == F.col("own")), "left")
    text = F.col("doc")[text_col]
    short = shortened(F.when(F.col("spans").isNotNull(), text), F.col("spans"))
    return both.select("doc", short.alias("short")).select(
        *(F.coalesce("short.text", text).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed"),
        F.col("short.removed").alias("removed"))
