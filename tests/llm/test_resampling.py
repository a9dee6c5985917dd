"""Importance resampling and its radix sort against plain versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from agentlens.llm import radix
from agentlens.llm.resampling import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("chunk", [1 << 18, 7])
def test_ranks_equal_a_sort(spark, monkeypatch, chunk):
    monkeypatch.setattr(radix, "CHUNK", chunk)
    pick = random.Random(2)
    rows = [(i, pick.choice([-5, 3, 3, 3, 70_000, -(1 << 62)]), pick.randint(-9, 9)) for i in range(60)]
    frame = spark.createDataFrame(rows, "row long, a long, b long")
    got = {r["rank"]: (r.a, r.b, r.row) for r in radix.with_ranks(frame, ["a", "b", "row"]).collect()}
    assert [got[i + 1] for i in range(60)] == sorted((a, b, row) for row, a, b in rows)
    same = radix.with_ranks(frame.select("row").limit(9).selectExpr("row", "1L AS one"), ["one"]).collect()
    assert sorted(r["rank"] for r in same) == list(range(1, 10))
    assert radix.with_ranks(frame.limit(0), ["a"]).count() == 0


def runs(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(run.encode()) % 10_000 for run in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_draw_equals_a_plain_version(spark):
    pick = random.Random(3)
    words = "River stone été 42 boat-house MOON sun's straße 船 tree, hill. lake".split()
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(80)] + [None, "", " \n", "one", "x" * 100_000]
    texts += [" ".join(pick.choices(words[:3], k=40))] * 5
    docs = [(i, text, 1) for i, text in enumerate(texts)]
    target = [(" ".join(pick.choices(words[:4], k=50)),) for _ in range(9)] + [(None,)]
    got = resample(spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(target, "text string")).collect()

    held, wanted = (collections.Counter(b for text in some for b in runs(text)) for some in (texts, [t for t, in target]))
    s_all, t_all = held.total(), wanted.total()
    expected, able = {}, []
    for i, text, _ in docs:
        found = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((held[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected[i] = [len(found), weight, score, None]
        if len(found) >= 39:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        expected[i][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == expected


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text)], "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
    assert resample(docs.limit(0), docs).count() == 0
