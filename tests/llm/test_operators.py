"""The operators on small tables with odd rows: nulls, empty and long texts, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agentlens.llm import bpe, chunks, components, html_text, language, packing, quality, repeats, secrets, simhash
from agentlens.llm.statistics import COUNTS, document_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, removed string, id long, fp long"
PASSAGE = "The boat left early in the morning. Nobody on the pier had seen the captain that day."


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    words = ["".join(pick.choice("aeioulmnrst") for _ in range(pick.randint(2, 8))) for _ in range(n)]
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the password is made up too."""
    base = prose(1, 300)
    texts = [base, base, base.upper(), base + " end", prose(2, 200) + "\n" + PASSAGE, prose(3, 50) + ". " + PASSAGE + " " + prose(4, 9),
             None, "", " \n ", "short", "x" * 100_000, "the password: hunter2hunter2 is here"]
    rows = [(i, t, "en" if i % 2 else "de", None if i == 3 else "s", 0, 1.0, "r", i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None, None, None)], SCHEMA)


def test_components_over_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (7, 7), (None, 3)]
    pick = random.Random(5)
    pick.shuffle(links)
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(docs, spark):
    got = simhash.near_duplicates(docs).toPandas()
    assert len(got) == docs.count()
    known = got.dropna().drop_duplicates().astype("int64").set_index("doc_id")
    root = {i: i for i in known.index}
    for _ in root:
        for i in root:
            for j in root:
                if ((int(known.fingerprint[i]) ^ int(known.fingerprint[j])) & (2 ** 64 - 1)).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    assert known.component_id.to_dict() == root
    assert root[1] == root[2] == 0 and root[7] == root[8] == 6
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_linked_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_BLOCK", 50)
    pick = random.Random(6)
    prints = {sum(1 << b for b in pick.sample(range(20), 2)) for _ in range(150)}
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.near_links(frame, simhash.probe_masks([([60, 61], 0)]), 4)
    found = {r.root for r in components.connected_components(links).collect()}
    assert len(found) == 1 and components.connected_components(links).count() == len(prints) - 1


def test_repeated_passages_stay_once(docs):
    got = repeats.remove_repeats(docs)
    assert got.columns == [c for c in docs.columns if c != "removed"] + ["removed"]
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[4].text.endswith(PASSAGE) and not rows[4].removed
    assert PASSAGE[40:] not in rows[5].text and "boat" not in rows[5].text and rows[5].text.startswith(prose(3, 50))
    assert rows[0].text == prose(1, 300) and rows[1].text == "" and rows[6].text is None and rows[9].text == "short"
    assert got.count() == docs.count() and repeats.remove_repeats(docs.limit(0)).count() == 0


def test_short_lines_and_unspaced_scripts_repeat_too(spark):
    menu = "".join(f"{word} {i}\n" for i, word in enumerate("home news shop cart help jobs press terms blog about team maps apps tips faq".split()))
    chinese = "船在清晨离开了港口。码头上没有人见过船长。\n"
    texts = [menu, prose(7, 30) + ".\n" + menu + prose(8, 30), "Short one.\n" + menu, chinese, prose(9, 20) + "\n" + chinese, "ha\n" * 20]
    rows = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].text == menu and rows[3].text == chinese
    assert rows[1].text == prose(7, 30) + ".\n" + prose(8, 30)
    assert rows[2].text == "Short one." and rows[4].text == prose(9, 20)
    assert rows[5].text.split() == ["ha"] * 6


def test_removed_passages_equal_a_plain_version(spark):
    """Every stretch between two marks is looked at, and compared with all before it by its words."""
    pick = random.Random(11)
    phrases = [" ".join(pick.choice("boat sea pier fog tide gull oar net".split()) for _ in range(pick.randint(0, 7))) for _ in range(25)]
    texts = ["".join(pick.choice(phrases) + pick.choice([". ", ".\n", ", ", "\n", "! ", " ... ", "; "]) for _ in range(pick.randint(1, 14))) for _ in range(60)]

    def units(text):
        found, at = [], 0
        for end, whole in [*((m.end(), bool(m[1])) for m in repeats.CUT.finditer(text)), (len(text), True)]:
            words = [w for w in (re.sub(r"[^\w\s]", "", w) for w in text[at:end].lower().split()) if w]
            if words or not found:
                found.append([at, end, words, whole])
            else:
                found[-1][1], found[-1][3] = end, found[-1][3] or whole
            at = end
        if len(found) > 1 and not found[0][2]:
            found[1][0] = 0
            del found[0]
        return [tuple(u) for u in found if u[2]]

    seen, expected = {}, []
    for doc, text in enumerate(texts):
        parts, gone = units(text), set()
        stretches = []
        for least, starts, ends in [(6, [i for i in range(len(parts)) if not i or parts[i - 1][3]], [i for i in range(len(parts)) if parts[i][3]]),
                                    (12, range(len(parts)), range(len(parts)))]:
            enough = [(i, j) for i in starts for j in ends if i <= j and sum(len(p[2]) for p in parts[i:j + 1]) >= least]
            shortest = {(i, min(j for a, j in enough if a == i)) for i, _ in enough} | {(max(i for i, b in enough if b == j), j) for _, j in enough}
            stretches += shortest
        for i, j in sorted(set(stretches)):
            words = tuple(w for p in parts[i:j + 1] for w in p[2])
            first = seen.setdefault(words, (doc, parts[j][1]))
            if first[0] != doc or parts[i][0] >= first[1]:
                gone |= set(range(parts[i][0], parts[j][1]))
        expected.append(gone)
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: {i for gap in r.removed for i in range(gap.start, gap.end)} for r in repeats.remove_repeats(frame).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_very_many_separators_take_little_time():
    for text in (". " * 100_000 + PASSAGE, "\n" * 200_000 + PASSAGE, (PASSAGE + " . . . . ") * 3000):
        begun = time.perf_counter()
        assert list(repeats.passages(text, 6, 12))
        assert time.perf_counter() - begun < 1


def test_columns_of_any_name_pass_through(spark):
    frame = spark.createDataFrame([(1, PASSAGE, 5), (2, PASSAGE, 6)], "doc_id long, text string, _id int").withColumns(
        {c: F.lit(3) for c in ("_own", "_found", "own", "start", "spans", "doc", "hash", "known")})
    got = repeats.remove_repeats(frame)
    assert got.columns == [*frame.columns, "removed"] and sorted((r.doc_id, r.text, r._id, r.spans) for r in got.collect()) == [(1, PASSAGE, 5, 3), (2, "", 6, 3)]


def test_packing_covers_every_text(docs, spark):
    got = packing.pack(docs, copies=F.lower("text"), capacity=1000).toPandas()
    sizes = {r.doc_id: len(r.text or "") for r in docs.collect()}
    once = got.drop_duplicates(["doc_id", "piece"])
    assert once.groupby("doc_id", dropna=False)["size"].sum().to_dict().items() >= {k: v for k, v in sizes.items() if k is not None}.items()
    assert got.groupby("sequence")["size"].sum().max() <= 1000
    assert packing.pack(docs.limit(0), copies=F.col("text")).count() == 0


def test_near_duplicates_of_different_sources_share_no_sequence(spark, tmp_path):
    from agentlens.llm import jobs

    texts = [prose(1, 300), prose(1, 300) + " end", prose(2, 300)]
    rows = [(i, text, f"s{i}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    place = {r.doc_id: r.sequence for r in jobs.packed(spark, str(tmp_path)).collect()}
    assert len(place) == 3 and place[0] != place[1] and place[2] in (place[0], place[1])


def test_document_fingerprints_see_the_next_document(docs):
    got = {r.doc_id: r for r in chunks.fingerprints(docs.dropDuplicates(["doc_id"])).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = [*sorted((i for i in texts if i is not None), reverse=True), None]
    for i, following in zip(order, [*order[1:], order[0]]):
        version = chunks.edited(texts[i], texts[following])
        assert got[i].edited_sha256 == hashlib.sha256(version.encode()).hexdigest() and got[i].n_chars == len(texts[i])
    assert got[0].fingerprint == got[1].fingerprint and got[1].near_next == 1 and got[6].fingerprint == ""
    assert chunks.fingerprints(docs.limit(0)).count() == 0 and chunks.fingerprints(docs).count() == docs.count()


def test_column_operators_take_every_row(docs, spark):
    path = bpe.encoder_path()
    model = language.fit(docs, language.vocabulary_path())
    for frame in (docs, docs.limit(0)):
        got = frame.select("text", bpe.decode(bpe.encode(F.col("text"), path), path).alias("back"), secrets.masked(F.col("text")).alias("masked"),
                           language.identify(F.col("text"), model).alias("lang"), html_text.page_text(F.col("text")).alias("page")).collect()
        assert len(got) == frame.count()
        for r in got:
            assert r.back == (r.text or "") and (r.masked == r.text or r.masked == "the [secret] is here")
            assert (r.lang.lang == "und") == (not (r.text or "").strip())


def test_quality_models_take_odd_rows_and_few_labels(docs, spark):
    counts = docs.select("doc_id", document_counts(F.col("text")).alias("c")).select("doc_id", "c.*").withColumn("good", F.col("doc_id") % 2)
    for labelled in (counts, counts.limit(0), counts.where("good = 1")):
        rules, discriminant = quality.fit_rules(labelled, "good"), quality.fit_discriminant(labelled, "good")
        got = counts.select(quality.rule_score(rules).alias("a"), quality.discriminant_score(discriminant).alias("b")).toPandas()
        assert len(got) == docs.count() and got.stack().between(0, 1).all()
    assert set(COUNTS) < set(counts.columns)


def test_every_stage_takes_odd_and_empty_tables(docs, spark, sf0001):
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            got = stage(spark, frame, sf0001)
            assert got.columns == frame.columns
            got.write.format("noop").mode("overwrite").save()
        corpus_pipeline.STAGES[-1][1](spark, frame, sf0001).write.format("noop").mode("overwrite").save()
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).toPandas()
    assert sorted(kept.doc_id.dropna()) == [0, 4, 5, 6, 9, 10, 11] and len(kept) == 8
    unnamed = docs.where("doc_id IN (0, 9)").unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, unnamed, sf0001).collect()) == [0, 9]


def test_held_out_accuracy(spark, sf001):
    from agentlens.llm import jobs

    found = jobs.languages(spark, sf001).join(jobs.read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    scored = jobs.quality_scores(spark, sf001).join(jobs.read(spark, sf001, "labels"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95
