"""Jobs of ``(spark, root)`` over the tables under ``root``, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm import bpe, chunks, embeddings, html_text, language, packing, quality, repeats, resampling, secrets, simhash
from agentlens.llm.statistics import COUNTS, document_counts
from agentlens.llm.tables import read, stored

#: Documents that the quality rules score lower are dropped; the trees are close to 0 or 1 for nearly all.
LEAST_RULE_SCORE = 0.3
#: Documents that the quality classifier scores at least this high are predicted to be good.
GOOD_SCORE = 0.3


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure models on: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def counted_documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The counts that describe every document, computed once and stored, and those of documents that have a
    quality label and are not held out."""
    docs = read(spark, root, "documents").select("doc_id", document_counts(F.col("text")).alias("c")).select("doc_id", "c.*")
    docs = stored(docs, "counts")
    labels = read(spark, root, "labels").select("doc_id", "quality").where(~held_out())
    return docs, docs.join(labels, "doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: long enough, not mostly repeated, and good by the boosted trees' verdict."""
    docs, labelled = counted_documents(spark, root)
    model = quality.fit_rules(labelled, "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.withColumn("score", quality.rule_score(model)).withColumn("base_failed", failed)
            .select("doc_id", *COUNTS[:5], "base_failed", (~failed & (F.col("score") >= LEAST_RULE_SCORE)).alias("kept"), "score"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read(spark, root, "documents")
    model = language.fit(docs.where(~held_out()), language.vocabulary_path())
    return docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates that it is in."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, a digest of where these are, and all places."""
    docs = read(spark, root, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "novel")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def packed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences that mix sources and hold no two near-duplicates."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    groups = simhash.near_duplicates(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("_group"))
    return packing.pack(docs.join(groups, F.col("doc_id").eqNullSafe(F.col("_id")), "left"), copies=F.col("_group"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were as ``start:end``."""
    docs = repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    spans = F.transform("removed", lambda s: F.concat_ws(":", s["start"], s["end"]))
    return docs.select("doc_id", F.size("removed").alias("n_removed"), F.array_join(spans, ",").alias("removed"), "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return read(spark, root, "pages").select("page_id", "url", html_text.page_text(F.col("html")).alias("text"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chunk fingerprint, compared with an edited version and with the next document."""
    return chunks.fingerprints(read(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The number and digest of every document's token ids, and the digest of the text decoded from them."""
    path = bpe.encoder_path()
    ids = read(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by the quadratic discriminant, learned from those that are not held out."""
    docs, labelled = counted_documents(spark, root)
    model = quality.fit_discriminant(labelled, "quality")
    return docs.select("doc_id", held_out().alias("held_out"), quality.discriminant_score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def resampled(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts, and the weight of every document."""
    return resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every embedding is in, and how many others it is linked to."""
    return embeddings.near_duplicates(read(spark, root, "embeddings"))
