"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm import language, packing, repeats, secrets, simhash
from agentlens.llm.jobs import held_out
from agentlens.llm.tables import read, small_batches, stored

#: Documents whose language is less sure than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and its length where the table has one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in one of the languages that the table names.

    Null texts, texts without a letter and unclear ones go. Repeated rows get the same verdict. An empty table stays empty."""
    small_batches(spark)
    model = language.fit(docs.where(~held_out()), language.vocabulary_path())
    found = docs.select(F.struct("*").alias("doc"), language.identify(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or without an id if no other has one.

    Repeated rows stay once. Texts without a word are near-duplicates of each other. An empty table stays empty."""
    small_batches(spark)
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"), "text")
    groups = simhash.near_duplicates(keyed, id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.select("doc", "key").join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without sentences and lines that an earlier one has; what is left empty goes.

    Texts that were null or empty before stay. Repeated rows are shortened alike. An empty table stays empty."""
    small_batches(spark)
    kept = repeats.remove_repeats(docs)
    kept = kept.where((F.size("removed") == 0) | (F.length(F.trim("text")) > 0))
    return with_text(kept, F.col("text")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a placeholder for each secret. Null texts stay null, repeated rows stay equal, an empty table stays empty."""
    small_batches(spark)
    return with_text(docs, secrets.masked(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences.

    Null and empty texts are one piece of size 0, repeated rows are packed apart from each other, an empty table gives no pieces."""
    return packing.pack(docs, copies=F.lower("text"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``. Each stage's result is stored before the next begins."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
