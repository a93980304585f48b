"""The operators of this package applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import (
    decontaminate,
    divergence,
    language,
    language_model,
    licenses,
    mixing,
    ngram_join,
    substrings,
    surrogates,
    tokens,
    top_scores,
    toxicity,
)

MAX_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's part of a fixed split by its id, from 0 to ``parts`` - 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at weights 5, 2 and 1."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs).orderBy("virtual_finish", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1,024 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a passage shared with a benchmark item, and a digest of the items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contamination(decontaminate.verbatim_matches(docs, table(spark, folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold(4) == 2, F.lit(False)))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(fold(5) == 0, F.lit(False)))
    labels = table(spark, folder, "labels").where(fold(5) != 0)
    found = toxicity.score_toxicity(docs, docs.where("not held_out"), labels)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets, and how many each text had. The session's setting
    ``storeline.surrogate.key`` is the secret key."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark))
    return found.withColumn("n_entities", F.size("entities").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word n-grams have a Jaccard similarity of 0.75 or more."""
    linked = ngram_join.link_similar(table(spark, folder, "documents").select("doc_id", "text"))
    return linked.withColumnRenamed("n_ngrams", "n_shingles")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_scores.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a word model learned from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(docs.withColumn("held_out", F.coalesce(fold(5) == 1, F.lit(False))))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the others."""
    left = substrings.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document, and where four common names of licenses stand."""
    found = licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    base, all_labels = F.col("phrases.label"), F.concat("phrases.label", "licenses.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(all_labels)), ",").alias("labels"),
        F.col("trust").alias("score"),
        "licenses",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the terms that set each one off."""
    return divergence.source_divergence(table(spark, folder, "documents").select("text", "lang", "source"))
