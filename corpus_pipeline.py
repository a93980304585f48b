"""Prepares a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, written as a table and read again, and the folder of
all tables. All but the last return documents with their own columns, whatever these are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.llm import decontaminate, language, mixing, ngram_join, surrogates
from storeline.llm.frames import free_name, set_aside, unpacked
from storeline.llm.lookups import stored


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are written in some language: texts that are null or hold no letter go."""
    found = language.identify_languages(set_aside(docs, ["text"]), docs)
    # Without any labels all texts have an unknown language, but those with letters still count.
    found = found.where((found.lang_pred != language.UNKNOWN) | found.text.rlike(r"\p{L}"))
    return found.select(unpacked(found, docs.columns, ["text"]))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets. The session's setting ``storeline.surrogate.key`` is the
    secret key."""
    found = surrogates.replace_personal_data(set_aside(docs, ["text"]), surrogates.surrogate_key(spark))
    return found.select(unpacked(found, docs.columns, ["text"]))


def in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed by weight, a row for each pass over a document, in the order of training: the documents' columns,
    ``pass`` (from 0) and the words ``taken``. A name that the documents have already gets an underscore."""
    used = ["doc_id", "source", "text"]
    mixed = mixing.training_order(mixing.mix_sources(set_aside(docs, used)))
    added = [mixed[name].alias(free_name(name, docs.columns)) for name in ("pass", "taken")]
    return mixed.select(*unpacked(mixed, docs.columns, used), *added)


STAGES = [
    ("language", with_language),
    ("near duplicates", without_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mix", in_training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
