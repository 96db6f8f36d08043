"""From raw documents to a training mix: filter, de-duplicate, decontaminate, anonymise, mix.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns the mixed corpus.  Between stages the
documents are written as Parquet and read again, so a stage can be run anew from
the output of the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otifkit.llm.decontamination import benchmark_matches
from otifkit.llm.mixing import mixed_corpus
from otifkit.llm.near_duplicates import near_duplicate_classes
from otifkit.llm.personal_data import replace_personal_data
from otifkit.llm.tables import corpus_table
from otifkit.llm.toxicity import score_toxicity
from otifkit.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    held = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return score_toxicity(held, corpus_table(spark, sf_dir, "labels")).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class."""
    copies = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus mixed to source targets: a row for each read of a document, by output shard."""
    return mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs, folder = corpus_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
