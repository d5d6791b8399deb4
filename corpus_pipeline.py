"""The corpus pipeline: from raw documents to a mixed, clean training corpus.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its
result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.common import documents, stored
from tradelens.llm.decontamination import read_benchmark, without_questions
from tradelens.llm.language import keep_identified
from tradelens.llm.lines import without_repeated_lines
from tradelens.llm.mixing import mix_sources
from tradelens.llm.similar import keep_one_of_each


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language."""
    return keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_questions(docs, read_benchmark(spark, folder))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
