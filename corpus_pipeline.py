"""Prepare a raw corpus for training: filter, deduplicate, mix and pack it.

``run(spark, tables_dir)`` takes ``documents`` through all stages. Each is
written as Parquet and read again by the next, so a failed stage can start from
what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimspark.llm.frames import documents, read_table
from claimspark.llm.line_dedup import drop_shared_lines, file_batches
from claimspark.llm.mixing import mix_documents
from claimspark.llm.packing import pack_documents
from claimspark.llm.simhash import drop_near_duplicates
from claimspark.llm.toxicity import drop_toxic, fit
from claimspark.session import store


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that their nearest labelled examples mark as toxic."""
    return drop_toxic(docs, fit(docs, read_table(spark, tables_dir, "labels")))


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that at least ten documents share."""
    return drop_shared_lines(docs, batches=file_batches(spark, docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("shared lines", shared_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the whole corpus."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
