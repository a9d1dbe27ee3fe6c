"""Prepare a document table for training: filter, clean, de-duplicate, decontaminate and encode it.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns it got; the last one returns the encoded documents. Between
stages the documents are written and read again, so that a failure repeats one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.llm.bpe_codec import coded_digests
from paylake.llm.common import load, stored
from paylake.llm.decontamination import without_items
from paylake.llm.line_templates import drop_recurring_lines
from paylake.llm.near_dedup import one_of_each
from paylake.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the model trained on the labelled ones finds toxic."""
    return without_toxic(docs, load(spark, tables_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that recur across unrelated documents; every document stays."""
    cleaned, count = drop_recurring_lines(docs)
    return cleaned.drop(count)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, load(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded documents."""
    return coded_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("boilerplate_lines", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_items", remove_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
