"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written before the next one reads it. The last stage returns tokenized
pieces, each with its token ids and its place in a sequence, instead of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid.llm import decontamination, exact_dedup, language, packing, simhash
from skillgrid.llm.queries import table, tokenizer_path
from skillgrid.sources.storage import materialized


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language."""
    return language.drop_unidentified(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenized documents packed into training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", keep_one_copy),
    ("near deduplication", keep_one_version),
    ("benchmark decontamination", keep_uncontaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
