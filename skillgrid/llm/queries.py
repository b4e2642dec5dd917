"""Ready-to-run training-data jobs over the tables of one folder: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm import (
    alignment, collocations, decontamination, exact_dedup, html_text, language, licenses, packing, quality, sharding, simhash, urls,
)
from skillgrid.llm.tables import utf8

URL_RULES = """
select * from values
  ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
as rules(host, path, action)
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and whether it is accepted."""
    return language.identify_languages(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its number of edits."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every tokenized document in sequences of 2048 tokens, and a checksum of its packed ids."""
    packed = packing.pack(table(spark, folder, "documents"), tokenizer_path())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by address rules and the verdicts of its aliases."""
    pages = table(spark, folder, "pages")
    return urls.judge_urls(pages, spark.sql(URL_RULES), urls.page_links(pages))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ids; the rest is held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = quality.score_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), train_rows=fold > 1, calibration_rows=fold == 1
    )
    return scored.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents")).drop("spans")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Uniformly random shard and slot of every document, with shard sizes at most one row apart."""
    text = utf8("text")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    placed = sharding.shuffle_into_shards(rows, shards=24)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words of every language."""
    return collocations.collocations(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer match in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokens(table(spark, folder, "documents"), *files)
