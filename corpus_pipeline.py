"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage reads the previous stage's output and writes its own to shared storage as Parquet, so no
stage is computed twice and losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm import bpe, decontamination, quality, secret_scan, simhash
from basketcast.llm.documents import repartition_if_needed
from basketcast.llm.queries import TOKENIZER_FILE, with_token_digests
from basketcast.sources.tables import read_table
from basketcast.workspace import new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels."""
    docs = repartition_if_needed(docs)
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        repartition_if_needed(docs), shingle_words=4, radius=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return decontamination.drop_contaminated(
        repartition_if_needed(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` to match."""
    return secret_scan.redact_secrets(
        repartition_if_needed(docs), length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `ids`, and add digests of the token IDs and the decoded text."""
    vocabulary = bpe.Vocabulary.load(TOKENIZER_FILE)
    return with_token_digests(
        bpe.encode(repartition_if_needed(docs), vocabulary), vocabulary
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stored output."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{folder}/{name}")
    return docs
