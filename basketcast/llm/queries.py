"""Audit jobs: each runs one operator on a directory's tables and summarizes its output per row.

Texts and arrays are reported as SHA-256 digests, so that two runs can be compared without
transferring the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    flatten,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
)

from basketcast.llm import (
    bpe,
    chat,
    decontamination,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from basketcast.llm.documents import repartition_if_needed
from basketcast.llm.language_model import LanguageModel
from basketcast.llm.substrings import remove_duplicate_substrings
from basketcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
N_SHARDS = 8


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and evaluate every document against them."""
    docs = _read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, rules)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and hash both results."""
    vocabulary = bpe.Vocabulary.load(TOKENIZER_FILE, tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    return with_token_digests(encoded, vocabulary).drop("ids")


def with_token_digests(encoded: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Add the token count, the digest of `ids` and the digest of the decoded bytes."""
    # Serializing numbers as JSON is several times faster than casting them to strings.
    ids_json = col("json")
    return encoded.withColumn("json", to_json("ids").cast("binary")).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(substring(ids_json, 2, F.length(ids_json) - 2), 256).alias("ids_sha256"),
        sha2(bpe.decode_tokens(col("ids"), vocabulary), 256).alias("decoded_sha256"),
        "ids",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as kind:start:end, and count the matches per base rule."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings = secret_scan.find_secrets(
        _read_documents(spark, data_dir), secret_scan.AUDIT_RULES
    )
    return findings.toDF("doc_id", "found").select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds],
        _sha256_digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        array_join(format_spans(col("found")), ",").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in earlier documents, and summarize the remaining text."""
    deduped = remove_duplicate_substrings(_read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the GRU language model on an 80% split, and score all documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 1")
    scores = LanguageModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def conversation_digests(
    windows: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Parse formatted windows, and hash each conversation's turns and its loss-masked text.

    A digest needs all its input in one row, so unlike formatting this aggregates whole
    conversations. Single-segment ones are already co-located, so only the others are shuffled.
    """
    text = col("text")
    new_turns = F.filter(template.parse(text), lambda _, i: i >= col("n_repeated"))

    def format_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    def extract_loss_text(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return template.unescape(text.substr(start, length))

    window = struct(
        "first_turn",
        transform(new_turns, format_turn).alias("turns"),
        array_join(transform("loss_spans", extract_loss_text), "").alias("loss"),
    )
    agg_exprs = (
        sort_array(collect_list(window)).alias("windows"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    single_segment = (
        windows.filter("segment is null").groupBy("conv_id", "segment").agg(*agg_exprs)
    )
    multi_segment = (
        windows.filter("segment is not null").groupBy("conv_id").agg(*agg_exprs)
    )
    return multi_segment.unionByName(single_segment.drop("segment")).select(
        "conv_id",
        _array_size(flatten("windows.turns")).alias("n_turns"),
        _sha256_digest(flatten("windows.turns"), "").alias("turns_sha256"),
        F.length(array_join("windows.loss", "")).cast("bigint").alias("loss_chars"),
        _sha256_digest(col("windows.loss"), "").alias("loss_sha256"),
        "formatted_chars",
        _array_size("windows").alias("n_windows"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Shuffle documents into shards with equal row counts, and report each one's shard and slot."""
    text_bytes = coalesce("row.text", lit("")).cast("binary")
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), n_shards
    ).select(
        "row.doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    clusters = simhash.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def _array_size(items: Column | str) -> Column:
    return size(items).cast("bigint")


def _sha256_digest(strings: Column, separator: str = ",") -> Column:
    return sha2(array_join(strings, separator), 256)
