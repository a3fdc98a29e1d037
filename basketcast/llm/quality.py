"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from basketcast.functions.numeric import ratio_or_zero
from basketcast.llm.decision_list import Rule, first_matching_rule, learn_rules
from basketcast.llm.documents import (
    WORD_PATTERN,
    select_texts,
    text_or_empty,
    extract_words,
)
from basketcast.operators.columns import add_columns_without_pushdown
from basketcast.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Characters that are typical of leftover markup and spam.
SYMBOL_PATTERN = r"[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to the learned rules.
STATISTIC_COLUMNS = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "numbers_per_word",
    "sentence_ends_per_word",
    "words_per_line",
    "dup_line_share",
    "repeat_word_share",
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS` and the `STATISTIC_COLUMNS` for each document.

    `word_chars` counts the code points in words, `n_dup_lines` the lines that contain a word and
    duplicate an earlier line, and `n_repeat_words` the words covered by any repeated word 3-gram.
    All values are 0 for a null or empty text.
    """
    return _with_statistics(select_texts(docs)).select(
        "doc_id", *dict.fromkeys(COUNT_COLUMNS + STATISTIC_COLUMNS)
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, **options
) -> list[Rule]:
    """Learn rejection rules for the documents that pass the fixed rules.

    Args:
        docs: `doc_id` and `text`.
        labels: `doc_id` and `quality`, 0 for bad and 1 for good. Other values and null ids are
            ignored, and an id with both labels counts as good. Empty labels yield no rules.
        max_examples: Maximum number of labelled ids to learn from, sampled by a hash of the id.
        options: Forwarded to `learn_rules`.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("is_bad")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = _with_statistics(
        select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    )
    examples = materialize(
        labelled_docs.filter("not base_failed").select(
            "doc_id", "is_bad", *STATISTIC_COLUMNS
        )
    )
    is_held_out = pmod(F.hash("doc_id"), lit(3)) == 0
    return learn_rules(
        examples, STATISTIC_COLUMNS, col("is_bad"), is_held_out, **options
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each document's `COUNT_COLUMNS`, `base_failed`, `kept` and rejection `reason`.

    The fixed rules reject texts with fewer than 50 words, including null or empty ones, and texts
    with over half their words in repeated 3-grams. Rows are evaluated independently, without a
    shuffle.
    """
    evaluated = _with_rejection_reason(_with_statistics(select_texts(docs)), rules)
    is_kept = col("reason").isNull().alias("kept")
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", is_kept, "reason")


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    wrapped = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    return (
        _with_rejection_reason(_with_statistics(wrapped), rules)
        .filter("reason is null")
        .select("row.*")
    )


def _with_rejection_reason(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    reason = (
        when(col("n_words") < MIN_WORDS, "too short")
        .when(col("base_failed"), "repetitive")
        .otherwise(first_matching_rule(rules))
    )
    return stats_df.withColumn("reason", reason)


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add the counts, statistics and `base_failed` flag computed from the `text` column."""
    text = col("text")
    n_words = col("n_words")
    n_lines = col("n_lines")
    df = add_columns_without_pushdown(df, {"words": extract_words(text)})
    df = add_columns_without_pushdown(
        df,
        {
            "n_words": size("words").cast("bigint"),
            "word_chars": length(array_join("words", "")).cast("bigint"),
            "n_repeat_words": _count_repeat_words(col("words")).cast("bigint"),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        },
    )
    df = df.withColumns(
        {
            "n_lines": size("lines"),
            "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast(
                "bigint"
            ),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint"),
        }
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return df.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "mean_word_length": ratio_or_zero(col("word_chars"), n_words),
            "symbols_per_word": ratio_or_zero(col("n_symbols"), n_words),
            "numbers_per_word": ratio_or_zero(
                regexp_count(text, lit("[0-9]+")), n_words
            ),
            "sentence_ends_per_word": ratio_or_zero(
                regexp_count(text, lit("[.!?]")), n_words
            ),
            "words_per_line": ratio_or_zero(n_words, n_lines),
            "dup_line_share": ratio_or_zero(col("n_dup_lines"), n_lines),
            "repeat_word_share": ratio_or_zero(col("n_repeat_words"), n_words),
        }
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash first, and only those that share a hash are then sorted by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + k] for k in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("bigint"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def to_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + REPEAT_WINDOW - 1)

    hashed = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(hashed, lambda packed: shiftright(packed, 32))
    repeats = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    n_covered = size(array_distinct(flatten(transform(repeats, to_positions))))
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort primarily by their key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return transform(array(sort_array(items)), keep_duplicates)[0]
