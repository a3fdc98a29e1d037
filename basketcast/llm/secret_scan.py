"""Credential detection and redaction.

A trigram index selects the candidate documents for each rule, and the rule's regular expression
runs only on those. A rule with no required trigrams, such as one for hex strings, scans every
document.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size, struct, when

from basketcast.llm import trigrams
from basketcast.llm.documents import select_texts, text_or_empty
from basketcast.operators.lookup import join_lookup

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class SecretRule(NamedTuple):
    """A Python regex with ASCII character classes, and the capture group that holds the secret.

    Matches are leftmost and non-overlapping. Secrets shorter than `min_length` are ignored.
    A span covers the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer_token", r"(?i)\bauthorization: *bearer +([\w.~+/-]{16,}=*)", group=1
    ),
    SecretRule("url_password", r"://[\w.%+-]+:([^\s/@\[\]]+)@", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES

# Audits report the whole assignment, whereas redaction replaces only its value.
AUDIT_RULES = (
    tuple(rule._replace(whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row. A null or empty text has no spans.

    A span has a `kind`, and a `start` and exclusive `end` in code points. Spans of different kinds
    may overlap. They are sorted by start offset and then by rule order.

    If no prebuilt `index` from `trigrams.build_index` is given, one is built for just these rules.
    """
    return _with_secret_spans(select_texts(docs), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in `text` with `placeholder`, merging overlapping spans.

    Rows without secrets are unchanged. If `length_column` exists, it is updated to the length of
    each redacted text.
    """
    scanned = _with_secret_spans(docs, rules, None)
    scanned = scanned.withColumn(
        "text", _redact_spans(col("row.text"), col("spans"), placeholder)
    )
    redacted_row = col("row").withField("text", col("text"))
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    output_row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    return scanned.select(output_row.alias("row")).select("row.*")


def _with_secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a `row` struct, along with its secret `spans`."""
    queries = {
        rule_id: trigrams.build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query
        for rule_id, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    unindexed_ids = [rule_id for rule_id in queries if rule_id not in indexed]
    df = docs.select(
        struct("*").alias("row"), trigrams.posting_key(), text_or_empty().alias("text")
    )
    if indexed:
        if index is None:
            query_trigrams = set().union(
                *[query.trigrams() for query in indexed.values()]
            )
            index = trigrams.build_index(docs, query_trigrams)
        candidates = trigrams.search(index, indexed)
        df = join_lookup(df, candidates, ["key"], spread_by="text", sparse=True)
    else:
        df = df.withColumn("queries", lit(None).cast("array<int>"))

    @arrow_udf(_SPANS_TYPE)
    def match_rules(texts: pa.Array, candidate_rule_ids: pa.Array) -> pa.Array:
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

        def iter_matches(
            text: str, rule_ids: list[int]
        ) -> Iterator[tuple[int, int, int]]:
            for rule_id in rule_ids:
                rule = rules[rule_id]
                for match in patterns[rule_id].finditer(text):
                    if (
                        match.end(rule.group) - match.start(rule.group)
                        >= rule.min_length
                    ):
                        start, end = match.span(0 if rule.whole_match else rule.group)
                        yield start, rule_id, end

        matches = [
            sorted(iter_matches(text.as_py(), unindexed_ids + (rule_ids or [])))
            for text, rule_ids in zip(texts, candidate_rule_ids.to_pylist())
        ]
        spans = [
            [(rules[rule_id].kind, start, end) for start, rule_id, end in row]
            for row in matches
        ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(spans, pa.list_(span_type))

    return df.select("row", match_rules("text", "queries").alias("spans"))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace sorted spans with `placeholder`. Only texts that have spans are sent to Python."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def split_on_spans(content: str, secret_spans: list[dict]) -> Iterator[str]:
            offset = 0
            for span in secret_spans:
                if span["start"] >= offset:
                    yield content[offset : span["start"]]
                offset = max(offset, span["end"])
            yield content[offset:]

        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [placeholder.join(split_on_spans(*pair)) for pair in pairs], pa.string()
        )

    return redact(when(size(spans) > 0, text).otherwise(""), spans)
