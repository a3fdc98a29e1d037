"""A trigram inverted index, and translation of regular expressions into Boolean trigram queries.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries have no
false negatives. Trigrams are extracted from UTF-8 bytes after ASCII lowercasing.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
)

from basketcast.llm.blocks import rebatch_by_size
from basketcast.llm.documents import text_or_empty
from basketcast.workspace import materialize

SEGMENT_BYTES = 2 << 20

# Maximum number of literal strings that a subpattern may be expanded into.
MAX_EXPANSIONS = 8

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """A Boolean AND or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in this query and its subqueries."""
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram prefilter for a regex under ASCII case rules. May return `MATCH_ALL`."""
    return _sequence_to_query(_parser.parse(pattern, re.ASCII))


def posting_key() -> Column:
    """Return a document's index key. Rows sharing a key merge their trigrams, so no match is lost."""
    return coalesce(col("doc_id").cast("bigint"), lit(-1)).alias("key")


def build_index(docs: DataFrame, trigrams: Iterable[bytes] | None = None) -> DataFrame:
    """Materialize the `postings` per `segment` and `trigram`, optionally limited to `trigrams`.

    Each document belongs to one segment, so posting lists stay short even for frequent trigrams,
    and queries are evaluated per segment.
    """
    trigram_selector = (
        slice(None)
        if trigrams is None
        else [int.from_bytes(trigram) for trigram in trigrams]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.zeros(1 << 24, dtype=bool)
        is_indexed[trigram_selector] = True
        first_segment = TaskContext.get().partitionId() << 32
        for segment, block in enumerate(
            rebatch_by_size(batches, SEGMENT_BYTES), first_segment
        ):
            yield _build_segment_postings(segment, block, is_indexed)

    keyed_df = docs.select(posting_key(), text_or_empty().alias("text"))
    return materialize(
        keyed_df.mapInArrow(
            index_partition, "segment bigint, trigram int, postings array<bigint>"
        )
    )


def search(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each posting `key` that matches any query, with the matching query ids in `queries`."""

    def evaluate_queries(posting_lists: Column) -> Column:
        keys = [_evaluate_query(query, posting_lists) for query in queries.values()]
        return map_from_arrays(lit(list(queries)), array(*keys))

    posting_lists = map_from_entries(collect_list(struct("trigram", "postings")))
    # Use a lambda to bypass codegen: generated code for this many set operations would not compile.
    segment_results = index.groupBy("segment").agg(
        transform(array(posting_lists), evaluate_queries)[0].alias("answers")
    )
    matches = segment_results.select(explode("answers").alias("query", "keys"))
    matches = matches.select("query", explode("keys").alias("key"))
    return matches.groupBy("key").agg(collect_set("query").alias("queries"))


def _evaluate_query(term: Query | bytes, posting_lists: Column) -> Column:
    if isinstance(term, bytes):
        return coalesce(posting_lists[int.from_bytes(term)], array())
    combine = array_intersect if term.needs_all else array_union
    return reduce(
        combine, [_evaluate_query(subterm, posting_lists) for subterm in term.terms]
    )


def _build_segment_postings(
    segment: int, block: pa.RecordBatch, is_indexed: np.ndarray
) -> pa.RecordBatch:
    lowercased = pc.ascii_lower(block["text"])
    doc_ends = np.cumsum(pc.binary_length(lowercased).to_numpy())
    text_bytes = np.frombuffer(
        lowercased.buffers()[2] or b"", np.uint8, doc_ends[-1]
    ).astype(np.int32)
    trigrams = text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
    starts = np.flatnonzero(is_indexed[trigrams])
    doc_indices = np.searchsorted(doc_ends, starts, side="right")
    pairs = trigrams[starts].astype(np.int64) << 32 | doc_indices
    pairs = np.unique(pairs[starts + 3 <= doc_ends[doc_indices]])
    unique_trigrams, group_starts = np.unique(pairs >> 32, return_index=True)
    offsets = np.append(group_starts, len(pairs)).astype(np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(unique_trigrams), segment),
            "trigram": unique_trigrams.astype(np.int32),
            "postings": pa.ListArray.from_arrays(
                offsets, block["key"].take(pairs & 0xFFFFFFFF)
            ),
        }
    )


def _and_query(terms: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _or_query(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _literals_to_query(literals: set[bytes]) -> Query:
    return _or_query(
        _and_query(literal[k : k + 3] for k in range(len(literal) - 2))
        for literal in literals
    )


def _sequence_to_query(sequence: Iterable[tuple]) -> Query:
    """Build an AND query from a sequence's literal runs and the non-expandable nodes between them."""
    terms, literals = [], {b""}
    for opcode, value in sequence:
        expansions = _expand_node(opcode, value)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        terms += [
            _literals_to_query(literals),
            MATCH_ALL if expansions else _node_to_query(opcode, value),
        ]
        literals = (
            _concat_expansions({literal[-2:] for literal in literals}, expansions)
            or expansions
            or {b""}
        )
    return _and_query([*terms, _literals_to_query(literals)])


def _node_to_query(opcode: int, value) -> Query:
    if opcode is syntax.SUBPATTERN or opcode in _REPEAT_OPS and value[0] > 0:
        return _sequence_to_query(value[-1])
    if opcode is syntax.BRANCH:
        return _or_query(map(_sequence_to_query, value[-1]))
    return MATCH_ALL


def _expand_node(opcode: int, value) -> set[bytes] | None:
    """Return all literals a regex AST node can match, or None if there are too many to enumerate."""
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
        return _union_expansions(
            [
                _expand_node(syntax.LITERAL, codepoint)
                for codepoint in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _union_expansions([_expand_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in value[-1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPS and value[1] <= MAX_EXPANSIONS:
        return _union_expansions(
            [_expand_sequence([*value[2]] * n) for n in range(value[0], value[1] + 1)]
        )
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_expansions, [_expand_node(*node) for node in sequence], {b""})


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    return (
        heads
        and tails
        and _union_expansions([{head + tail for head in heads for tail in tails}])
    )


def _union_expansions(expansions: list[set[bytes] | None]) -> set[bytes] | None:
    literals = None if None in expansions else set().union(*expansions)
    return literals if literals and len(literals) <= MAX_EXPANSIONS else None
