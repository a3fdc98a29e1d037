"""Document scoring with a GRU language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The network reads and
predicts symbols. Each frequent word has its own symbol, and all other words are hashed into shared
symbols by their last two bytes. A shared symbol's probability is split among its words by their
smoothed counts, with mass reserved for one unknown word. The model therefore covers every word in
the corpus, while the word count table stays distributed.

Training is one epoch over all documents, in a few stages of doubling size. In each stage, every
task runs Adam on its partition, and Spark then averages the weights (McDonald et al., NAACL 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from basketcast.kernels.arrays import to_list_array
from basketcast.llm import gru
from basketcast.llm.blocks import CodedWords, rebatch_by_size, mix64
from basketcast.llm.documents import select_texts
from basketcast.workspace import materialize

BLOCK_BYTES = 6 << 20

# Number of blocks scored at once, so that their longest documents can be batched together.
BLOCKS_PER_BATCH = 4

# Pseudocount added to every count.
SMOOTHING = 0.5

# Maximum number of word counts shipped with each task. Rarer words are looked up with a join. This
# limits skew: no join key can hold much more than 1 / MAX_CACHED_WORDS of the training tokens.
MAX_CACHED_WORDS = 1 << 18

_SCORED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    "rare array<string>"
)


@dataclass(frozen=True)
class GruSettings:
    """Network dimensions and training hyperparameters.

    Attributes:
        hidden: Size of the hidden state and of the symbol embeddings.
        n_classes: Number of classes in the output layer.
        class_size: Symbols per class.
        n_shared: Number of symbols shared by infrequent words.
        window: Number of steps for truncated backpropagation through time.
        n_stages: Number of rounds of weight averaging.
        learning_rate: Adam's step size at the start of a block.
        seed: Random seed for weight initialization.
    """

    hidden: int = 12
    n_classes: int = 16
    class_size: int = 16
    n_shared: int = 128
    window: int = 16
    n_stages: int = 4
    learning_rate: float = 0.02
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.n_shared < self.n_classes * self.class_size < 1 << 15:
            raise ValueError(
                "there must be under 32,768 symbols, some but not all of them shared"
            )


class SymbolVocabulary(NamedTuple):
    """The network's vocabulary: the end token, then the frequent words, then the shared symbols."""

    frequent: pa.Array
    count: int

    @property
    def first_shared(self) -> int:
        """The lowest symbol id that is shared by multiple words."""
        return len(self.frequent) + 1

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol id."""
        padded = pc.binary_join_element_wise(" ", words, "").cast(pa.binary())
        suffixes = np.frombuffer(
            pc.binary_slice(padded, -2).buffers()[2] or b"", "<u2", len(words)
        )
        buckets = mix64(suffixes.astype(np.uint64)) % (self.count - self.first_shared)
        ids = pc.index_in(words, self.frequent).fill_null(-1).to_numpy() + 1
        return np.where(
            ids > 0, ids, self.first_shared + buckets.astype(np.int32)
        ).astype(np.int16)

    def of_texts(self, words: CodedWords) -> np.ndarray:
        """Encode texts as one symbol sequence, with an end token after each text."""
        return np.insert(
            self.of_words(words.distinct)[words.codes], words.offsets[1:], gru.END
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the word counts of its training documents.

    Attributes:
        symbols: The symbol vocabulary.
        weights: The network parameters.
        counts: Every training `word` with its count `n`.
        symbol_tokens: Number of training tokens per symbol.
        symbol_types: Number of distinct training tokens per symbol.
    """

    symbols: SymbolVocabulary
    weights: gru.Weights
    counts: DataFrame
    symbol_tokens: np.ndarray
    symbol_types: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: GruSettings = GruSettings()
    ) -> "LanguageModel":
        """Train on every row, including duplicates. Empty input makes all symbols equally likely.

        The counts are exact. The weights also depend on how the rows are partitioned.
        """
        docs = select_texts(docs)
        counts = docs.select("text").mapInArrow(_count_words, "word string, n bigint")
        counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
        n_symbols = settings.n_classes * settings.class_size
        top_words = counts.orderBy(desc("n"), "word").limit(
            n_symbols - settings.n_shared - 1
        )
        vocabulary = SymbolVocabulary(
            top_words.toArrow()["word"].combine_chunks(), n_symbols
        )

        token_counts, type_counts = _sum_counts_by_symbol(counts, vocabulary)
        token_counts[gru.END] = docs.count()
        type_counts[gru.END] = min(token_counts[gru.END], 1)
        counts_by_class = (token_counts + SMOOTHING).reshape(settings.n_classes, -1)
        weights = gru.Weights.initial(counts_by_class, settings.hidden, settings.seed)
        bucket = pmod(xxhash64("doc_id"), lit(2**settings.n_stages - 1)) + 1
        for stage in range(settings.n_stages):
            stage_docs = docs.filter(shiftright(bucket, stage) == 1)
            weights = _train_stage(stage_docs, vocabulary, weights, settings)
        return cls(vocabulary, weights, counts, token_counts, type_counts)

    def score(
        self, docs: DataFrame, max_cached_words: int = MAX_CACHED_WORDS
    ) -> DataFrame:
        """Score every row. A null or empty text is scored as just the end token.

        Returns:
            Per row: `doc_id`; `n_tokens`; `n_known`, the number of those seen in training;
            `train_tokens`; `base_score`, the log10 probability under the smoothed unigram model;
            and `score`, the log10 probability under the GRU model.
        """
        cached = _collect_top_words(self.counts, max_cached_words)
        scorer = _Scorer(
            self.symbols, self.weights, cached, self.symbol_tokens, self.symbol_types
        )
        partial_scores = materialize(
            select_texts(docs).mapInArrow(scorer.run, _SCORED_SCHEMA)
        )
        partial_scores = partial_scores.withColumn(
            "serial", monotonically_increasing_id()
        )

        # The tasks scored uncached words as unknown. Correct the scores with their actual counts.
        rare = partial_scores.select("serial", explode("rare").alias("word")).join(
            self.counts, "word"
        )
        correction = log10(col("n") / SMOOTHING + 1)
        rare = rare.groupBy("serial").agg(
            F.count("*").alias("n"), F.sum(correction).alias("bonus")
        )
        return partial_scores.join(rare, "serial", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + ifnull(n, 0) as n_known",
            f"{self.symbol_tokens.sum()}L as train_tokens",
            "base_score + ifnull(bonus, 0) as base_score",
            "score + ifnull(bonus, 0) as score",
        )


class _Scorer(NamedTuple):
    symbols: SymbolVocabulary
    weights: gru.Weights
    carried: pa.Table
    tokens: np.ndarray
    types: np.ndarray

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_results = map(self._by_counts, rebatch_by_size(batches, BLOCK_BYTES))
        for group in batched(partial_results, BLOCKS_PER_BATCH):
            results, sequences = zip(*group)
            scores = gru.compute_log_likelihoods(
                self.weights, np.concatenate(sequences)
            ) / math.log(10)
            ends = np.cumsum([len(result["doc_id"]) for result in results])
            for result, gru_scores in zip(results, np.split(scores, ends)):
                yield pa.record_batch(result | {"score": result["score"] + gru_scores})

    def _by_counts(self, block: pa.RecordBatch) -> tuple[dict, np.ndarray]:
        """Return the count-based partial scores and the symbol sequence for the GRU to score."""
        words = _tokenize(block)
        cache_indices = pc.index_in(
            words.distinct, self.carried["word"].combine_chunks()
        )
        counts = self.carried["n"].take(cache_indices).fill_null(0).to_numpy()
        symbols = self.symbols.of_words(words.distinct)
        is_shared = np.arange(self.symbols.count) >= self.symbols.first_shared
        symbol_totals = self.tokens + SMOOTHING * (self.types + is_shared)
        corpus_total = self.tokens.sum() + SMOOTHING * (self.types.sum() + 1)
        row_indices = words.owners
        is_rare = (counts == 0)[words.codes]

        def sum_log_probs(probs: np.ndarray) -> np.ndarray:
            return (
                np.bincount(row_indices, np.log10(probs)[words.codes], block.num_rows)
                + 0.0
            )

        end_log_prob = math.log10((self.tokens[gru.END] + SMOOTHING) / corpus_total)
        rare_words = to_list_array(
            row_indices[is_rare],
            words.distinct.take(words.codes[is_rare]),
            block.num_rows,
        )
        result = {
            "doc_id": block["doc_id"],
            "n_tokens": words.lengths + 1,
            "n_known": words.lengths
            - rare_words.value_lengths().to_numpy()
            + self.types[gru.END],
            "base_score": sum_log_probs((counts + SMOOTHING) / corpus_total)
            + end_log_prob,
            "score": sum_log_probs((counts + SMOOTHING) / symbol_totals[symbols]),
            "rare": rare_words,
        }
        return result, self.symbols.of_texts(words)


def _tokenize(block: pa.RecordBatch) -> CodedWords:
    return CodedWords.of_texts(pc.ascii_lower(block["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in map(_tokenize, rebatch_by_size(batches, BLOCK_BYTES)):
        yield pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes)})


def _collect_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect the words above the lowest count threshold that selects at most `max_words`.

    A sort and limit would send that many words from every partition to one task. Instead, the
    threshold comes from a small histogram with logarithmic bins about 1% wide.
    """
    bins = counts.groupBy(floor(64 * log2("n"))).agg(F.max("n"), F.count("*"))
    _, bin_max, sizes = (
        np.array(sorted(bins.collect(), reverse=True), np.int64).reshape(-1, 3).T
    )
    threshold = bin_max[np.cumsum(sizes) > max_words].max(initial=0)
    return counts.filter(col("n") > int(threshold)).toArrow()


def _sum_counts_by_symbol(
    counts: DataFrame, vocabulary: SymbolVocabulary
) -> np.ndarray:
    @arrow_udf("smallint")
    def to_symbol(words: pa.Array) -> pa.Array:
        return pa.array(vocabulary.of_words(words))

    totals = np.zeros((2, vocabulary.count), dtype=np.int64)
    for symbol, *sums in (
        counts.groupBy(to_symbol("word")).agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[:, symbol] = sums
    return totals


def _train_stage(
    docs: DataFrame,
    vocabulary: SymbolVocabulary,
    weights: gru.Weights,
    settings: GruSettings,
) -> gru.Weights:
    """Train one model replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = weights, 0
        for words in map(_tokenize, rebatch_by_size(batches, BLOCK_BYTES)):
            sequence = vocabulary.of_texts(words)
            replica = gru.train(
                replica, sequence, settings.window, settings.learning_rate
            )
            n_tokens += len(sequence)
        if n_tokens:
            yield pa.record_batch(
                {"seen": [n_tokens], "values": [replica.flat().astype(float)]}
            )

    replicas = docs.select("text").mapInArrow(
        train_partition, "seen bigint, values array<double>"
    )
    means = replicas.select("seen", posexplode("values")).groupBy("pos")
    means = (
        means.agg(expr("sum(col * seen) / sum(seen) as mean")).toArrow().sort_by("pos")
    )
    return (
        weights.viewing(means["mean"].to_numpy().astype(np.float32))
        if len(means)
        else weights
    )
