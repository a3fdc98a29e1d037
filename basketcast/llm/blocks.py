"""Size-bounded batching of documents within a task, and dictionary encoding of their words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks of about `target_bytes`. Rows are never split."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(batch.num_rows * target_bytes // (4 * batch.nbytes + 1), 1)
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= target_bytes:
                block = pa.concat_batches(buffer)
                buffer = []
                buffer_bytes = 0
                yield block
                # Arrow's memory pool would otherwise retain scratch memory from processed blocks.
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.concat_batches(buffer)


class CodedWords(NamedTuple):
    """Dictionary-encoded words. Text i consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "CodedWords":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy() - word_lists.offsets[0].as_py()
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
            words = words.filter(~is_empty)
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int32)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "CodedWords":
        """Split texts on ASCII whitespace and dictionary-encode their words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def lengths(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.offsets).astype(np.int64)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, using the constants of the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
