"""Batched text similarity based on the longest common subsequence (LCS)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CELLS_PER_CHUNK = 1 << 18


class Texts(NamedTuple):
    """Texts stored as one contiguous array of code points."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def runs(self, size: int) -> Iterator["Texts"]:
        """Yield consecutive batches of at most `size` texts."""
        for first in range(0, len(self.lengths), size):
            starts = self.starts[first : first + size]
            lengths = self.lengths[first : first + size]
            codes = self.codes[starts[0] : starts[-1] + lengths[-1]]
            yield Texts(codes, starts - starts[0], lengths)


def encode(texts: list[str]) -> Texts:
    """Encode texts as concatenated code points with start offsets and lengths."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.int32)
    return Texts(codes, lengths.cumsum() - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on all input bits."""
    mixed = (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> 29)


def hash_ngrams(texts: Texts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every character n-gram, in order."""
    text_ids = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
    count = max(len(text_ids) - ngram_size + 1, 0)
    hashes = np.zeros(count, dtype=np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * np.uint64(2_097_169) + texts.codes[offset:][:count].astype(
            np.uint64
        )
    within_text = text_ids[:count] == text_ids[ngram_size - 1 :]
    return text_ids[:count][within_text], mix64(hashes[within_text])


def compute_lcs_similarity(
    left: Texts, left_ids: np.ndarray, right: Texts, right_ids: np.ndarray
) -> np.ndarray:
    """Score text pairs as `200 * LCS / total length`, rounded to an integer with ties to even."""
    total = left.lengths[left_ids] + right.lengths[right_ids]
    lcs = np.zeros(len(total), dtype=np.int64)
    pending = np.argsort(-total)
    while pending.size:
        batch, pending = np.split(
            pending, [1 + _CELLS_PER_CHUNK // (total[pending[0]] + 1)]
        )
        lcs[batch] = _lcs_lengths(
            _to_padded_matrix(left, left_ids[batch], -1),
            _to_padded_matrix(right, right_ids[batch], -2),
        )
    return np.where(total > 0, np.rint(200 * lcs / np.maximum(total, 1)), 100).astype(
        np.int32
    )


def _to_padded_matrix(texts: Texts, text_ids: np.ndarray, pad_value: int) -> np.ndarray:
    lengths = texts.lengths[text_ids]
    offsets = np.arange(lengths.max() + 1)
    text_mask = offsets < lengths[:, None]
    matrix = np.full(text_mask.shape, pad_value, dtype=np.int32)
    matrix[text_mask] = texts.codes[(texts.starts[text_ids, None] + offsets)[text_mask]]
    return matrix


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run the bit-vector LCS of Crochemore et al. (2001) on all pairs, packed into one big integer.

    Every text is followed by at least one padding value, whose bit stays 0 and so stops the carry.
    """

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    unmatched = text_mask = to_bitmask(left >= 0)
    for characters in right.T:
        hits = unmatched & to_bitmask(left == characters[:, None])
        unmatched = ((unmatched + hits) | (unmatched ^ hits)) & text_mask
    matched = np.frombuffer(
        (text_mask ^ unmatched).to_bytes(left.size // 8 + 1, "little"), np.uint8
    )
    bits = np.unpackbits(matched, count=left.size, bitorder="little")
    return bits.reshape(left.shape).sum(axis=1)
