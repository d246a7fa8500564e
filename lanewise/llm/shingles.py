"""Build word shingle sets and choose each document's prefix length for the similarity join."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lanewise.llm.batches import dictionary_encode_words

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold as an integer percentage, so that rounding never drops pairs exactly at it."""

    percent: int

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with another to meet the threshold."""
        return -(-self.percent * size // 100)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two sorted sets meets the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return bool(100 * overlap >= self.percent * (len(left) + len(right) - overlap))


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> np.uint64(31)
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `width` words forms a single shingle, and a text without words has none.
    """
    vocabulary, codes, doc_offsets = dictionary_encode_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )[codes]
    window_hashes = _hash_windows(word_hashes, width)
    doc_shingles = []
    for start, end in pairwise(doc_offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            doc_shingles.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            doc_shingles.append(
                _hash_windows(word_hashes[start:end], max(end - start, 1))
            )
    return doc_shingles


def choose_required_matches(
    frequencies: np.ndarray, threshold: JaccardThreshold
) -> int:
    """Return the lowest-cost number of prefix matches to require, given a set's ascending corpus frequencies.

    Each additional match extends the prefix by one shingle, which is then shuffled with every candidate. In
    exchange, candidates must share one more prefix shingle, which bounds how many need a full set comparison.
    """
    size = len(frequencies)
    max_unmatched = size - threshold.least_overlap(size)
    candidate_counts = np.cumsum(frequencies - 1.0)[max_unmatched:]
    match_counts = np.arange(1, len(candidate_counts) + 1)
    return (
        int(
            np.argmin(
                candidate_counts[0] * match_counts
                + size * np.minimum.accumulate(candidate_counts / match_counts)
            )
        )
        + 1
    )
