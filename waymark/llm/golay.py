"""Fuzzy keys from the binary Golay code: 64-bit fingerprints within Hamming distance 3 share at least one key.

The code has 4096 codewords of 23 bits. Every 23-bit word has exactly one codeword within distance 3, and either one
or six within distance 4. Their 12-bit indices are the word's keys, and two words that differ in at most two bits
share the codeword of the word halfway between them (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into three segments. By the pigeonhole principle, there are two cases for three bit errors:

- One segment has no errors, and the cyclically preceding segment has at most two. The key combines the error-free
  segment with a codeword index of the preceding one.
- Each segment has exactly one error. The key combines one codeword index from each segment.

This gives about 48 keys of 33 to 38 bits. About one in ten million pairs of unrelated fingerprints collide on a key,
compared with one in sixteen thousand for four 16-bit bands.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The code's length, its check bits, and its generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_LENGTH = 23
_CHECK_BITS = 11
_GENERATOR = 0b110001110101
_INDEX_BITS = _LENGTH - _CHECK_BITS
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_TABLE_SHIFT = 3 * _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, sorted by weight and padded to six with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    patterns_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _compute_syndromes(np.array(patterns))):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in patterns_by_syndrome])


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within four bits of each word, nearest first. Padding is negative."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int = MAX_DISTANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys for the signed 64-bit ``fingerprints``, and the index of each key's fingerprint."""
    segments = [fingerprints >> start & (1 << width) - 1 for start, width in _SEGMENTS]
    codeword_indices = [find_nearby_codeword_indices(segment) for segment in segments]
    # A padding index makes the whole key negative.
    key_tables = [
        k << _TABLE_SHIFT
        | segments[k][:, None] << _INDEX_BITS
        | codeword_indices[k - 1]
        for k in range(3)
    ]
    if max_distance == MAX_DISTANCE:
        key_tables.append(_generate_single_error_keys(segments, codeword_indices))
    keys = np.hstack(key_tables)
    fingerprint_indices, key_indices = np.nonzero(keys >= 0)
    return keys[fingerprint_indices, key_indices], fingerprint_indices


def _generate_single_error_keys(
    segments: list[np.ndarray], codeword_indices: list[np.ndarray]
) -> np.ndarray:
    """Generate keys for the case of one error per segment, using parity to get fewer, more selective keys.

    A single error flips a segment's parity. The even-parity version's candidates include the odd-parity version's
    nearest codeword, so odd-parity segments need only that codeword. Since all three parities flip, their pairwise
    XORs are unchanged and select one of four tables.
    """
    parities = [np.bitwise_count(segment).astype(np.int64) & 1 for segment in segments]
    first, second, third = (
        np.where(parity[:, None] * np.arange(6) > 0, -1, indices)
        for parity, indices in zip(parities, codeword_indices)
    )
    table_ids = 4 | (parities[0] ^ parities[1]) << 1 | parities[1] ^ parities[2]
    first = table_ids[:, None] << _TABLE_SHIFT | first << 2 * _INDEX_BITS
    keys = (
        first[:, :, None, None]
        | second[:, None, :, None] << _INDEX_BITS
        | third[:, None, None, :]
    )
    return keys.reshape(len(table_ids), 6**3)
