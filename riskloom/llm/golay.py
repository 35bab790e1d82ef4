"""Golay-code join keys: any two 64-bit fingerprints within Hamming distance 3 share at least one key.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of 4096
codewords. Decoding a word and its 23 neighbours gives either one or six codeword indices, and words
two bits apart have an index in common (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into three segments, which leaves only two cases for three differing bits.

- One segment matches exactly and the next one, cyclically, differs in at most two bits. For each
  segment, keys concatenate its raw bits with the indices of the next.
- Every segment differs in one bit. Keys concatenate one index from each. All three parities then
  flip, so their pairwise XORs are unchanged and can be part of the key too.

Keys have at least 33 bits, so unrelated fingerprints collide about once in ten million pairs. There
are about 44 keys per fingerprint, and at most 234.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A codeword's 12 high bits are its index.
_GENERATOR = 0xC75
_WORD_BITS = 23
_CHECK_BITS = 11
# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
# The number of differing bits that each key type tolerates per segment; None excludes the segment.
_ONE_INTACT = ((0, 2, None), (None, 0, 2), (2, None, 0))
_ONE_BIT_EACH = (1, 1, 1)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Build six correction masks per syndrome, by decoding the word itself and then its neighbours."""
    bit_masks = 1 << np.arange(_WORD_BITS)
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    coset_leaders = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_masks = (
        bit_masks
        ^ coset_leaders[
            np.arange(len(coset_leaders))[:, None] ^ _compute_syndromes(bit_masks)
        ]
    )
    alternatives = [
        np.setdiff1d(masks, leader)
        for leader, masks in zip(coset_leaders, neighbour_masks)
    ]
    return np.array(
        [
            [leader, *masks] if len(masks) else [leader] * 6
            for leader, masks in zip(coset_leaders, alternatives)
        ]
    )


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, nearest first, repeating it if it is the only one."""
    return (words[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all join keys of the signed 64-bit fingerprints, and the input row index of each key."""
    key_types = (
        [*_ONE_INTACT, _ONE_BIT_EACH] if max_distance == MAX_DISTANCE else _ONE_INTACT
    )
    all_segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    parity_0, parity_1, parity_2 = np.bitwise_count(all_segments) & 1
    all_keys, all_source_rows = [], []
    for key_type_id, tolerances in enumerate(key_types):
        keys = np.zeros(len(fingerprints), np.int64)
        source_rows = np.arange(len(fingerprints))
        if tolerances == _ONE_BIT_EACH:
            keys += 2 * (parity_0 ^ parity_1) + (parity_1 ^ parity_2)
        for segments, (_, width), tolerance in zip(all_segments, _SEGMENTS, tolerances):
            if tolerance == 0:
                keys = keys << width | segments[source_rows]
            elif tolerance:
                indices = nearby_indices(segments)
                # Words one bit apart each have the other's nearest index, so only the lower one is needed.
                is_used = (
                    indices < indices[:, :1]
                    if tolerance == 1
                    else indices != indices[:, :1]
                )
                is_used[:, 0] = True
                rows, cols = np.nonzero(is_used[source_rows])
                source_rows = source_rows[rows]
                keys = (
                    keys[rows] << _WORD_BITS - _CHECK_BITS | indices[source_rows, cols]
                )
        all_keys.append(keys * len(key_types) + key_type_id)
        all_source_rows.append(source_rows)
    return np.concatenate(all_keys), np.concatenate(all_source_rows)
