"""Per-document key counts for a segment, stored as a compressed bit-sliced index (O'Neil and Quass, 1997).

Bit plane ``p`` of a key is the bitmap of documents whose count has bit ``p`` set. A bitmap keeps only its nonzero
64-bit words in memory, and only their nonzero bytes when serialized.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbline.llm.batches import (
    sizes_to_bounds,
    flatten_text_bytes,
    run_start_mask,
    bounds_to_group_ids,
)

# Three indices take six bits each: the document within a word, the word within a bitmap, and the plane.
_BITS, _LOW = 6, 63
SEGMENT_DOCS = 1 << 2 * _BITS

STORED_COLUMNS = ("slots", "masks", "bytes")

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class BitPlanes:
    """The ``words`` of all bitmaps, sorted by ``addresses``, which pack the key, plane and word index in that order."""

    addresses: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, docs: np.ndarray, occurrences: np.ndarray
    ) -> BitPlanes:
        """Sum ``occurrences`` by key and document, and encode the counts as bit planes."""
        postings, counts = _reduce_by_key(keys << 2 * _BITS | docs, occurrences, np.add)
        parts = [cls(postings[:0], np.zeros(0, np.uint64))]
        for plane in range(int(counts.max(initial=0)).bit_length()):
            keys, docs = np.divmod(postings[(counts >> plane) & 1 == 1], SEGMENT_DOCS)
            addresses = (keys << _BITS | plane) << _BITS | docs >> _BITS
            parts.append(
                cls(
                    *_reduce_sorted_by_key(
                        addresses,
                        np.uint64(1) << (docs & _LOW).view(np.uint64),
                        np.bitwise_or,
                    )
                )
            )
        return cls.union(parts)

    @classmethod
    def union(cls, parts: Iterable[BitPlanes]) -> BitPlanes:
        """Merge the bit planes of different documents in the same segment with bitwise OR."""
        addresses, words = map(
            np.concatenate, zip(*((part.addresses, part.words) for part in parts))
        )
        return cls(*_reduce_by_key(addresses, words, np.bitwise_or))

    def stored(self) -> dict[str, np.ndarray | pa.Array]:
        """Serialize each ``key`` with its document frequency ``n_docs``, ``total`` count and ``STORED_COLUMNS``."""
        keys, slots = np.divmod(self.addresses, SEGMENT_DOCS)
        bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
        # A document contains a key if its bit is set in any of the key's planes.
        presence_addresses, presence_words = _reduce_by_key(
            keys << _BITS | slots & _LOW, self.words, np.bitwise_or
        )
        data = self.words.astype("<u8").view(np.uint8)
        masks = np.packbits(data != 0)
        return {
            "key": keys[bounds[:-1]],
            "n_docs": _reduce_sorted_by_key(
                presence_addresses >> _BITS, _popcounts(presence_words), np.add
            )[1],
            "total": _reduce_sorted_by_key(
                keys, _popcounts(self.words) << (slots >> _BITS), np.add
            )[1],
            "slots": _to_binary_array(slots.astype("<u2"), 2 * bounds),
            "masks": _to_binary_array(masks, bounds),
            "bytes": _to_binary_array(
                data[data != 0], sizes_to_bounds(_popcounts(masks))[bounds]
            ),
        }


def sum_weighted_counts(
    postings: pa.Table, *weight_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each document's sum of count times weight, for each weight array (one weight per key in ``postings``).

    To avoid unpacking the bitmaps, weights are aggregated by byte position and value, then distributed to the set bits.
    """
    (slots, bounds), (masks, _), (data, _) = (
        flatten_text_bytes(postings[name].combine_chunks()) for name in STORED_COLUMNS
    )
    word_idx, byte_idx = np.divmod(np.flatnonzero(np.unpackbits(masks)), 8)
    slots, key_idx = (
        slots.view("<u2")[word_idx].astype(np.int64),
        bounds_to_group_ids(bounds // 2)[word_idx],
    )
    bins = ((slots & _LOW) * 8 + byte_idx) * 256 + data

    def sum_by_document(weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(SEGMENT_DOCS // 8 * 256, np.int64)
        np.add.at(sums, bins, weights[key_idx] << (slots >> _BITS))
        return (sums.reshape(-1, 256) @ _BYTE_TO_BITS).ravel()

    return [sum_by_document(weights.astype(np.int64)) for weights in weight_arrays]


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return _reduce_sorted_by_key(keys[order], values[order], reducer)


def _reduce_sorted_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], reducer.reduceat(values, starts)


def _popcounts(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).astype(np.int64)


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
