"""Texts as NumPy arrays inside tasks: their bytes, words and hashes, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The arrays made from a slice of this size stay in the processor's cache.
SLICE_BYTES = 512 * 1024
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array], return_type: str, as_bytes: bool = False
) -> Column:
    """A column that ``compute`` makes from slices of ``text``, one value per text. A null text is given as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[start:stop]) for start, stop in iter_slices(texts)]
        )

    text = F.coalesce("text", F.lit(""))
    return F.arrow_udf(run, return_type)(
        text.cast("binary") if as_bytes else F.make_valid_utf8(text)
    )


def iter_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_BYTES``. No text is ever cut."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // SLICE_BYTES))
    return pairwise([*starts.tolist(), len(texts)])


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and the bounds between the texts in it."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map in which every bit of the result depends on all bits given."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_groups(
    bounds: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All elements of some of the consecutive groups: for each, its group's place in ``groups``, and its own index."""
    starts = bounds[groups]
    listed = sizes_to_bounds(bounds[groups + 1] - starts)
    places = bounds_to_group_ids(listed)
    return places, (starts - listed[:-1])[places] + np.arange(len(places))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has those from ``bounds[t]`` on.

    In ``data`` each text ends with an added line feed, and text ``t`` begins at ``text_bounds[t]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Runs of anything but ASCII white space."""
        data, text_bounds = flatten_text_bytes(_append_newline(texts))
        return cls._marked(
            data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Lower-cased runs of letters and digits. Beyond ASCII, all but signs and punctuation counts as a letter."""
        data, text_bounds = flatten_text_bytes(_append_newline(pc.utf8_lower(texts)))
        inside = (
            (data >= 0x80)
            | ((data >= ord("a")) & (data <= ord("z")))
            | ((data >= ord("0")) & (data <= ord("9")))
        )
        signs = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
        marks = np.flatnonzero((data | 1) == 0xE3)
        marks = marks[data[marks + 1] == 0x80]  # U+2000 to U+203F and U+3000 to U+303F
        inside[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = False
        return cls._marked(data, text_bounds, inside)

    @classmethod
    def _marked(
        cls, data: np.ndarray, text_bounds: np.ndarray, inside: np.ndarray
    ) -> TokenizedTexts:
        starts, ends = (
            np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            text_bounds,
            inside,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def strings(self) -> pa.Array:
        offsets = pa.py_buffer(
            sizes_to_bounds(self.ends - self.starts).astype(np.int32)
        )
        return pa.StringArray.from_buffers(
            len(self.starts), offsets, pa.py_buffer(self.data[self.inside])
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum over its pieces of eight bytes, each scrambled with its place."""
        bounds = sizes_to_bounds((self.ends - self.starts + 7) >> 3)
        word = bounds_to_group_ids(bounds)
        start = (self.starts - 8 * bounds[:-1])[word] + np.arange(0, 8 * len(word), 8)
        left = self.ends[word] - start
        pieces = sliding_uint64(self.data)[start] << (8 * np.maximum(8 - left, 0)).view(
            np.uint64
        )
        sums = np.cumsum(splitmix64(splitmix64(pieces) + left.view(np.uint64)))
        return np.diff(sums[bounds[1:] - 1], prepend=np.uint64(0))


def _append_newline(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for place in range(1, n):
        combined = combined * ODD_MULTIPLIER + hashes[place : place + count]
    return combined
