"""Content-defined chunking of texts into phrases, and byte-level comparison of phrase-aligned suffixes.

Anchors are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003): in each window of ``gap`` positions, the
position whose next few bytes have the minimum hash is an anchor. Equal strings therefore have anchors at the same
relative offsets, wherever they occur. The phrase at an anchor is long enough to determine the next anchor.

Periodic text has one anchor per period, all with the same phrase. Only two are kept to represent the whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from kerbline.llm.batches import (
    ODD_MULTIPLIER,
    sizes_to_bounds,
    flatten_text_bytes,
    run_start_mask,
    sliding_uint64,
    to_list_array,
    bounds_to_group_ids,
)

SUFFIX_CONTEXT_SCHEMA = "text_no long, rank long, anchor long, extent long, core long, core_bytes long, head binary, tail binary"
SPANS_SCHEMA = "text_no bigint, start bigint, end bigint"
FINDINGS_SCHEMA = f"{SPANS_SCHEMA}, is_repeat boolean, high bigint, low bigint"

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases for detecting repeated substrings of at least ``min_bytes``."""

    min_bytes: int

    def __post_init__(self):
        if self.min_bytes < 2:
            raise ValueError("repeats must be at least 2 bytes long")

    @property
    def gap(self) -> int:
        return max(self.min_bytes // 3, 1)

    @property
    def hashed_bytes(self) -> int:
        return min(max(self.min_bytes // 8, 1), 8)

    @property
    def phrase_bytes(self) -> int:
        return self.gap + self.hashed_bytes

    def symbols(self, texts: pa.Array) -> pa.Array:
        """Return the sequence of phrase hashes for each text."""
        parsed_texts = map(self._parse, texts.to_pylist())
        sequences = [
            parsed.symbols[run_start_mask(parsed.places)] for parsed in parsed_texts
        ]
        return to_list_array(
            np.concatenate(sequences),
            sizes_to_bounds([len(symbols) for symbols in sequences]),
        )

    def surroundings(
        self,
        text_no: int,
        text: bytes,
        phrases: list[int],
        ranks: list[int],
        depth: int,
    ) -> pa.Table:
        """Return ``SUFFIX_CONTEXT_SCHEMA`` rows for the ranked ``phrases`` of a text that could anchor a repeat.

        A substring of ``min_bytes`` is assigned to the anchor of its first ``gap`` positions. All substrings of an
        anchor contain its core: up to ``depth`` phrases, ending at the first periodic one. They differ in how much
        they include of the preceding ``head`` (stored reversed) and the following ``tail``. In the interior of a
        periodic run, anchors within the next ``extent`` bytes have identical context and get no separate rows.
        """
        anchors, first_starts, symbols, symbol_indices, is_periodic = self._parse(text)
        rank = np.full(symbol_indices[-1] + 1, -1)
        rank[phrases] = ranks
        rank = rank[symbol_indices]
        last_starts = np.minimum(
            np.append(first_starts[1:] - 1, anchors[-1]), len(text) - self.min_bytes
        )
        # Every substring of an anchor contains the phrases up to its stop, so a repeat requires all to be ranked.
        stops = np.searchsorted(
            anchors,
            anchors + self.min_bytes - self.gap + 1 - self.phrase_bytes,
            "right",
        )
        unranked_counts = sizes_to_bounds(rank < 0)
        extents = self._extents(anchors, symbols)
        selected = np.flatnonzero(
            (unranked_counts[stops] == unranked_counts[:-1])
            & (first_starts <= last_starts)
            & (extents >= 0)
        )
        periodic = np.append(np.flatnonzero(is_periodic), len(anchors))
        last_phrases = np.minimum(
            np.minimum(stops[selected], selected + depth) - 1,
            periodic[np.searchsorted(periodic, selected)],
        )
        core_ends = anchors[last_phrases] + self.phrase_bytes
        ends = last_starts[selected] + self.min_bytes
        offsets = np.column_stack(
            [first_starts[selected], anchors[selected], core_ends, ends]
        ).tolist()
        return pa.table(
            {
                "text_no": np.full(len(selected), text_no),
                "rank": rank[selected],
                "anchor": anchors[selected],
                "extent": extents[selected],
                "core": _hash_strings(
                    text[anchor:core_end] for _, anchor, core_end, _ in offsets
                ),
                "core_bytes": core_ends - anchors[selected],
                "head": pa.array(
                    [text[start:anchor][::-1] for start, anchor, _, _ in offsets],
                    pa.binary(),
                ),
                "tail": pa.array(
                    [text[core_end:end] for _, _, core_end, end in offsets], pa.binary()
                ),
            }
        )

    def repeats(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield ``FINDINGS_SCHEMA`` batches for a contiguous suffix array slice with ``SUFFIX_CONTEXT_SCHEMA``.

        Adjacent rows with the same core form a run. Within a run, suffixes that start n bytes before the anchor
        match for ``min_bytes`` if their heads match for n bytes and their tails match for the remainder. The first
        and last runs may continue in other batches, so each of their distinct substrings is also emitted with the
        ``high`` and ``low`` halves of its digest, for :func:`resolve_repeated_spans`.
        """
        numeric_batch = batch.select(
            ["text_no", "anchor", "extent", "core", "core_bytes"]
        )
        text_no, anchors, extents, cores, core_bytes = (
            column.to_numpy() for column in numeric_batch.columns
        )
        run_ids = np.cumsum(run_start_mask(cores))
        remaining_bytes = self.min_bytes - core_bytes
        heads = _SortedStrings.within(run_ids, batch["head"])
        tails = _SortedStrings.within(run_ids, batch["tail"])
        is_boundary_run = (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
        head_bytes = batch["head"].to_pylist()
        tail_bytes = batch["tail"].to_pylist()
        min_offsets = np.full(len(run_ids), self.gap)
        max_offsets = np.full(len(run_ids), -1)
        for offset in range(self.gap):
            keys = heads.classes(offset) * (len(run_ids) + 1) + tails.classes(
                remaining_bytes - offset
            )
            order = np.flatnonzero(
                (heads.lengths >= offset) & (tails.lengths >= remaining_bytes - offset)
            )
            order = order[np.argsort(keys[order])]
            is_first = run_start_mask(keys[order])
            repeated = order[~(is_first & np.roll(is_first, -1)) | (extents[order] > 0)]
            min_offsets[repeated], max_offsets[repeated] = (
                np.minimum(min_offsets[repeated], offset),
                offset,
            )
            rows = order[is_first & is_boundary_run[order]]
            digests = [
                xxh3_128_digest(
                    b"%d,%d,%b%b"
                    % (
                        core,
                        offset,
                        head_bytes[row][:offset],
                        tail_bytes[row][: remaining - offset],
                    )
                )
                for row, core, remaining in zip(
                    rows.tolist(), cores[rows].tolist(), remaining_bytes[rows].tolist()
                )
            ]
            yield _build_findings_batch(
                text_no[rows],
                anchors[rows] - offset,
                anchors[rows] - offset + self.min_bytes,
                digests,
            )
        spans = (
            text_no,
            anchors - max_offsets,
            anchors + extents - min_offsets + self.min_bytes,
        )
        yield _build_findings_batch(
            *_merge_spans(*(column[max_offsets >= 0] for column in spans)), digests=None
        )

    def _extents(self, anchors: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Collapse anchors whose context lies within one periodic run: the first gets their extent, the rest -1."""
        run_bounds = np.append(np.flatnonzero(run_start_mask(symbols)), len(symbols))
        run_ends = (
            anchors[run_bounds[1:] - 1][bounds_to_group_ids(run_bounds)]
            + self.phrase_bytes
        )
        is_interior = ~run_start_mask(symbols) & (anchors + self.min_bytes < run_ends)
        starts, stops = (
            np.flatnonzero(np.diff(is_interior, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        extents = np.where(is_interior, -1, 0)
        extents[starts] = anchors[stops - 1] - anchors[starts]
        return extents

    def _parse(self, text: bytes) -> _ParsedPhrases:
        n_positions = (
            len(text) - self.hashed_bytes + 1 if len(text) >= self.min_bytes else 0
        )
        minimizers = sliding_uint64(np.frombuffer(text, np.uint8))[
            :n_positions
        ] << np.uint64(64 - 8 * self.hashed_bytes)
        # Pack the hash into the high 32 bits and the position into the low 32, so ties go to the leftmost position.
        minimizers = (minimizers * ODD_MULTIPLIER & _HIGH_32_BITS_MASK) | np.arange(
            n_positions, dtype=np.uint64
        )
        width = 1
        while width < self.gap:
            step = min(width, self.gap - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        first_starts = np.flatnonzero(run_start_mask(minimizers))
        anchors = (minimizers[first_starts] & ~_HIGH_32_BITS_MASK).view(np.int64)
        hashes = minimizers[first_starts] & _HIGH_32_BITS_MASK
        size = self.phrase_bytes
        n_complete = np.searchsorted(anchors, len(text) - size, "right")
        symbols = _hash_strings(
            text[anchor : anchor + size] for anchor in memoryview(anchors[:n_complete])
        )
        keep_mask = run_start_mask(symbols)
        keep_mask[1:] |= keep_mask[:-1].copy()
        is_periodic = hashes[:n_complete] == hashes[1 : n_complete + 1]
        return _ParsedPhrases(
            anchors[:n_complete],
            first_starts[:n_complete],
            symbols,
            np.cumsum(keep_mask) - 1,
            is_periodic,
        )


def resolve_repeated_spans(findings: pa.Array) -> pa.Table:
    """Return ``SPANS_SCHEMA`` rows for confirmed repeats and for substrings reported by multiple batches.

    All findings with the same digest must be passed in the same call.
    """
    *spans, is_repeat, high, low = (
        column.to_numpy(zero_copy_only=False) for column in findings.flatten()
    )
    order = np.lexsort([low, high])
    is_first = run_start_mask(high[order]) | run_start_mask(low[order])
    repeats = order[is_repeat[order] | ~(is_first & np.roll(is_first, -1))]
    return pa.table(
        list(_merge_spans(*(column[repeats] for column in spans))),
        ["text_no", "start", "end"],
    )


class _ParsedPhrases(NamedTuple):
    """Parallel arrays for the anchors that are followed by a complete phrase.

    For each anchor: the start of the first window that selects it, its phrase hash, that symbol's index in the text's
    sequence, and whether the next anchor has the same prefix hash.
    """

    anchors: np.ndarray
    first_starts: np.ndarray
    symbols: np.ndarray
    places: np.ndarray
    is_periodic: np.ndarray


@dataclass(frozen=True)
class _SortedStrings:
    """The sort ``order`` of byte strings by run and value, with their longest common prefix (LCP) array.

    ``shares`` holds each string's LCP length with its predecessor, or -1 at the start of a run.
    """

    lengths: np.ndarray
    order: np.ndarray
    shares: np.ndarray

    @classmethod
    def within(cls, run_ids: np.ndarray, strings: pa.Array) -> _SortedStrings:
        sort_keys = [("run", "ascending"), ("string", "ascending")]
        order = (
            pc.sort_indices(pa.table({"run": run_ids, "string": strings}), sort_keys)
            .to_numpy()
            .astype(np.int64)
        )
        data, bounds = flatten_text_bytes(strings.take(order))
        lengths = np.diff(bounds)
        data_mask = np.arange(lengths.max() + 1) < lengths[:, None]
        padded = np.zeros(data_mask.shape, np.uint8)
        padded[data_mask] = data
        lcp = np.argmin(
            (padded[1:] == padded[:-1]) & data_mask[1:] & data_mask[:-1], axis=1
        )
        return cls(
            pc.binary_length(strings).to_numpy(),
            order,
            np.where(run_start_mask(run_ids), -1, np.append(0, lcp)),
        )

    def classes(self, prefix_length: np.ndarray | int) -> np.ndarray:
        """Return equivalence class ids that group each run's strings by their first ``prefix_length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shares < prefix_length)
        return class_ids


def _hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def _merge_spans(
    text_no: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive overlapping or adjacent spans within each text, preserving the bytes covered."""
    order = np.lexsort([starts, text_no])
    text_no = text_no[order]
    starts = starts[order]
    ends = ends[order]
    group_starts = np.flatnonzero(run_start_mask(text_no) | (starts > np.roll(ends, 1)))
    return (
        text_no[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _build_findings_batch(
    text_no: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: list[bytes] | None,
) -> pa.RecordBatch:
    """Build a ``FINDINGS_SCHEMA`` batch.

    Spans without digests are confirmed repeats. They use ``text_no`` instead, which also spreads them across buckets.
    """
    high, low = (
        (text_no, text_no)
        if digests is None
        else np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    )
    spans = {"text_no": text_no, "start": starts, "end": ends}
    return pa.record_batch(
        spans
        | {"is_repeat": np.full(len(starts), digests is None), "high": high, "low": low}
    )
