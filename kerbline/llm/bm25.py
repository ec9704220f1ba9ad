"""An inverted index with BM25 weights, searched by block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from kerbline.functions.columns import summarize, with_group_aggregates
from kerbline.llm.batches import run_start_mask, bounds_to_group_ids

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 32


def build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 ``weight`` of each item's distinct terms from materialized rows of ``item`` and ``terms``."""
    n_items, mean_length = items.selectExpr(
        "count(*)", "greatest(avg(size(terms)), 1D)"
    ).first()
    occurrences = items.selectExpr(
        "item", "size(terms) AS length", "posexplode(terms) AS (place, term)"
    )
    postings = summarize(occurrences, ["item", "length", "term"], uses="count(*)")
    idf = f"ln(1 + ({n_items} - holders + 0.5D) / (holders + 0.5D))"
    saturated_tf = f"uses * {K1 + 1}D / (uses + {K1}D * ({1 - B}D + {B}D * length / {mean_length}D))"
    postings = with_group_aggregates(postings, ["term"], holders="count(*)")
    return postings.selectExpr("term", "item", f"{idf} * {saturated_tf} AS weight")


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists sorted by item. The list for term ``t`` starts at ``bounds[t]`` and has max weight ``ceilings[t]``.

    For each posting, ``block_ceilings`` and ``block_ends`` hold the max weight and the last item of its block.
    """

    terms: np.ndarray
    bounds: np.ndarray
    ceilings: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_ceilings: np.ndarray
    block_ends: np.ndarray
    maybe_known: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ) -> InvertedIndex:
        """Build an index from postings in any order. Terms are 64-bit hashes."""
        order = np.lexsort([items, terms])
        terms = terms[order]
        items = items[order]
        weights = weights[order]
        bounds = np.append(np.flatnonzero(run_start_mask(terms)), len(terms))
        block_bounds = np.append(
            np.flatnonzero(
                (np.arange(len(terms)) - bounds[bounds_to_group_ids(bounds)])
                % block_size
                == 0
            ),
            len(terms),
        )
        term_filter = np.zeros(1 << (16 * len(bounds)).bit_length(), bool)
        term_filter[terms & (len(term_filter) - 1)] = True
        return cls(
            terms=terms[bounds[:-1]],
            bounds=bounds,
            ceilings=np.maximum.reduceat(weights, bounds[:-1]),
            items=items,
            weights=weights,
            block_ceilings=np.maximum.reduceat(weights, block_bounds[:-1])[
                bounds_to_group_ids(block_bounds)
            ],
            block_ends=items[block_bounds[1:] - 1][bounds_to_group_ids(block_bounds)],
            maybe_known=term_filter,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of indexed terms in ``hashes`` and the corresponding term ids."""
        positions = np.flatnonzero(
            self.maybe_known[hashes & (len(self.maybe_known) - 1)]
        )
        term_ids = np.minimum(
            np.searchsorted(self.terms, hashes[positions]), len(self.terms) - 1
        )
        is_indexed = self.terms[term_ids] == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search_all(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, item, score)`` for every match that scores at least ``threshold``.

        Queries are given as parallel arrays of query and term ids. WAND exits immediately when a query's score upper
        bound is below the threshold. That is true of most queries, so the check is vectorized across all of them.
        """
        pairs = np.sort(query_ids * len(self.terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[run_start_mask(pairs)], max(len(self.terms), 1)
        )
        bounds = np.append(np.flatnonzero(run_start_mask(query_ids)), len(query_ids))
        for candidate in np.flatnonzero(
            np.add.reduceat(self.ceilings[term_ids], bounds[:-1]) >= threshold
        ):
            for item, score in self._search(
                term_ids[bounds[candidate] : bounds[candidate + 1]], threshold
            ):
                yield int(query_ids[bounds[candidate]]), item, score

    def _search(
        self, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run block-max WAND for one query. A cursor is (current item, position, posting list end, max term weight)."""
        items, weights, block_max_weights, block_ends = map(
            memoryview, (self.items, self.weights, self.block_ceilings, self.block_ends)
        )
        starts = self.bounds[term_ids]
        columns = (
            self.items[starts],
            starts,
            self.bounds[term_ids + 1],
            self.ceilings[term_ids],
        )
        cursors = list(zip(*(column.tolist() for column in columns)))

        def advance_cursors(selected: list[tuple], target: int) -> list[tuple]:
            advanced = (
                (bisect_left(items, target, pos, stop), stop, max_weight)
                for _, pos, stop, max_weight in selected
            )
            return [
                (items[pos], pos, stop, max_weight)
                for pos, stop, max_weight in advanced
                if pos < stop
            ]

        while True:
            cursors.sort()
            # No item before the pivot appears in enough posting lists to reach the threshold.
            upper_bounds = accumulate(max_weight for *_, max_weight in cursors)
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in zip(cursors, upper_bounds)
                    if bound >= threshold
                ),
                None,
            )
            if pivot is None:
                return
            split = bisect_left(cursors, (pivot + 1,))
            leading, remaining = (
                advance_cursors(cursors[:split], pivot),
                cursors[split:],
            )
            if sum(block_max_weights[pos] for _, pos, *_ in leading) >= threshold:
                score = sum(weights[pos] for item, pos, *_ in leading if item == pivot)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            else:
                # The upper bound cannot change until one of these blocks ends or the next cursor is reached.
                skip_targets = [block_ends[pos] + 1 for _, pos, *_ in leading] + [
                    cursor[0] for cursor in remaining[:1]
                ]
                target = min(skip_targets, default=pivot + 1)
            cursors = advance_cursors(leading, target) + remaining
