"""Align two tokenizers over a corpus to find which tokens correspond and in how many documents.

Token boundaries shared by both tokenizers split a text into *groups*. Within a group, every token of A is *linked* to
every token of B. A single scan builds an inverted index of the links: for each token id pair and document segment,
bitmaps of the documents that contain the pair (:mod:`kerbline.llm.bitmaps`). Their popcounts sum to the corpus counts,
and the same postings map those counts back to the documents. Text is never shuffled or tokenized twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.functions.columns import with_columns, summarize
from kerbline.llm.batches import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    expand_groups,
    iter_slices,
)
from kerbline.llm.bitmaps import (
    SEGMENT_DOCS,
    STORED_COLUMNS,
    BitPlanes,
    sum_weighted_counts,
)
from kerbline.llm.token_links import ID_BITS, TokenizerPair, WordLinks
from kerbline.runtime import materialize_as_parquet, broadcast_if_small

# Flush a segment once its texts reach this size, to bound memory use in the tasks that build and read it.
SEGMENT_BYTES = 16 * 1024 * 1024

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_INDEX_COLUMNS = (
    "number bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
    " segment bigint, pair bigint, n_docs bigint, slots binary, masks binary, bytes binary"
)
_SCORE_COLUMNS = "number bigint, n_best bigint, count_sum bigint"


@dataclass(frozen=True)
class LinkIndex:
    """A materialized index of ``documents``, keyed by ``number``, and ``postings``, keyed by ``segment`` and ``pair``.

    A segment's id is the number of its first document. A pair has one row per segment regardless of its frequency.
    """

    documents: DataFrame
    postings: DataFrame

    @cached_property
    def pairs(self) -> DataFrame:
        """Corpus-level ``n_docs``, ``n_links`` and ``is_best`` for each linked pair of token ids ``a`` and ``b``.

        ``is_best`` marks the pairs with the highest document frequency for their ``a``, including ties. These rows
        form the mapping from A to B.
        """
        pair_counts = summarize(
            self.postings, ["pair"], n_docs="sum(n_docs)", n_links="sum(n_links)"
        )
        id_exprs = (
            f"int(shiftright(pair, {ID_BITS})) AS a",
            f"int(pair % {1 << ID_BITS}) AS b",
        )
        pair_counts = materialize_as_parquet(pair_counts.selectExpr("*", *id_exprs))
        # Safe to broadcast: at most one row per token in A's vocabulary.
        max_counts = F.broadcast(summarize(pair_counts, ["a"], highest="max(n_docs)"))
        return pair_counts.join(max_counts, "a").selectExpr(
            "* EXCEPT (highest)", "n_docs = highest AS is_best"
        )

    def merged(self, other: LinkIndex) -> LinkIndex:
        """Merge two indexes without rereading any text. Both must have been built with the same tokenizers.

        The segments of ``other`` are renumbered to follow this index's, so bitmaps are unchanged and counts are
        additive. A document present in both is counted twice. Either index may be empty.
        """
        offset = self.documents.selectExpr("coalesce(max(number) + 1, 0)").first()[0]
        return LinkIndex(
            self.documents.unionByName(
                with_columns(other.documents, number=F.col("number") + offset)
            ),
            self.postings.unionByName(
                with_columns(other.postings, segment=F.col("segment") + offset)
            ),
        )

    def scored_documents(self) -> DataFrame:
        """Return the documents with ``n_best`` and ``count_sum`` added.

        ``n_best`` counts a document's links whose pair ``is_best``. ``count_sum`` sums ``n_docs`` over all its links.
        """

        def score_segment(postings: pa.Table, counts: pa.Table) -> pa.Table:
            counts = counts.take(pc.index_in(postings["pair"], counts["asked"]))
            count_sum, n_best = sum_weighted_counts(
                postings, counts["count"].to_numpy(), counts["best"].to_numpy()
            )
            linked_docs = np.flatnonzero(count_sum)
            doc_numbers = postings["segment"][0].as_py() + linked_docs
            return pa.table(
                {
                    "number": doc_numbers,
                    "n_best": n_best[linked_docs],
                    "count_sum": count_sum[linked_docs],
                }
            )

        # Join only the key columns to the counts, so the bitmaps are shuffled just once.
        counts = self.postings.select("segment", "pair").join(self.pairs, "pair")
        counts = counts.selectExpr(
            "segment AS asker", "pair AS asked", "n_docs AS count", "is_best AS best"
        )
        segments = self.postings.select("segment", "pair", *STORED_COLUMNS).groupBy(
            "segment"
        )
        scores = segments.cogroup(counts.groupBy("asker")).applyInArrow(
            score_segment, _SCORE_COLUMNS
        )
        return (
            self.documents.join(scores, "number", "left")
            .fillna(0, ["n_best", "count_sum"])
            .drop("number")
        )

    def search(self, query: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of every document that links a pair in ``query``.

        ``query`` has token ids ``a`` and ``b`` and an integer ``weight``. In the result, ``n_matches`` counts the
        matching links and ``score`` sums their weights. Only the postings of queried pairs are shuffled. Weights of
        duplicate pairs are summed. Rows with a null or an out-of-range id match nothing, other columns are ignored,
        and an empty query or index returns an empty DataFrame.
        """

        def score_segment(postings: pa.Table) -> pa.Table:
            n_matches, scores = sum_weighted_counts(
                postings, np.ones(len(postings)), postings["weight"].to_numpy()
            )
            matched = np.flatnonzero(n_matches)
            doc_numbers = postings["segment"][0].as_py() + matched
            return pa.table(
                {
                    "number": doc_numbers,
                    "n_matches": n_matches[matched],
                    "score": scores[matched],
                }
            )

        weights = query.selectExpr(
            "bigint(a) AS a", "bigint(b) AS b", "bigint(weight) AS weight"
        ).dropna()
        weights = weights.where(f"least(a, b) >= 0 AND greatest(a, b) < {1 << ID_BITS}")
        weights = materialize_as_parquet(
            summarize(
                weights,
                [F.expr(f"shiftleft(a, {ID_BITS}) + b AS pair")],
                weight="sum(weight)",
            )
        )
        hits = self.postings.select("segment", "pair", *STORED_COLUMNS).join(
            broadcast_if_small(weights), "pair"
        )
        scores = hits.groupBy("segment").applyInArrow(
            score_segment, "number bigint, n_matches bigint, score bigint"
        )
        return (
            self.documents.select("number", "doc_id")
            .join(scores, "number")
            .drop("number")
        )


def build_link_index(
    docs: DataFrame, tokenizers: TokenizerPair, groups: Column | None = None
) -> LinkIndex:
    """Encode each ``text`` in full with both tokenizers (leading space, no special tokens) and index its links.

    The indexed documents have ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and
    ``groups``, which lists the token ids in order, e.g. ``a1,a2|b1;a3|b2,b3``. That string is four times the size of
    the text, so the ``groups`` argument accepts a named column derived from it to store instead.

    A text that is null or empty, or does not round-trip byte for byte through both tokenizers, gets zero counts and
    empty ``groups``. There is no length limit, and special token names are treated as plain text. Each row is one
    document: duplicates are counted separately and null ids are preserved. Other columns are ignored, and empty input
    produces an empty index.
    """
    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(_INDEX_COLUMNS)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            for columns in _index_segment(segment, tokenizers):
                nulls = pa.nulls(len(columns["n_links"]))
                yield pa.record_batch(
                    [columns.get(name, nulls) for name in arrow_schema.names],
                    arrow_schema,
                )

    texts = docs.selectExpr(
        "doc_id",
        "monotonically_increasing_id() AS number",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    index_df = texts.mapInArrow(index_partition, schema)
    groups = F.col("groups") if groups is None else groups
    group_columns = index_df.select(groups).columns
    index_df = materialize_as_parquet(
        index_df.select(*(name for name in schema.names if name != "groups"), groups)
    )
    return LinkIndex(
        index_df.where("number IS NOT NULL").select(
            "number", "doc_id", *_SIZES, *group_columns
        ),
        index_df.where("segment IS NOT NULL").select(
            "segment", "pair", "n_docs", "n_links", *STORED_COLUMNS
        ),
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition into segments capped at ``SEGMENT_DOCS`` documents and roughly ``SEGMENT_BYTES``."""
    buffered, n_docs, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = n_bytes + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy()
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, SEGMENT_BYTES)) + 1,
                SEGMENT_DOCS - n_docs,
                len(batch),
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            n_docs = n_docs + n_rows
            n_bytes = cumulative_bytes[n_rows - 1]
            if n_docs == SEGMENT_DOCS or n_bytes >= SEGMENT_BYTES:
                yield pa.concat_batches(buffered)
                buffered, n_docs, n_bytes = [], 0, 0
    if buffered:
        yield pa.concat_batches(buffered)


def _index_segment(
    segment: pa.RecordBatch, tokenizers: TokenizerPair
) -> Iterator[dict]:
    """Yield a segment's document columns one slice at a time, followed by its posting columns."""
    word_lists = tokenizers.words(segment["text"])
    encoded = word_lists.values.dictionary_encode()
    links = tokenizers.link(encoded.dictionary)
    words = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    slice_planes = []
    for start, stop in iter_slices(segment["text"]):
        doc_stats, planes = _align_documents(
            links,
            words[bounds[start] : bounds[stop]],
            np.diff(bounds[start : stop + 1]),
            start,
        )
        slice_planes.append(planes)
        yield {
            name: segment[name][start:stop] for name in ("doc_id", "number")
        } | doc_stats
    postings = BitPlanes.union(slice_planes).stored()
    segment_ids = np.full(len(postings["key"]), segment["number"][0].as_py())
    yield postings | {
        "segment": segment_ids,
        "pair": postings["key"],
        "n_links": postings["total"],
    }


def _align_documents(
    links: WordLinks, words: np.ndarray, lengths: np.ndarray, doc_offset: int
) -> tuple[dict, BitPlanes]:
    """Compute alignment statistics and bit planes for consecutive documents from their word ids and word counts."""
    docs = bounds_to_group_ids(sizes_to_bounds(lengths))
    is_lossless = (
        np.bincount(
            docs[links.facts["n_a"].to_numpy()[words] == 0], minlength=len(lengths)
        )
        == 0
    )
    words = words[is_lossless[docs]]
    docs = docs[is_lossless[docs]]
    bounds = sizes_to_bounds(lengths * is_lossless)
    word_stats = links.facts.take(words)
    doc_stats = {
        name: np.diff(sizes_to_bounds(word_stats[name].to_numpy())[bounds])
        for name in _SIZES
    }
    doc_stats["groups"] = pc.binary_join(
        to_list_array(word_stats["groups"], bounds), ";"
    )

    word_doc_keys, counts = np.unique(
        words.astype(np.int64) * SEGMENT_DOCS + doc_offset + docs, return_counts=True
    )
    key_idx, link_idx = expand_groups(links.bounds, word_doc_keys // SEGMENT_DOCS)
    return doc_stats, BitPlanes.of(
        links.pairs[link_idx],
        (word_doc_keys % SEGMENT_DOCS)[key_idx],
        counts[key_idx] * links.times[link_idx],
    )
