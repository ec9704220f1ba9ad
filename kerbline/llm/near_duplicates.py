"""Near-duplicate detection: MinHash LSH candidates, filtered by b-bit signatures and verified on full shingle sets.

Exact duplicates are collapsed first. Texts that share a band form a neighbourhood keyed by their minimum node id, the
leader. Each neighbourhood is split into blocks of bounded size, and a task processes one tile (one or two blocks). It
only compares pairs that are not yet connected and returns a spanning forest, so pairs are never materialized as rows.

The first pass searches each block independently, together with the leader. This resolves most neighbourhoods and
connects the bulk of a large duplicate cluster in linear time. Multi-block neighbourhoods that still have several
components, such as pages from one template, are pooled for a second pass. Prefix filtering assigns these texts to
*candidate groups* by their rarest shingles without losing any match (Xiao et al., 2008). Texts outside a group's
largest component are then compared with all other texts in the group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import (
    with_columns,
    semi_join,
    allow_skew_join,
    summarize,
    with_group_aggregates,
)
from kerbline.llm.batches import (
    ODD_MULTIPLIER,
    sizes_to_bounds,
    to_list_array,
    map_text_batches,
    bounds_to_group_ids,
    splitmix64,
)
from kerbline.llm.frames import (
    select_candidate_texts,
    text_digest,
    temp_column_name,
    with_lookup,
    with_texts,
    with_sparse_lookup,
)
from kerbline.llm.minhash import SKETCH_TYPE, MinHash
from kerbline.operators.components import find_connected_components
from kerbline.runtime import materialize_as_parquet

_TILE_KEYS = ["leader", "row", "column"]
_NODE_COLUMNS = ["node", "component", "digest", "n_shingles", "signature"]
# Candidate groups replicate a text once per block it is compared with, so their blocks are larger by this factor.
_TILE_GROWTH = 12


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the number of texts and shingles per block. These do not affect the result."""

    texts: int = 128
    shingles: int = 500_000

    def blocks(self, members: str = "true", scale: int = 1) -> str:
        """Build a SQL aggregate for the block count of rows matching ``members``, at ``scale`` times the text limit."""
        by_texts = f"count_if({members}) / {self.texts * scale}"
        by_shingles = f"sum(if({members}, least(n_shingles, {self.shingles}), 0)) / {self.shingles}"
        return f"ceil(greatest({by_texts}, {by_shingles}))"


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the row's connected component) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's set contains its distinct shingles, or its
    whole word sequence if that is shorter than one shingle. ``kept`` is true when ``doc_id`` equals ``component_id``.

    Null texts and texts without words have an empty set and match nothing. All rows are returned, and duplicate rows
    get the same result. A null id is the ``component_id`` only if the component has no other id. Text length is not
    limited. Existing output columns are overwritten, and empty input gives empty output.
    """

    def build_labels_expr(match: str) -> str:
        component = f"if({match}.n_shingles > 0, {match}.component_id, doc_id)"
        return f"struct({match}.n_shingles, {component} AS component_id, doc_id <=> {component} AS kept)"

    texts = _cluster_texts(docs, minhash, block).select(
        "digest", "n_shingles", "component_id"
    )
    return with_lookup(docs, texts, build_labels_expr, digest=text_digest())


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id``, unchanged, from each :func:`group_near_duplicates` group.

    Exactly one row is kept on ties, including duplicate rows. Rows without words belong to no group and are all kept.
    """
    duplicates = _cluster_texts(docs, minhash, block).where(
        "n_shingles > 0 AND n_rows > 1"
    )
    duplicates = duplicates.select("digest", "component_id", "leads")
    status_col = temp_column_name()

    def build_status_expr(match: str) -> str:
        is_canonical = f"{match}.leads AND doc_id <=> {match}.component_id"
        return f"struct(CASE WHEN {match} IS NULL THEN 'alone' WHEN {is_canonical} THEN 'first' END AS {status_col})"

    classified = with_sparse_lookup(docs, duplicates, build_status_expr)
    canonical_docs = (
        classified.where(f"{status_col} = 'first'")
        .withColumn(status_col, text_digest())
        .dropDuplicates([status_col])
    )
    return (
        classified.where(f"{status_col} = 'alone'")
        .drop(status_col)
        .union(canonical_docs.drop(status_col))
    )


def _cluster_texts(docs: DataFrame, minhash: MinHash, block: BlockSize) -> DataFrame:
    """Materialize one row per distinct text with its component's id and ``n_rows``, and a canonical flag, ``leads``."""
    sketch = map_text_batches(minhash.sketches, SKETCH_TYPE)
    sketched = docs.select(
        "doc_id", text_digest().alias("digest"), sketch.alias("sketch")
    )
    texts = summarize(
        sketched,
        ["digest"],
        doc_id="min(doc_id)",
        copies="count(*)",
        sketch="first(sketch)",
    )
    texts = materialize_as_parquet(
        with_columns(
            texts.select("*", "sketch.*"), node=F.monotonically_increasing_id()
        ).drop("sketch")
    )

    members = materialize_as_parquet(
        with_group_aggregates(
            _build_band_neighbourhoods(texts), ["leader"], blocks=block.blocks()
        )
    )
    candidates = _suspects(_build_diagonal_tiles(members), minhash)
    multi_block_members = members.where("blocks > 1")
    if multi_block_members.isEmpty():
        components = find_connected_components(
            _verify_candidates(candidates, docs, minhash)
        )
    else:
        # Three steps read these texts, so materialize them to scan the corpus only once.
        docs = materialize_as_parquet(
            select_candidate_texts(
                candidates.select("digest").union(multi_block_members.select("digest")),
                docs,
            )
        )
        components = find_connected_components(
            _verify_candidates(candidates, docs, minhash)
        )
        unresolved = _find_unresolved_texts(
            _with_component_labels(multi_block_members, components)
        )
        if not unresolved.isEmpty():
            candidate_groups = _build_candidate_groups(
                _select_prefix_shingles(
                    _build_shingle_sets(unresolved, docs, minhash), minhash.percent
                )
            )
            candidates = _suspects(
                _stray_tiles(candidate_groups.join(unresolved, "node"), block), minhash
            )
            components = _merge_components(
                components,
                find_connected_components(
                    _verify_candidates(candidates, docs, minhash)
                ),
            )

    canonical_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, digest))"
    texts = _with_component_labels(texts.drop("bands", "signature"), components)
    texts = with_group_aggregates(
        texts, ["component"], first=canonical_expr, n_rows="sum(copies)"
    )
    texts = with_columns(
        texts, component_id="first.doc_id", leads="digest = first.digest"
    )
    return materialize_as_parquet(
        texts.select("digest", "n_shingles", "n_rows", "component_id", "leads")
    )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        rows.join(components, "node", "left"), component="coalesce(smallest, node)"
    ).drop("smallest")


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel components by applying the ``merges`` between their smallest nodes."""
    joined = components.join(merges.toDF("smallest", "merged"), "smallest", "left")
    return joined.selectExpr("node", "coalesce(merged, smallest) AS smallest").union(
        merges
    )


def _build_band_neighbourhoods(texts: DataFrame) -> DataFrame:
    """Return one row per text and ``leader`` of a band it shares. A leader belongs to its own neighbourhood."""
    bands = texts.selectExpr("node", "explode(bands) AS band")
    shared_bands = summarize(
        bands, ["band"], leader="min(node)", last="max(node)"
    ).where("leader < last")
    pairs = (
        bands.join(allow_skew_join(shared_bands).hint("shuffle_hash"), "band")
        .select("leader", "node")
        .distinct()
    )
    return pairs.join(texts.select("node", "digest", "n_shingles", "signature"), "node")


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader to each."""
    block_ids = "if(node = leader, sequence(0, blocks - 1), array(pmod(xxhash64(leader, node), blocks)))"
    return with_columns(
        with_columns(members, block=f"explode({block_ids})"),
        row="block",
        column="block",
        component="node",
    )


def _find_unresolved_texts(members: DataFrame) -> DataFrame:
    """Materialize one row per text that belongs to a neighbourhood with multiple components.

    ``is_outside`` flags texts outside the largest component of any such neighbourhood. It is true for at least one
    text in every pair of neighbours that are not yet connected.
    """
    sizes = summarize(members, ["leader", "component"], size="count(*)")
    largest = summarize(
        sizes,
        ["leader"],
        largest="max(struct(size, component)).component",
        parts="count(*)",
    )
    members = members.join(allow_skew_join(largest.where("parts > 1")), "leader")
    return materialize_as_parquet(
        summarize(members, _NODE_COLUMNS, is_outside="bool_or(component <> largest)")
    )


def _build_shingle_sets(
    unresolved: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.shingle_sets(texts)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_bounds([len(elements) for elements in shingle_sets]),
        )

    shingle_sets = with_columns(
        with_texts(unresolved, docs),
        shingles=map_text_batches(compute_shingles, "array<bigint>"),
    )
    return materialize_as_parquet(
        shingle_sets.select("node", "component", "n_shingles", "is_outside", "shingles")
    )


def _select_prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Materialize one row per text and ``shingle`` that could be the rarest one it shares with a near-duplicate.

    The overlap is then at most ``rest``, the length of the suffix starting at that shingle. The suffix must be long
    enough to meet the threshold, and it bounds the other text's size by ``reach``. Boilerplate sorts last, so it is
    rarely selected.

    Few texts need their shingles ranked. Those with too many unique shingles cannot match anything, and those in a
    group's largest component only emit shingles that appear in the prefixes of texts outside it.
    """

    def explode_shingles(texts: DataFrame) -> DataFrame:
        return texts.selectExpr(
            "explode(shingles) AS shingle", "node", "component", "n_shingles"
        )

    doc_frequencies = materialize_as_parquet(
        summarize(
            explode_shingles(shingle_sets),
            ["shingle"],
            holders="count(*)",
            node="min(node)",
        )
    )
    unique_counts = summarize(
        doc_frequencies.where("holders = 1"), ["node"], own="count(*)"
    )
    can_match = f"100 * (n_shingles - coalesce(own, 0)) >= {percent} * n_shingles"
    shingle_sets = materialize_as_parquet(
        shingle_sets.join(unique_counts, "node", "left").where(can_match)
    )

    prefixes = explode_shingles(shingle_sets.where("is_outside")).join(
        doc_frequencies.where("holders > 1").drop("node"), "shingle"
    )
    prefixes = with_columns(
        prefixes,
        rest="bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))",
    )
    prefixes = materialize_as_parquet(
        prefixes.where(f"100 * rest >= {percent} * n_shingles").drop("holders")
    )
    prefix_matches = with_columns(
        semi_join(
            explode_shingles(shingle_sets.where("NOT is_outside")),
            prefixes,
            ["shingle"],
        ),
        rest="n_shingles",
    )
    return materialize_as_parquet(
        with_columns(
            prefixes.unionByName(prefix_matches),
            reach=f"rest * {100 + percent} DIV {percent} - n_shingles",
        )
    )


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Materialize ``leader`` and ``node`` rows that group texts sharing a shingle and passing the length filter.

    ``stray`` flags texts outside the shingle's largest component. Shingles map to the same group if they occur in the
    same texts, or if the same component contains the majority of their texts.
    """
    aggregations = {
        "least": "min(n_shingles)",
        "farthest": "max(reach)",
        "holders": "bit_xor(xxhash64(node))",
    }
    shingle_stats = summarize(
        summarize(prefixes, ["shingle", "component"], size="count(*)", **aggregations),
        ["shingle"],
        size="sum(size)",
        largest="max(struct(size, component))",
        least="min(least)",
        farthest="max(farthest)",
        holders="bit_xor(holders)",
    )
    members = prefixes.join(
        allow_skew_join(shingle_stats.where("largest.size < size")), "shingle"
    )
    members = members.where("least <= reach AND n_shingles <= farthest")
    leader = "if(2 * largest.size > size, largest.component, holders) AS leader"
    return materialize_as_parquet(
        members.selectExpr(
            leader, "node", "component <> largest.component AS stray"
        ).distinct()
    )


def _stray_tiles(members: DataFrame, block: BlockSize) -> DataFrame:
    """Build tiles for all pairs in a candidate group that include a ``stray`` row. Such rows fill the first blocks."""
    block_counts = {
        "strays": block.blocks("stray", _TILE_GROWTH),
        "others": block.blocks("NOT stray", _TILE_GROWTH),
    }
    members = with_group_aggregates(members, ["leader"], **block_counts)
    block_id = (
        "if(stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), others))"
    )
    members = with_columns(members.where("strays > 0"), block=block_id)
    members = with_columns(
        members, other="explode(sequence(0, strays - 1 + if(stray, others, 0)))"
    )
    return with_columns(
        members, row="least(block, other)", column="greatest(block, other)"
    )


def _suspects(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize the texts that pass the signature filter, each with the id (``circle``) of its candidate cluster.

    A cluster is a set of texts connected by candidate pairs. Its id is a hash of its members, so a cluster that
    appears in many tiles is fetched and verified only once.
    """
    # Partitioning by leader alone would also satisfy the groupBy, leaving an entire candidate group in one task.
    tiles = tiles.select(*_TILE_KEYS, "block", *_NODE_COLUMNS).repartition(*_TILE_KEYS)

    def screen_tile(tile: pa.Table) -> pa.Table:
        nodes, components, blocks = (
            tile[name].to_numpy() for name in ("node", "component", "block")
        )
        filter_by_signature = minhash.screen(
            tile["signature"], tile["n_shingles"].to_numpy()
        )
        is_diagonal = tile["row"][0] == tile["column"][0]

        def find_candidates(index: int, others: np.ndarray) -> np.ndarray:
            needs_comparison = (components[others] != components[index]) & (
                is_diagonal | (blocks[others] != blocks[index])
            )
            return filter_by_signature(index, others[needs_comparison])

        labels = _propagate_min_labels(np.arange(len(tile)), find_candidates)
        cluster_hashes = np.zeros(len(tile), np.uint64)
        np.add.at(
            cluster_hashes, labels, splitmix64(nodes.view(np.uint64) + ODD_MULTIPLIER)
        )
        clustered = tile.select(_NODE_COLUMNS).append_column(
            "circle", pa.array(cluster_hashes[labels].view(np.int64))
        )
        return clustered.filter(np.bincount(labels)[labels] > 1)

    schema = tiles.selectExpr(*_NODE_COLUMNS, "0L AS circle").schema.toNullable()
    return materialize_as_parquet(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(screen_tile, schema).distinct()
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges (``high``, ``low``) between components with texts that meet the exact Jaccard threshold."""

    def verify_cluster(cluster: pa.Table) -> pa.Table:
        sizes, bitsets = _build_bitsets(
            minhash.shingle_sets(cluster["text"].combine_chunks())
        )
        filter_by_signature = minhash.screen(cluster["signature"], sizes)

        def find_matches(index: int, others: np.ndarray) -> np.ndarray:
            others = filter_by_signature(index, others)
            overlap = np.bitwise_count(bitsets[others] & bitsets[index]).sum(
                axis=1, dtype=np.int64
            )
            return others[
                100 * overlap
                >= minhash.percent * (sizes[index] + sizes[others] - overlap)
            ]

        old_labels = cluster["component"].to_numpy()
        new_labels = _propagate_min_labels(old_labels, find_matches)
        return pa.table(
            {
                "high": old_labels[old_labels != new_labels],
                "low": new_labels[old_labels != new_labels],
            }
        )

    candidates = with_columns(
        with_texts(candidates, docs), text="make_valid_utf8(text)"
    )
    return (
        candidates.groupBy("circle")
        .applyInArrow(verify_cluster, "high bigint, low bigint")
        .distinct()
    )


def _propagate_min_labels(
    labels: np.ndarray, find_neighbours: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each text's minimum reachable label. ``find_neighbours`` only receives later, still unconnected texts."""
    labels = labels.copy()
    for index in range(len(labels) - 1):
        others = index + 1 + np.flatnonzero(labels[index + 1 :] != labels[index])
        if len(others) and len(neighbours := find_neighbours(index, others)):
            labels_to_merge = labels[np.append(neighbours, index)]
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return labels


def _build_bitsets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the set sizes and one bitset per set, encoding only the elements that occur in multiple sets."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = bounds_to_group_ids(sizes_to_bounds(sizes))[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    width = int(is_shared.sum()) // 64 + 1
    bits = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bits,
        rows * width + (columns >> 6),
        np.uint64(1) << (columns & 63).astype(np.uint64),
    )
    return sizes, bits.reshape(len(sets), width)
