"""Merkle manifests: one root that commits to a whole corpus, and a witness (inclusion proof) for each document.

Each source has a tree over its documents, and the source roots are the leaves of the corpus tree. Trees are built by
appending to a :class:`Frontier`. Each task processes one aligned block of leaves, and the block roots are the input to
the next tier, so a source can be of any size. Documents are read once, and only digests are shuffled. Extending a
manifest works the same way: full, unchanged blocks stay closed, and only their roots are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, allow_skew_join, summarize
from kerbline.llm.frames import with_lookup
from kerbline.llm.prefix_sums import with_exclusive_prefix_sums
from kerbline.runtime import materialize_as_parquet

# A witness has one step per level: the concatenated digests of the siblings before and after the node.
WITNESS_TYPE = "array<struct<before: string, after: string>>"
_WITNESS_ARROW_TYPE = pa.list_(
    pa.struct([("before", pa.string()), ("after", pa.string())])
)

Witness = list[tuple[str, str]]


@dataclass(frozen=True)
class TreeShape:
    """Tree parameters: leaves hash ``columns``, nodes have ``arity`` children; ``block_levels`` only sets task size."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_levels: int = 7

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs at least two children, and a block one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def block_height(self, n_nodes: int) -> int:
        """Return the height of every block, including partial ones, in a tier where the tree has ``n_nodes`` nodes."""
        return next(
            (
                height
                for height in range(self.block_levels)
                if self.arity**height >= n_nodes
            ),
            self.block_levels,
        )

    def leaf(self) -> Column:
        """Return the SHA-256 of the columns, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
        values = (F.col(name).cast("string") for name in self.columns)
        length_prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
        )


class Frontier:
    """An incremental Merkle tree builder that tracks, per level, the nodes whose sibling group is incomplete.

    Each node holds the partial witnesses of its leaves, which gain a step when the sibling group is completed.
    """

    def __init__(self, arity: int, height: int):
        self._arity = arity
        self._levels: list[list[tuple[str, list[Witness]]]] = [
            [] for _ in range(height + 1)
        ]

    def append(self, digest: str, witnesses: list[Witness], level: int = 0) -> None:
        self._levels[level].append((digest, witnesses))
        if len(self._levels[level]) == self._arity:
            self._complete(level)

    def close(self) -> str:
        """Hash any incomplete sibling groups, including single nodes, and return the root."""
        for level in range(len(self._levels) - 1):
            if self._levels[level]:
                self._complete(level)
        return self._levels[-1][0][0]

    def _complete(self, level: int) -> None:
        digests, child_witnesses = zip(*self._levels[level])
        self._levels[level] = []
        for index, witnesses in enumerate(child_witnesses):
            step = "".join(digests[:index]), "".join(digests[index + 1 :])
            for witness in witnesses:
                witness.append(step)
        parent = hashlib.sha256("".join(digests).encode()).hexdigest()
        self.append(
            parent,
            [witness for witnesses in child_witnesses for witness in witnesses],
            level + 1,
        )


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Build and materialize a manifest with one row per document.

    The columns are ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    Digests are hex-encoded SHA-256, and a parent is the hash of its children's concatenated digests. Each source's
    leaves are sorted by ``doc_id``. Groups of ``arity`` nodes, including a final partial group, are hashed level by
    level until only the ``subroot`` remains. The subroots, sorted bytewise by source, form the ``root`` the same way.

    Any column may be null, and null is distinct from empty. Null ids and the null source sort first. Ties on id are
    broken by digest, so the root is independent of row order. Each duplicate row gets its own leaf. Text length is
    unlimited, columns outside ``shape.columns`` are ignored, and empty input produces an empty manifest.
    """
    *tiers, subroots = _build_tiers(_placed_leaves(_hash_leaves(docs, shape)), shape)
    sources, root = _build_corpus_tree(subroots, shape)
    return _build_manifest_entries(_with_witnesses(tiers, sources, shape), root)


def extend_manifest(
    manifest: DataFrame, new_docs: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Incrementally add ``new_docs`` to a materialized ``manifest``, matching a full :func:`build_manifest` run.

    The original documents are not needed. Each source is rebuilt from the block that contains its first new leaf,
    which is its last block if the new ids are higher than the old. Earlier (closed) blocks are not re-sorted or
    rehashed: their witnesses keep the steps within the block and get new steps above it.

    ``shape`` must have the columns and arity that the manifest was built with. Nulls, long texts, duplicate rows and
    extra columns are handled as in :func:`build_manifest`, so re-adding a document creates another leaf. Either input
    may be empty.
    """
    new_leaves = materialize_as_parquet(_hash_leaves(new_docs, shape))
    old_leaves = manifest.selectExpr(
        "doc_id", "source AS tree", "leaf AS digest", "position", "witness"
    )
    tree_counts = _compute_tree_growth(old_leaves, new_leaves, shape)

    old_leaves = _with_tree_values(old_leaves, tree_counts, "closed", "size")
    closed_leaves = _assign_blocks(old_leaves.where("position < closed"), shape)
    closed_leaves = with_columns(
        closed_leaves, witness=f"slice(witness, 1, {shape.block_levels})"
    )
    closed_roots = with_columns(
        closed_leaves.where(f"position % {shape.block_size} = 0"),
        digest=folded_root("digest", "witness"),
    )
    n_blocks = f"(size - 1) DIV {shape.block_size} + 1"
    closed_roots = closed_roots.selectExpr(
        "tree", "block AS position", f"{n_blocks} AS size", "digest"
    )

    open_leaves = _placed_leaves(
        old_leaves.where("position >= closed")
        .select(*new_leaves.columns)
        .union(new_leaves)
    )
    open_leaves = with_columns(
        _with_tree_values(open_leaves, tree_counts, "closed", "size"),
        position="closed + position",
    ).drop("closed")

    *tiers, subroots = _build_tiers(
        materialize_as_parquet(
            closed_roots.union(_compute_block_roots(open_leaves, shape))
        ),
        shape,
    )
    sources, root = _build_corpus_tree(subroots, shape)
    blocks = materialize_as_parquet(_with_witnesses(tiers, sources, shape))
    open_blocks = _with_tree_values(blocks, tree_counts, "closed").where(
        f"position * {shape.block_size} >= closed"
    )
    # Wrap the join key in a struct so that null sources match.
    block_witnesses = blocks.selectExpr(
        "struct(tree, position AS block) AS key", "witness AS further", "summit"
    )
    closed_leaves = with_columns(
        with_columns(closed_leaves, key="struct(tree, block)").join(
            block_witnesses, "key"
        ),
        witness="concat(witness, further)",
    )
    return _build_manifest_entries(
        _with_witnesses([open_leaves], open_blocks, shape).unionByName(
            closed_leaves, allowMissingColumns=True
        ),
        root,
    )


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """Recompute the root from a leaf digest and the sibling digests in its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return each document's ``manifest`` entry, its recomputed ``folded_root`` and a ``verified`` flag.

    Witnesses are self-contained, so any subset of a corpus can be verified. A modified document is checked against the
    first entry for its id, and a document with an unknown id gets nulls; both fail verification. Nulls, long texts and
    extra columns are handled as in :func:`build_manifest`. Duplicate rows all match the first entry with the same
    content. Empty input produces empty output.
    """
    manifest = with_columns(
        manifest, entry="struct(source, position)", id="struct(doc_id)"
    )
    entries_by_leaf = allow_skew_join(
        summarize(manifest, [F.col("leaf").alias("found")], same="min(entry)")
    )
    entries_by_id = allow_skew_join(summarize(manifest, ["id"], first="min(entry)"))
    doc_leaves = docs.select(
        "doc_id", F.struct("doc_id").alias("id"), shape.leaf().alias("found")
    )
    doc_leaves = doc_leaves.join(entries_by_leaf, "found", "left").join(
        entries_by_id, "id", "left"
    )
    doc_leaves = doc_leaves.selectExpr(
        "doc_id", "found", "coalesce(same, first) AS entry"
    )
    recomputed = with_columns(
        doc_leaves.join(manifest.drop("doc_id"), "entry", "left"),
        folded_root=folded_root("found", "witness"),
    )
    return with_columns(recomputed, verified="(folded_root = root) IS TRUE").drop(
        "entry", "id", "found"
    )


def audit_corpus(
    docs: DataFrame,
    manifest: DataFrame,
    root: str | None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Report all differences between a full corpus and the corpus that a trusted ``root`` commits to.

    A witness cannot detect a deleted document, or a manifest rewritten to match. The root is therefore first recomputed
    from the manifest's leaves, without witnesses, and ``ValueError`` is raised if it differs from ``root``.

    The result has one row per differing ``doc_id``: ``n_missing`` counts leaves with no document, ``n_added`` counts
    documents with no leaf, and ``finding`` is ``missing``, ``added`` or, if both, ``changed``. Duplicate rows are
    counted individually, and null ids are grouped together. Other nulls, long texts and extra columns are handled as in
    :func:`build_manifest`. Either input may be empty; the root of an empty manifest is None.
    """
    manifest_leaves = manifest.selectExpr("doc_id", "source AS tree", "leaf AS digest")
    _, manifest_root = _build_corpus_tree(
        _build_tiers(_placed_leaves(manifest_leaves), shape)[-1], shape
    )
    if manifest_root != root:
        raise ValueError(
            f"the manifest's leaves give the root {manifest_root}, not {root}"
        )
    leaf_deltas = with_columns(_hash_leaves(docs, shape), surplus="1L").union(
        with_columns(manifest_leaves, surplus="-1L")
    )
    unmatched = summarize(
        leaf_deltas, ["doc_id", "digest"], surplus="sum(surplus)"
    ).where("surplus != 0")
    mismatch_counts = summarize(
        unmatched,
        ["doc_id"],
        n_missing="sum(greatest(-surplus, 0))",
        n_added="sum(greatest(surplus, 0))",
    )
    return with_columns(
        mismatch_counts,
        finding="CASE 0 WHEN n_added THEN 'missing' WHEN n_missing THEN 'added' ELSE 'changed' END",
    )


def _hash_leaves(docs: DataFrame, shape: TreeShape) -> DataFrame:
    return docs.select(
        "doc_id",
        F.col("source").cast("string").alias("tree"),
        shape.leaf().alias("digest"),
    )


def _compute_tree_growth(old: DataFrame, new: DataFrame, shape: TreeShape) -> DataFrame:
    """Count each tree's total leaves (``size``) and those in full blocks before its first new leaf (``closed``)."""
    first_new_leaves = summarize(
        new, ["tree"], first="min(struct(doc_id, digest))", n_new="count(*)"
    )
    first_new_leaves = materialize_as_parquet(
        first_new_leaves.select("tree", "first.*", "n_new")
    )

    def build_position_unchanged_sql(lookup_col: str) -> str:
        first_new_key = (
            f"struct({lookup_col}.doc_id AS doc_id, {lookup_col}.digest AS digest)"
        )
        return f"struct({lookup_col} IS NULL OR struct(doc_id, digest) <= {first_new_key} AS stays)"

    counts = with_lookup(
        old, first_new_leaves, build_position_unchanged_sql, tree=F.col("tree")
    ).selectExpr("tree", "stays", "1L AS n_leaves")
    counts = counts.union(first_new_leaves.selectExpr("tree", "false", "n_new"))
    n_closed_sql = f"count_if(stays) DIV {shape.block_size} * {shape.block_size}"
    return materialize_as_parquet(
        summarize(counts, ["tree"], closed=n_closed_sql, size="sum(n_leaves)")
    )


def _with_tree_values(nodes: DataFrame, trees: DataFrame, *columns: str) -> DataFrame:
    def build_result_sql(lookup_col: str) -> str:
        return (
            f"struct({', '.join(f'{lookup_col}.{name} AS {name}' for name in columns)})"
        )

    return with_lookup(nodes, trees, build_result_sql, tree=F.col("tree"))


def _placed_leaves(leaves: DataFrame) -> DataFrame:
    # The row id is a tiebreaker that lets a range partition boundary fall between duplicate rows.
    leaves = materialize_as_parquet(
        leaves.withColumn("row", F.monotonically_increasing_id())
    )
    return _assign_positions(leaves, ["doc_id", "digest", "row"]).drop("row")


def _assign_positions(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` within its ``tree`` and the tree's ``size``, and materialize the result."""
    sizes = materialize_as_parquet(summarize(nodes, ["tree"], size="count(*)"))
    return materialize_as_parquet(
        _with_tree_values(
            with_exclusive_prefix_sums(nodes, order, ["tree"], position="1L"),
            sizes,
            "size",
        )
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Return ``nodes`` followed by successive tiers of block roots, ending with one node per tree."""
    tiers = [nodes]
    max_tree_size = nodes.selectExpr("coalesce(max(size), 0)").first()[0]
    while len(tiers) == 1 or shape.block_size ** (len(tiers) - 1) < max_tree_size:
        tiers.append(materialize_as_parquet(_compute_block_roots(tiers[-1], shape)))
    return tiers


def _compute_block_roots(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    def compute_root(key: tuple, block: pa.Table) -> pa.Table:
        digest, _ = _build_block_tree(block.sort_by("position"), shape, witnessed=False)
        n_blocks = -(-block["size"][0].as_py() // shape.block_size)
        return pa.table(
            {
                "tree": block["tree"][:1],
                "position": [key[1].as_py()],
                "size": [n_blocks],
                "digest": [digest],
            }
        )

    blocks = _assign_blocks(nodes, shape).groupBy("tree", "block")
    return blocks.applyInArrow(
        compute_root, "tree string, position bigint, size bigint, digest string"
    )


def _build_corpus_tree(
    subroots: DataFrame, shape: TreeShape
) -> tuple[DataFrame, str | None]:
    """Return the subroots with their witnesses in the corpus tree, and the corpus root."""
    subroots = subroots.selectExpr("tree AS source", "'' AS tree", "digest")
    *tiers, root_tier = _build_tiers(_assign_positions(subroots, ["source"]), shape)
    sources = _with_witnesses(
        tiers,
        with_columns(
            root_tier, witness=f"cast(array() AS {WITNESS_TYPE})", summit="digest"
        ),
        shape,
    )
    sources = sources.selectExpr(
        "source AS tree", "0L AS position", "witness", "digest AS summit"
    )
    return sources, root_tier.selectExpr("max(digest)").first()[0]


def _build_manifest_entries(leaves: DataFrame, root: str | None) -> DataFrame:
    entries = with_columns(
        leaves,
        source="tree",
        leaf="digest",
        subroot="summit",
        root=F.lit(root).cast("string"),
    )
    return materialize_as_parquet(
        entries.select(
            "doc_id", "source", "position", "leaf", "subroot", "root", "witness"
        )
    )


def _with_witnesses(
    tiers: list[DataFrame], parent_tier: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate ``witness`` and ``summit`` (the tree's root) down from ``parent_tier`` and return the lowest tier."""

    def add_block_witnesses(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("position").drop_columns("block")
        parent_witness = [
            (step["before"], step["after"]) for step in parent["witness"][0].as_py()
        ]
        witnesses = [
            witness + parent_witness
            for witness in _build_block_tree(block, shape, witnessed=True)[1]
        ]
        block = block.append_column("witness", pa.array(witnesses, _WITNESS_ARROW_TYPE))
        return block.append_column("summit", pa.repeat(parent["summit"][0], len(block)))

    for nodes in reversed(tiers):
        schema = with_columns(
            nodes, witness=f"cast(NULL AS {WITNESS_TYPE})", summit="digest"
        ).schema
        parents = parent_tier.selectExpr(
            "tree AS parent_tree", "position AS parent", "witness", "summit"
        )
        blocks = _assign_blocks(nodes, shape).groupBy("tree", "block")
        parent_tier = blocks.cogroup(
            parents.groupBy("parent_tree", "parent")
        ).applyInArrow(add_block_witnesses, schema)
    return parent_tier


def _assign_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    return with_columns(nodes, block=f"position DIV {shape.block_size}")


def _build_block_tree(
    block: pa.Table, shape: TreeShape, witnessed: bool
) -> tuple[str, list[Witness]]:
    """Return the root of a sorted block and each node's witness up to that root (empty unless ``witnessed``)."""
    frontier = Frontier(shape.arity, shape.block_height(block["size"][0].as_py()))
    witnesses = [[] for _ in range(len(block))]
    for digest, witness in zip(block["digest"].to_pylist(), witnesses):
        frontier.append(digest, [witness] if witnessed else [])
    return frontier.close(), witnesses
